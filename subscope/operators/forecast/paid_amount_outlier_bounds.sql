-- Pooled IQR bounds on paid amounts and the rows they keep.
WITH r AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, COALESCE(CAST(lastAmountPaidEUR AS DOUBLE), 0.0) AS value,
         lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t, country
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL
), p AS (SELECT * FROM r WHERE t IN ('new', 'renewed', 'upgraded')),
q AS (SELECT COUNT(*) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM p),
k AS (
  SELECT p.* FROM p, q
  WHERE q.n < 20 OR p.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)
)
SELECT CAST(q.n AS BIGINT) AS rows, q.p25, q.p75,
  CASE WHEN q.n >= 20 THEN q.p25 - 1.5 * (q.p75 - q.p25) END AS lower,
  CASE WHEN q.n >= 20 THEN q.p75 + 1.5 * (q.p75 - q.p25) END AS upper,
  CAST((SELECT COUNT(*) FROM k) AS BIGINT) AS kept_rows
FROM q
