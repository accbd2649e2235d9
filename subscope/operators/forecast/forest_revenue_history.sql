-- Daily list-price revenue per paid type without outliers, for dates with a row.
WITH p AS (
  SELECT dateUTC, COALESCE(CAST(currentPackageAmountEUR AS DOUBLE), 0.0) AS value,
         lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) IN ('new', 'renewed', 'upgraded')
),
q AS (SELECT COUNT(*) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM p),
k AS (
  SELECT p.* FROM p, q
  WHERE q.n < 21 OR p.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)
)
SELECT CAST(dateUTC AS DATE) AS day,
  COALESCE(SUM(value) FILTER (WHERE t = 'new'), 0.0) AS new,
  COALESCE(SUM(value) FILTER (WHERE t = 'renewed'), 0.0) AS renewed,
  COALESCE(SUM(value) FILTER (WHERE t = 'upgraded'), 0.0) AS upgraded,
  SUM(value) AS total
FROM k WHERE (SELECT COUNT(*) FROM (SELECT DISTINCT dateUTC, t FROM k)) >= 10
GROUP BY 1
