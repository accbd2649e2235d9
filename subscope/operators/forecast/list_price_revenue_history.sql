-- Daily revenue per type as in the revenue history, with every payment valued at its list price.
WITH r AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, COALESCE(CAST(currentPackageAmountEUR AS DOUBLE), 0.0) AS value,
         lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t, country
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL
), p AS (SELECT * FROM r WHERE t IN ('new', 'renewed', 'upgraded')),
q AS (SELECT COUNT(*) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM p),
k AS (
  SELECT p.* FROM p, q
  WHERE q.n < 20 OR p.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)
),
d AS (SELECT day, t, SUM(value) AS v FROM k GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
w AS (
  SELECT days.day,
    COALESCE(SUM(v) FILTER (WHERE t = 'new'), 0.0) AS new,
    COALESCE(SUM(v) FILTER (WHERE t = 'renewed'), 0.0) AS renewed,
    COALESCE(SUM(v) FILTER (WHERE t = 'upgraded'), 0.0) AS upgraded
  FROM days LEFT JOIN d USING (day) GROUP BY days.day
)
SELECT day, new, renewed, upgraded, new + renewed + upgraded AS total FROM w
