-- Observed days of paid revenue per type with calendar and position features, plus thirty future days.
WITH r AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, COALESCE(CAST(lastAmountPaidEUR AS DOUBLE), 0.0) AS value,
         lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t, country
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL
), p AS (SELECT * FROM r WHERE t IN ('new', 'renewed', 'upgraded')),
q AS (SELECT COUNT(*) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM p),
k AS (
  SELECT p.* FROM p, q
  WHERE q.n < 21 OR p.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)
),
hist AS (
  SELECT day,
    COALESCE(SUM(value) FILTER (WHERE t = 'new'), 0.0) AS new,
    COALESCE(SUM(value) FILTER (WHERE t = 'renewed'), 0.0) AS renewed,
    COALESCE(SUM(value) FILTER (WHERE t = 'upgraded'), 0.0) AS upgraded
  FROM k GROUP BY day
),
fut AS (
  SELECT CAST(unnest(generate_series(MAX(day) + 1, MAX(day) + 30, INTERVAL 1 DAY)) AS DATE) AS day FROM hist
),
alld AS (
  SELECT day, new, renewed, upgraded, new + renewed + upgraded AS total, false AS is_future FROM hist
  UNION ALL
  SELECT day, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), true FROM fut
)
SELECT day, new, renewed, upgraded, total, CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(day(day) AS INTEGER) AS day_of_month,
  CAST(month(day) AS INTEGER) AS month, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS position, is_future
FROM alld
