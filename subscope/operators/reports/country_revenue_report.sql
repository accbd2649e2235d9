-- Settled revenue per country: total, averages over the overall span and revenue days, extreme days.
WITH s AS (
  SELECT country, lastPaymentReceivedOn AS ts, lastAmountPaidEUR AS amount
  FROM subscription_events
  WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL AND type IS NOT NULL
    AND country IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
), span AS (SELECT date_sub('day', MIN(ts), MAX(ts)) + 1 AS span_days FROM s),
days AS (SELECT country, CAST(ts AS DATE) AS day, SUM(amount) AS revenue FROM s GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, day) AS hi,
            row_number() OVER (PARTITION BY country ORDER BY revenue ASC, day) AS lo FROM days
)
SELECT country, CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue,
  CAST(SUM(revenue) AS DOUBLE) / (SELECT span_days FROM span) AS per_span_day,
  CASE WHEN COUNT(*) FILTER (WHERE revenue > 0) = 0 THEN 0.0
       ELSE CAST(SUM(revenue) AS DOUBLE) / COUNT(*) FILTER (WHERE revenue > 0) END AS per_revenue_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS best_day,
  CAST(MAX(CASE WHEN hi = 1 THEN revenue END) AS DECIMAL(20,2)) AS best_revenue,
  MAX(CASE WHEN lo = 1 THEN day END) AS worst_day,
  CAST(MAX(CASE WHEN lo = 1 THEN revenue END) AS DECIMAL(20,2)) AS worst_revenue
FROM ranked GROUP BY country
