-- Every recorded payment per payment month: total, mean per payment day, extreme days.
WITH days AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, SUM(lastAmountPaidEUR) AS revenue
  FROM subscription_events
  WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL
  GROUP BY 1
), ranked AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY revenue DESC, day) AS hi,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY revenue ASC, day) AS lo
  FROM days
)
SELECT month, CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue,
  CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS per_active_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS best_day,
  CAST(MAX(CASE WHEN hi = 1 THEN revenue END) AS DECIMAL(20,2)) AS best_revenue,
  MAX(CASE WHEN lo = 1 THEN day END) AS worst_day,
  CAST(MAX(CASE WHEN lo = 1 THEN revenue END) AS DECIMAL(20,2)) AS worst_revenue
FROM ranked GROUP BY month
