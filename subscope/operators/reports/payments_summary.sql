-- Every recorded payment overall: total, payment days, mean per day, extreme days.
WITH days AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, SUM(lastAmountPaidEUR) AS revenue
  FROM subscription_events
  WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL
  GROUP BY 1
), hi AS (SELECT day, revenue FROM days ORDER BY revenue DESC, day LIMIT 1),
   lo AS (SELECT day, revenue FROM days ORDER BY revenue ASC, day LIMIT 1),
   t AS (SELECT COALESCE(SUM(revenue), 0) AS revenue, COUNT(*) AS active_days FROM days)
SELECT CAST(t.revenue AS DECIMAL(20,2)) AS revenue, CAST(t.active_days AS BIGINT) AS active_days,
  CASE WHEN t.active_days = 0 THEN 0.0 ELSE CAST(t.revenue AS DOUBLE) / t.active_days END AS per_active_day,
  (SELECT day FROM hi) AS best_day, CAST(COALESCE((SELECT revenue FROM hi), 0) AS DECIMAL(20,2)) AS best_revenue,
  (SELECT day FROM lo) AS worst_day, CAST(COALESCE((SELECT revenue FROM lo), 0) AS DECIMAL(20,2)) AS worst_revenue
FROM t
