-- Paid-type rows per event month with average per calendar day and best and worst days.
WITH days AS (
  SELECT CAST(dateUTC AS DATE) AS day, COUNT(*) AS paid FROM subscription_events
  WHERE dateUTC IS NOT NULL AND type IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded') GROUP BY 1
), ranked AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY paid DESC, day) AS hi,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY paid ASC, day) AS lo
  FROM days
)
SELECT month, CAST(SUM(paid) AS BIGINT) AS paid, SUM(paid) / day(last_day(MIN(day))) AS per_calendar_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS best_day, CAST(MAX(CASE WHEN hi = 1 THEN paid END) AS BIGINT) AS best_paid,
  MAX(CASE WHEN lo = 1 THEN day END) AS worst_day, CAST(MAX(CASE WHEN lo = 1 THEN paid END) AS BIGINT) AS worst_paid
FROM ranked GROUP BY month
