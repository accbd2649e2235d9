-- Cancellations per event month with average per calendar day and highest and lowest days.
WITH days AS (
  SELECT CAST(dateUTC AS DATE) AS day, COUNT(*) AS cancellations FROM subscription_events
  WHERE dateUTC IS NOT NULL AND type IS NOT NULL AND lower(type) = 'cancelled' GROUP BY 1
), ranked AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY cancellations DESC, day) AS hi,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY cancellations ASC, day) AS lo
  FROM days
)
SELECT month, CAST(SUM(cancellations) AS BIGINT) AS cancellations,
  SUM(cancellations) / day(last_day(MIN(day))) AS per_calendar_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS highest_day, CAST(MAX(CASE WHEN hi = 1 THEN cancellations END) AS BIGINT) AS highest_cancellations,
  MAX(CASE WHEN lo = 1 THEN day END) AS lowest_day, CAST(MAX(CASE WHEN lo = 1 THEN cancellations END) AS BIGINT) AS lowest_cancellations
FROM ranked GROUP BY month
