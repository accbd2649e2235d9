-- Event volume per month with calendar and active-day averages and busiest and quietest days.
WITH days AS (
  SELECT CAST(dateUTC AS DATE) AS day, COUNT(*) AS events FROM subscription_events WHERE dateUTC IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY events DESC, day) AS hi,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY events ASC, day) AS lo
  FROM days
)
SELECT month, CAST(SUM(events) AS BIGINT) AS events,
  SUM(events) / day(last_day(MIN(day))) AS per_calendar_day, SUM(events) / COUNT(*) AS per_active_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS busiest_day, CAST(MAX(CASE WHEN hi = 1 THEN events END) AS BIGINT) AS busiest_events,
  MAX(CASE WHEN lo = 1 THEN day END) AS quietest_day, CAST(MAX(CASE WHEN lo = 1 THEN events END) AS BIGINT) AS quietest_events
FROM ranked GROUP BY month
