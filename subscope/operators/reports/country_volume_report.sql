-- Event volume per exact country: total, averages over the overall span and active days, extreme days.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL),
span AS (SELECT date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1 AS span_days FROM b),
days AS (SELECT country, CAST(dateUTC AS DATE) AS day, COUNT(*) AS events FROM b GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY events DESC, day) AS hi,
            row_number() OVER (PARTITION BY country ORDER BY events ASC, day) AS lo FROM days
)
SELECT country, CAST(SUM(events) AS BIGINT) AS events,
  SUM(events) / (SELECT span_days FROM span) AS per_span_day, SUM(events) / COUNT(*) AS per_active_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS busiest_day, CAST(MAX(CASE WHEN hi = 1 THEN events END) AS BIGINT) AS busiest_events,
  MAX(CASE WHEN lo = 1 THEN day END) AS quietest_day, CAST(MAX(CASE WHEN lo = 1 THEN events END) AS BIGINT) AS quietest_events
FROM ranked GROUP BY country
