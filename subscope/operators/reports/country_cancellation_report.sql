-- Cancellations per country with traffic, churn share, per overall span day, worst and best days.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL),
span AS (SELECT date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1 AS span_days FROM b),
traffic AS (SELECT country, COUNT(*) AS traffic FROM b GROUP BY 1),
days AS (SELECT country, CAST(dateUTC AS DATE) AS day, COUNT(*) AS n FROM b
         WHERE lower(type) = 'cancelled' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, day) AS hi,
                     row_number() OVER (PARTITION BY country ORDER BY n ASC, day) AS lo FROM days),
c AS (SELECT country, SUM(n) AS n,
        MAX(CASE WHEN hi = 1 THEN day END) AS worst_day, MAX(CASE WHEN hi = 1 THEN n END) AS worst_n,
        MAX(CASE WHEN lo = 1 THEN day END) AS best_day, MAX(CASE WHEN lo = 1 THEN n END) AS best_n
      FROM ranked GROUP BY country)
SELECT c.country, CAST(n AS BIGINT) AS cancellations, CAST(traffic AS BIGINT) AS traffic, 100.0 * n / traffic AS churn_percent,
  n / (SELECT span_days FROM span) AS per_span_day,
  worst_day, CAST(worst_n AS BIGINT) AS worst_cancellations, best_day, CAST(best_n AS BIGINT) AS best_cancellations
FROM c JOIN traffic USING (country)
