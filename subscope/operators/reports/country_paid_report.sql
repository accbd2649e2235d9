-- Paid-type rows per country with traffic, share, per overall span day, best and worst days.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL),
span AS (SELECT date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1 AS span_days FROM b),
traffic AS (SELECT country, COUNT(*) AS traffic FROM b GROUP BY 1),
days AS (SELECT country, CAST(dateUTC AS DATE) AS day, COUNT(*) AS paid FROM b
         WHERE lower(type) IN ('new', 'renewed', 'upgraded') GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY paid DESC, day) AS hi,
                     row_number() OVER (PARTITION BY country ORDER BY paid ASC, day) AS lo FROM days),
c AS (SELECT country, SUM(paid) AS paid,
        MAX(CASE WHEN hi = 1 THEN day END) AS best_day, MAX(CASE WHEN hi = 1 THEN paid END) AS best_paid,
        MAX(CASE WHEN lo = 1 THEN day END) AS worst_day, MAX(CASE WHEN lo = 1 THEN paid END) AS worst_paid
      FROM ranked GROUP BY country)
SELECT c.country, CAST(paid AS BIGINT) AS paid, CAST(traffic AS BIGINT) AS traffic, 100.0 * paid / traffic AS paid_percent,
  paid / (SELECT span_days FROM span) AS per_span_day,
  best_day, CAST(best_paid AS BIGINT) AS best_paid, worst_day, CAST(worst_paid AS BIGINT) AS worst_paid
FROM c JOIN traffic USING (country)
