-- Cancellations by country: total, span of base rows, affected countries, top country, mean per country.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL),
c AS (SELECT country, COUNT(*) AS n FROM b WHERE lower(type) = 'cancelled' GROUP BY 1),
top AS (SELECT country, n FROM c ORDER BY n DESC, country LIMIT 1),
t AS (SELECT COALESCE(SUM(n), 0) AS n, COUNT(*) AS countries FROM c)
SELECT CAST(t.n AS BIGINT) AS cancellations,
  CAST(COALESCE((SELECT date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1 FROM b), 0) AS BIGINT) AS span_days,
  CAST(t.countries AS BIGINT) AS countries, (SELECT country FROM top) AS top_country,
  CAST(COALESCE((SELECT n FROM top), 0) AS BIGINT) AS top_cancellations,
  CASE WHEN t.countries = 0 THEN 0.0 ELSE t.n / t.countries END AS mean_per_country
FROM t
