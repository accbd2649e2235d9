-- Paid-type rows by country: total, span of base rows, countries, top country, mean per country.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL),
c AS (SELECT country, COUNT(*) AS paid FROM b WHERE lower(type) IN ('new', 'renewed', 'upgraded') GROUP BY 1),
top AS (SELECT country, paid FROM c ORDER BY paid DESC, country LIMIT 1),
t AS (SELECT COALESCE(SUM(paid), 0) AS paid, COUNT(*) AS countries FROM c)
SELECT CAST(t.paid AS BIGINT) AS paid,
  CAST(COALESCE((SELECT date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1 FROM b), 0) AS BIGINT) AS span_days,
  CAST(t.countries AS BIGINT) AS countries, (SELECT country FROM top) AS top_country,
  CAST(COALESCE((SELECT paid FROM top), 0) AS BIGINT) AS top_paid,
  CASE WHEN t.countries = 0 THEN 0.0 ELSE t.paid / t.countries END AS mean_per_country
FROM t
