-- Event volume of base rows with a country: total, span, class counts, top country, countries.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL),
c AS (SELECT country, COUNT(*) AS events FROM b GROUP BY 1),
top AS (SELECT country FROM c ORDER BY events DESC, country LIMIT 1)
SELECT CAST(COUNT(*) AS BIGINT) AS events,
  CAST(COALESCE(date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1, 0) AS BIGINT) AS span_days,
  CAST(COUNT(*) FILTER (WHERE lower(type) IN ('new', 'renewed', 'upgraded')) AS BIGINT) AS active,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'trial') AS BIGINT) AS trial,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'cancelled') AS BIGINT) AS cancelled,
  (SELECT country FROM top) AS top_country, CAST((SELECT COUNT(*) FROM c) AS BIGINT) AS countries
FROM b
