-- Rows and percent per exact country, NULL as Unknown.
SELECT COALESCE(country, 'Unknown') AS country, CAST(COUNT(*) AS BIGINT) AS events,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM subscription_events WHERE dateUTC IS NOT NULL GROUP BY 1
