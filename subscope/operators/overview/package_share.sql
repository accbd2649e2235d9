-- Rows and percent per exact package name, rows without a package left out.
SELECT currentPackageName AS package, CAST(COUNT(*) AS BIGINT) AS events,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM subscription_events WHERE dateUTC IS NOT NULL AND currentPackageName IS NOT NULL GROUP BY 1
