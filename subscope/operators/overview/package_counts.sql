-- All rows and rows of each standard package, ignoring case.
SELECT CAST(COUNT(*) AS BIGINT) AS total,
  CAST(COUNT(*) FILTER (WHERE lower(currentPackageName) = 'premium') AS BIGINT) AS premium,
  CAST(COUNT(*) FILTER (WHERE lower(currentPackageName) = 'professional') AS BIGINT) AS professional,
  CAST(COUNT(*) FILTER (WHERE lower(currentPackageName) = 'standard') AS BIGINT) AS standard
FROM subscription_events WHERE dateUTC IS NOT NULL
