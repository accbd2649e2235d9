-- All rows and rows of each standard type.
SELECT CAST(COUNT(*) AS BIGINT) AS total,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'new') AS BIGINT) AS new,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'trial') AS BIGINT) AS trial,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'renewed') AS BIGINT) AS renewed,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'upgraded') AS BIGINT) AS upgraded,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'cancelled') AS BIGINT) AS cancelled
FROM subscription_events WHERE dateUTC IS NOT NULL
