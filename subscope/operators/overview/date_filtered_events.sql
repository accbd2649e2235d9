-- Events from 2024-01-01 00:00 to 2024-03-31 00:00 in DE or FR of raw type new or renewed.
SELECT id AS event_id FROM subscription_events
WHERE dateUTC IS NOT NULL AND dateUTC >= TIMESTAMP '2024-01-01 00:00:00' AND dateUTC <= TIMESTAMP '2024-03-31 00:00:00'
  AND country IN ('DE', 'FR') AND type IN ('new', 'renewed')
