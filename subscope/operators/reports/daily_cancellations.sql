-- Rows of type cancelled per event date.
SELECT CAST(dateUTC AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS cancellations
FROM subscription_events
WHERE dateUTC IS NOT NULL AND type IS NOT NULL AND lower(type) = 'cancelled'
GROUP BY 1
