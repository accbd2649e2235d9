-- Rows per event date.
SELECT CAST(dateUTC AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS events
FROM subscription_events WHERE dateUTC IS NOT NULL GROUP BY 1
