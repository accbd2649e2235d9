-- Paid-type rows per event date, no payment test.
SELECT CAST(dateUTC AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS paid
FROM subscription_events
WHERE dateUTC IS NOT NULL AND type IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded')
GROUP BY 1
