-- Settled rows per event month.
SELECT strftime(dateUTC, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS settled_events
FROM subscription_events
WHERE dateUTC IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
GROUP BY 1
