-- Settled revenue per payment date.
SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, CAST(SUM(lastAmountPaidEUR) AS DECIMAL(20,2)) AS revenue
FROM subscription_events
WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL AND type IS NOT NULL
  AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
GROUP BY 1
