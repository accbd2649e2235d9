-- Settled rows: count, revenue with NULL amounts as 0, split by paid type.
SELECT CAST(COUNT(*) AS BIGINT) AS settled_events,
  CAST(COALESCE(SUM(COALESCE(lastAmountPaidEUR, 0)), 0) AS DECIMAL(20,2)) AS revenue,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'new') AS BIGINT) AS new,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'renewed') AS BIGINT) AS renewed,
  CAST(COUNT(*) FILTER (WHERE lower(type) = 'upgraded') AS BIGINT) AS upgraded
FROM subscription_events
WHERE dateUTC IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
