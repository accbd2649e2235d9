-- All rows against settled rows overall.
WITH e AS (
  SELECT *, COALESCE(lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC, false) AS s
  FROM subscription_events WHERE dateUTC IS NOT NULL
)
SELECT CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(*) FILTER (WHERE s) AS BIGINT) AS settled_events,
  CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE 100.0 * COUNT(*) FILTER (WHERE s) / COUNT(*) END AS settled_percent,
  CAST(COALESCE(SUM(CASE WHEN s THEN COALESCE(lastAmountPaidEUR, 0) END), 0) AS DECIMAL(20,2)) AS settled_revenue
FROM e
