-- Per event date: all rows, settled rows, settled percent.
WITH e AS (
  SELECT *, COALESCE(lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC, false) AS s
  FROM subscription_events WHERE dateUTC IS NOT NULL
)
SELECT CAST(dateUTC AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(*) FILTER (WHERE s) AS BIGINT) AS settled_events,
  100.0 * COUNT(*) FILTER (WHERE s) / COUNT(*) AS settled_percent
FROM e GROUP BY 1
