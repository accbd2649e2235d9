-- Settled revenue with a country: total, span, top country and number of countries.
WITH s AS (
  SELECT country, lastPaymentReceivedOn AS ts, lastAmountPaidEUR AS amount
  FROM subscription_events
  WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL AND type IS NOT NULL
    AND country IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
), c AS (SELECT country, SUM(amount) AS revenue FROM s GROUP BY 1),
top AS (SELECT country, revenue FROM c ORDER BY revenue DESC, country LIMIT 1)
SELECT CAST(COALESCE((SELECT SUM(amount) FROM s), 0) AS DECIMAL(20,2)) AS revenue,
  CAST(COALESCE((SELECT date_sub('day', MIN(ts), MAX(ts)) + 1 FROM s), 0) AS BIGINT) AS span_days,
  (SELECT country FROM top) AS top_country,
  CAST(COALESCE((SELECT revenue FROM top), 0) AS DECIMAL(20,2)) AS top_revenue,
  CAST((SELECT COUNT(*) FROM c) AS BIGINT) AS countries
