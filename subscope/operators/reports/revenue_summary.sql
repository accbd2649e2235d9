-- Settled revenue overall: total, span of payment times, averages, extreme days.
WITH s AS (
  SELECT lastPaymentReceivedOn AS ts, lastAmountPaidEUR AS amount
  FROM subscription_events
  WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL AND type IS NOT NULL
    AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
), days AS (
  SELECT CAST(ts AS DATE) AS day, SUM(amount) AS revenue FROM s GROUP BY 1
), hi AS (SELECT day, revenue FROM days ORDER BY revenue DESC, day LIMIT 1),
   lo AS (SELECT day, revenue FROM days ORDER BY revenue ASC, day LIMIT 1),
   tot AS (SELECT COALESCE(SUM(amount), 0) AS revenue,
                  COALESCE(date_sub('day', MIN(ts), MAX(ts)) + 1, 0) AS span_days FROM s),
   nd AS (SELECT COUNT(*) AS active_days FROM days)
SELECT CAST(tot.revenue AS DECIMAL(20,2)) AS revenue, CAST(tot.span_days AS BIGINT) AS span_days,
  CASE WHEN tot.span_days = 0 THEN 0.0 ELSE CAST(tot.revenue AS DOUBLE) / tot.span_days END AS per_span_day,
  CAST(nd.active_days AS BIGINT) AS active_days,
  CASE WHEN nd.active_days = 0 THEN 0.0 ELSE CAST(tot.revenue AS DOUBLE) / nd.active_days END AS per_active_day,
  (SELECT day FROM hi) AS best_day, CAST(COALESCE((SELECT revenue FROM hi), 0) AS DECIMAL(20,2)) AS best_revenue,
  (SELECT day FROM lo) AS worst_day, CAST(COALESCE((SELECT revenue FROM lo), 0) AS DECIMAL(20,2)) AS worst_revenue
FROM tot, nd
