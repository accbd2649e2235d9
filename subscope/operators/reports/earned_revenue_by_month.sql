-- Received, earned and deferred revenue per month, payments earning day by day over their billing period.
WITH s AS (
  SELECT lastAmountPaidEUR AS amount, CAST(lastPaymentReceivedOn AS DATE) AS paid, CAST(currentSubsStartDate AS DATE) AS a, CAST(currentSubsEndDate AS DATE) AS b
  FROM subscription_events
  WHERE lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC AND lastAmountPaidEUR IS NOT NULL
),
p AS (SELECT amount, paid, CASE WHEN a < b THEN a ELSE paid END AS a, CASE WHEN a < b THEN b ELSE paid + 1 END AS b FROM s),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(least(paid, a))), date_trunc('month', MAX(greatest(paid, b - 1))), INTERVAL 1 MONTH)) AS DATE) AS m FROM p
),
until AS (
  SELECT m, SUM(CASE WHEN paid < m + INTERVAL 1 MONTH THEN amount ELSE 0 END) AS received,
    SUM(round(CAST(amount AS DECIMAL(18, 2)) * 100000000 * greatest(0, least(datediff('day', a, CAST(m + INTERVAL 1 MONTH AS DATE)), b - a)) / (b - a) / 100000000, 2)) AS earned
  FROM months, p GROUP BY m
)
SELECT strftime(m, '%Y-%m') AS month, CAST(received - COALESCE(lag(received) OVER w, 0) AS DECIMAL(20, 2)) AS received,
  CAST(earned - COALESCE(lag(earned) OVER w, 0) AS DECIMAL(20, 2)) AS earned, CAST(received - earned AS DECIMAL(20, 2)) AS deferred
FROM until WINDOW w AS (ORDER BY m)
