-- Revenue per head of users who first paid in the same month.
WITH s AS (
  SELECT userID, CAST(12 * year(lastPaymentReceivedOn) + month(lastPaymentReceivedOn) - 1 AS INTEGER) AS m, lastAmountPaidEUR AS amount
  FROM subscription_events
  WHERE lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC AND lastAmountPaidEUR IS NOT NULL AND userID IS NOT NULL
),
c AS (SELECT *, min(m) OVER (PARTITION BY userID) AS f FROM s),
sizes AS (SELECT f, COUNT(DISTINCT userID) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT f, cohort_size, unnest(generate_series(f, (SELECT MAX(m) FROM s))) AS m FROM sizes),
cells AS (
  SELECT g.f, g.m, g.cohort_size, COUNT(DISTINCT c.userID) AS paying_users, COALESCE(SUM(c.amount), 0) AS revenue
  FROM grid g LEFT JOIN c ON c.f = g.f AND c.m = g.m GROUP BY ALL
)
SELECT strftime(make_date(CAST(f // 12 AS BIGINT), CAST(f % 12 + 1 AS BIGINT), 1), '%Y-%m') AS cohort, CAST(m - f AS INTEGER) AS month_number, cohort_size, paying_users,
  CAST(revenue AS DECIMAL(20, 2)) AS revenue,
  CAST(SUM(revenue) OVER (PARTITION BY f ORDER BY m) AS DOUBLE) / cohort_size AS value_per_user
FROM cells
