-- Yearly settled revenue, explained by new, returning, growing, shrinking and lost users.
WITH s AS (
  SELECT COALESCE(userID, -1) AS u, year(lastPaymentReceivedOn) AS y, SUM(lastAmountPaidEUR) AS v FROM subscription_events
  WHERE lastPaymentReceivedOn >= dateUTC AND lastAmountPaidEUR IS NOT NULL AND lower(type) IN ('new', 'renewed', 'upgraded')
  GROUP BY 1, 2
), years AS (SELECT CAST(unnest(range(MIN(y), MAX(y) + 1)) AS INTEGER) AS year FROM s),
f AS (SELECT u, MIN(y) AS first_y FROM s GROUP BY u),
j AS (
  SELECT COALESCE(n.y, p.y + 1) AS year, COALESCE(n.u, p.u) AS u, n.v AS v, p.v AS b
  FROM s n FULL JOIN s p ON n.u = p.u AND n.y = p.y + 1
), w AS (
  SELECT years.year, COALESCE(SUM(b), 0) AS opening,
    COALESCE(SUM(v) FILTER (WHERE b IS NULL AND first_y = years.year), 0) AS new_users,
    COALESCE(SUM(v) FILTER (WHERE b IS NULL AND first_y < years.year), 0) AS returning,
    COALESCE(SUM(v - b) FILTER (WHERE v > b), 0) AS expansion, COALESCE(SUM(b - v) FILTER (WHERE v < b), 0) AS contraction,
    COALESCE(SUM(b) FILTER (WHERE v IS NULL), 0) AS lost, COALESCE(SUM(v), 0) AS closing
  FROM years LEFT JOIN j ON j.year = years.year LEFT JOIN f ON f.u = j.u GROUP BY years.year
)
SELECT *, 100.0 * CAST(closing - opening AS DOUBLE) / NULLIF(CAST(opening AS DOUBLE), 0) AS growth_percent FROM w
