-- Zero-filled month by raw type grid of event counts.
WITH e AS (SELECT date_trunc('month', dateUTC)::DATE AS m, type FROM subscription_events WHERE dateUTC IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM e),
types AS (SELECT DISTINCT type FROM e WHERE type IS NOT NULL),
c AS (SELECT m, type, COUNT(*) AS n FROM e WHERE type IS NOT NULL GROUP BY 1, 2)
SELECT strftime(months.m, '%Y-%m') AS month, types.type, CAST(COALESCE(c.n, 0) AS BIGINT) AS events
FROM months CROSS JOIN types LEFT JOIN c ON c.m = months.m AND c.type = types.type
