-- Zero-filled day by raw type grid of event counts.
WITH e AS (SELECT CAST(dateUTC AS DATE) AS day, type FROM subscription_events WHERE dateUTC IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
types AS (SELECT DISTINCT type FROM e WHERE type IS NOT NULL),
c AS (SELECT day, type, COUNT(*) AS n FROM e WHERE type IS NOT NULL GROUP BY 1, 2)
SELECT days.day, types.type, CAST(COALESCE(c.n, 0) AS BIGINT) AS events
FROM days CROSS JOIN types LEFT JOIN c ON c.day = days.day AND c.type = types.type
