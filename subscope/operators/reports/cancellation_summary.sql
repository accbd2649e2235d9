-- Cancellations overall: count, base rows, share of rows, highest and lowest days.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND type IS NOT NULL),
days AS (SELECT CAST(dateUTC AS DATE) AS day, COUNT(*) AS c FROM b WHERE lower(type) = 'cancelled' GROUP BY 1),
hi AS (SELECT day, c FROM days ORDER BY c DESC, day LIMIT 1),
lo AS (SELECT day, c FROM days ORDER BY c ASC, day LIMIT 1),
t AS (SELECT COUNT(*) FILTER (WHERE lower(type) = 'cancelled') AS c, COUNT(*) AS events FROM b)
SELECT CAST(c AS BIGINT) AS cancellations, CAST(events AS BIGINT) AS events,
  CASE WHEN events = 0 THEN 0.0 ELSE 100.0 * c / events END AS cancel_percent,
  (SELECT day FROM hi) AS highest_day, CAST(COALESCE((SELECT c FROM hi), 0) AS BIGINT) AS highest_cancellations,
  (SELECT day FROM lo) AS lowest_day, CAST(COALESCE((SELECT c FROM lo), 0) AS BIGINT) AS lowest_cancellations
FROM t
