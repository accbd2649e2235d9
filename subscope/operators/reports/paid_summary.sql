-- Paid-type rows overall: count, base rows, share, best and worst days.
WITH b AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND type IS NOT NULL),
days AS (SELECT CAST(dateUTC AS DATE) AS day, COUNT(*) AS paid FROM b
         WHERE lower(type) IN ('new', 'renewed', 'upgraded') GROUP BY 1),
hi AS (SELECT day, paid FROM days ORDER BY paid DESC, day LIMIT 1),
lo AS (SELECT day, paid FROM days ORDER BY paid ASC, day LIMIT 1),
t AS (SELECT COUNT(*) FILTER (WHERE lower(type) IN ('new', 'renewed', 'upgraded')) AS paid, COUNT(*) AS events FROM b)
SELECT CAST(paid AS BIGINT) AS paid, CAST(events AS BIGINT) AS events,
  CASE WHEN events = 0 THEN 0.0 ELSE 100.0 * paid / events END AS paid_percent,
  (SELECT day FROM hi) AS best_day, CAST(COALESCE((SELECT paid FROM hi), 0) AS BIGINT) AS best_paid,
  (SELECT day FROM lo) AS worst_day, CAST(COALESCE((SELECT paid FROM lo), 0) AS BIGINT) AS worst_paid
FROM t
