-- Event volume overall: total, span, class counts, events per span day and busiest day.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL),
days AS (SELECT CAST(dateUTC AS DATE) AS day, COUNT(*) AS events FROM e GROUP BY 1),
hi AS (SELECT day, events FROM days ORDER BY events DESC, day LIMIT 1),
t AS (
  SELECT COUNT(*) AS events, COALESCE(date_sub('day', MIN(dateUTC), MAX(dateUTC)) + 1, 0) AS span_days,
    COUNT(*) FILTER (WHERE lower(type) IN ('new', 'renewed', 'upgraded')) AS active,
    COUNT(*) FILTER (WHERE lower(type) = 'trial') AS trial,
    COUNT(*) FILTER (WHERE lower(type) = 'cancelled') AS cancelled
  FROM e
)
SELECT CAST(events AS BIGINT) AS events, CAST(span_days AS BIGINT) AS span_days, CAST(active AS BIGINT) AS active,
  CAST(trial AS BIGINT) AS trial, CAST(cancelled AS BIGINT) AS cancelled,
  CASE WHEN span_days = 0 THEN 0.0 ELSE events / span_days END AS per_span_day,
  (SELECT day FROM hi) AS busiest_day, CAST(COALESCE((SELECT events FROM hi), 0) AS BIGINT) AS busiest_events
FROM t
