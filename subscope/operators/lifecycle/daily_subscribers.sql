-- Subscribed users at the end of each day, by their latest paid or cancelling event.
WITH r AS (
  SELECT id, userID, dateUTC, CAST(dateUTC AS DATE) AS day,
    lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) IN ('cancelled', 'canceled', 'cancellation') AS gone
  FROM subscription_events
  WHERE dateUTC IS NOT NULL AND userID IS NOT NULL
    AND lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) IN ('new', 'renewed', 'upgraded', 'cancelled', 'canceled', 'cancellation')
),
ends AS (SELECT userID, day, NOT gone AS now FROM r QUALIFY row_number() OVER (PARTITION BY userID, day ORDER BY dateUTC DESC, id DESC) = 1),
moves AS (SELECT day, now, COALESCE(lag(now) OVER (PARTITION BY userID ORDER BY day), FALSE) AS before FROM ends),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
d AS (
  SELECT days.day, COUNT(*) FILTER (WHERE now AND NOT before) AS joined, COUNT(*) FILTER (WHERE before AND NOT now) AS lost
  FROM days LEFT JOIN moves USING (day) GROUP BY 1
)
SELECT day, CAST(SUM(joined - lost) OVER (ORDER BY day) AS BIGINT) AS subscribers, joined, lost FROM d
