-- The three most frequent whole-day lifetimes of cancelled users.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY dateUTC DESC, id DESC) AS rn FROM e),
u AS (
  SELECT userID AS user_id, companyName AS company, initialSubsStartDate AS start_ts, subscriptionCanceledAt AS cancel_ts,
    CASE WHEN subscriptionCanceledAt IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
    greatest((epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate)) / 86400000000.0, 0.0) AS duration_days
  FROM pick WHERE rn = 1
)
SELECT CAST(round_even(duration_days, 0) AS BIGINT) AS duration_days, CAST(COUNT(*) AS BIGINT) AS users
FROM u WHERE status = 'Cancelled' GROUP BY 1 ORDER BY users DESC, duration_days ASC LIMIT 3
