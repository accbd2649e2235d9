-- The hundred users with the longest subscriptions in the range.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY initialSubsStartDate DESC, id DESC) AS rn FROM e),
a AS (
  SELECT userID AS user_id, companyName AS company, initialSubsStartDate AS start_ts, subscriptionCanceledAt AS cancel_ts,
    CASE WHEN subscriptionCanceledAt IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
    greatest((epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate)) / 86400000000.0, 0.0) AS duration_days
  FROM pick WHERE rn = 1
), u AS (SELECT * FROM a WHERE duration_days BETWEEN 0 AND 2000)
SELECT user_id, company, start_ts, cancel_ts, status, duration_days FROM u ORDER BY duration_days DESC, user_id ASC NULLS LAST LIMIT 100
