-- Users above each lifetime threshold and their percent of all users.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY dateUTC DESC, id DESC) AS rn FROM e),
u AS (
  SELECT userID AS user_id, companyName AS company, initialSubsStartDate AS start_ts, subscriptionCanceledAt AS cancel_ts,
    CASE WHEN subscriptionCanceledAt IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
    greatest((epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate)) / 86400000000.0, 0.0) AS duration_days
  FROM pick WHERE rn = 1
),
t AS (SELECT * FROM (VALUES (0), (10), (30), (60), (365)) v(threshold_days))
SELECT CAST(threshold_days AS INTEGER) AS threshold_days, CAST((SELECT COUNT(*) FROM u WHERE duration_days > threshold_days) AS BIGINT) AS users,
  CASE WHEN (SELECT COUNT(*) FROM u) = 0 THEN 0.0 ELSE 100.0 * (SELECT COUNT(*) FROM u WHERE duration_days > threshold_days) / (SELECT COUNT(*) FROM u) END AS percent
FROM t
