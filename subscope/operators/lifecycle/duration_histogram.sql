-- Users per duration bin and status, forty equal bins shared by both statuses.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY initialSubsStartDate DESC, id DESC) AS rn FROM e),
a AS (
  SELECT userID AS user_id, companyName AS company, initialSubsStartDate AS start_ts, subscriptionCanceledAt AS cancel_ts,
    CASE WHEN subscriptionCanceledAt IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
    greatest((epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate)) / 86400000000.0, 0.0) AS duration_days
  FROM pick WHERE rn = 1
), u AS (SELECT * FROM a WHERE duration_days BETWEEN 0 AND 2000),
b AS (SELECT MIN(duration_days) AS lo, MAX(duration_days) AS hi FROM u),
binned AS (
  SELECT u.*, b.lo, (b.hi - b.lo) / 40.0 AS w,
    CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((duration_days - b.lo) / ((b.hi - b.lo) / 40.0)) + 1, 40) END AS INTEGER) AS bin
  FROM u, b
)
SELECT bin, MIN(lo + (bin - 1) * w) AS bin_start, MIN(lo + bin * w) AS bin_end, status, CAST(COUNT(*) AS BIGINT) AS users
FROM binned GROUP BY bin, status
