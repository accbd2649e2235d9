-- Users per conversion-delay bin, forty equal bins.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY initialSubsStartDate ASC, id ASC) AS rn FROM e),
u AS (
  SELECT userID AS user_id, companyName AS company, customerCreatedTimeUTC AS created_ts, initialSubsStartDate AS start_ts,
    greatest(COALESCE((epoch_us(initialSubsStartDate) - epoch_us(customerCreatedTimeUTC)) / 86400000000.0, 0.0), 0.0) AS delay_days
  FROM pick WHERE rn = 1
),
b AS (SELECT MIN(delay_days) AS lo, MAX(delay_days) AS hi FROM u),
binned AS (
  SELECT u.*, b.lo, (b.hi - b.lo) / 40.0 AS w,
    CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((delay_days - b.lo) / ((b.hi - b.lo) / 40.0)) + 1, 40) END AS INTEGER) AS bin
  FROM u, b
)
SELECT bin, MIN(lo + (bin - 1) * w) AS bin_start, MIN(lo + bin * w) AS bin_end, CAST(COUNT(*) AS BIGINT) AS users
FROM binned GROUP BY bin
