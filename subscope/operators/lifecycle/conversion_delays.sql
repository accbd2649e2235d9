-- Per user, days from account creation to the earliest subscription start.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY initialSubsStartDate ASC, id ASC) AS rn FROM e),
u AS (
  SELECT userID AS user_id, companyName AS company, customerCreatedTimeUTC AS created_ts, initialSubsStartDate AS start_ts,
    greatest(COALESCE((epoch_us(initialSubsStartDate) - epoch_us(customerCreatedTimeUTC)) / 86400000000.0, 0.0), 0.0) AS delay_days
  FROM pick WHERE rn = 1
)
SELECT * FROM u
