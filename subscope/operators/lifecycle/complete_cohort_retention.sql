-- Retention of every start-month cohort in every month on book, also where nobody cancelled.
WITH pick AS (
  SELECT *, row_number() OVER (PARTITION BY userID ORDER BY dateUTC DESC, id DESC) AS rn
  FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL
),
u AS (
  SELECT userID, strftime(initialSubsStartDate, '%Y-%m') AS cohort,
    CAST(12 * (year(subscriptionCanceledAt) - year(initialSubsStartDate))
         + month(subscriptionCanceledAt) - month(initialSubsStartDate) AS INTEGER) AS lost_after
  FROM pick WHERE rn = 1
),
cohorts AS (SELECT cohort, COUNT(userID) AS cohort_size FROM u GROUP BY 1),
months AS (
  SELECT CAST(unnest(generate_series(least(COALESCE(MIN(lost_after), 0), 0), greatest(COALESCE(MAX(lost_after), 0), 0))) AS INTEGER) AS month_on_book
  FROM u
),
cells AS (
  SELECT c.cohort, m.month_on_book, c.cohort_size, COUNT(u.userID) AS running_cancelled
  FROM cohorts c CROSS JOIN months m LEFT JOIN u ON u.cohort = c.cohort AND u.lost_after <= m.month_on_book
  GROUP BY ALL
)
SELECT *, COALESCE(100.0 - 100.0 * running_cancelled / NULLIF(cohort_size, 0), 100.0) AS retention_rate FROM cells
