-- Cancellation-based retention per start-month cohort and months on book.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY dateUTC DESC, id DESC) AS rn FROM e),
u AS (
  SELECT userID AS user_id, companyName AS company, initialSubsStartDate AS start_ts, subscriptionCanceledAt AS cancel_ts,
    CASE WHEN subscriptionCanceledAt IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
    greatest((epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate)) / 86400000000.0, 0.0) AS duration_days
  FROM pick WHERE rn = 1
),
c AS (SELECT strftime(start_ts, '%Y-%m') AS cohort, * FROM u),
sizes AS (SELECT cohort, COUNT(user_id) AS cohort_size FROM c GROUP BY 1),
canc AS (
  SELECT cohort, CAST(12 * (year(cancel_ts) - year(start_ts)) + month(cancel_ts) - month(start_ts) AS INTEGER) AS month_on_book,
    COUNT(user_id) AS cancelled
  FROM c WHERE status = 'Cancelled' GROUP BY 1, 2
), r AS (
  SELECT cohort, month_on_book, CAST(cancelled AS BIGINT) AS cancelled, CAST(cohort_size AS BIGINT) AS cohort_size,
    CAST(SUM(cancelled) OVER (PARTITION BY cohort ORDER BY month_on_book ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_cancelled
  FROM canc JOIN sizes USING (cohort)
), ret AS (
  SELECT *, 100.0 - 100.0 * running_cancelled / NULLIF(cohort_size, 0) AS retention_rate FROM r
)
SELECT * FROM ret
