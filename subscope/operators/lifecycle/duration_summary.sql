-- Subscription duration count, mean, median, minimum and maximum with labels.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY initialSubsStartDate DESC, id DESC) AS rn FROM e),
a AS (
  SELECT userID AS user_id, companyName AS company, initialSubsStartDate AS start_ts, subscriptionCanceledAt AS cancel_ts,
    CASE WHEN subscriptionCanceledAt IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
    greatest((epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate)) / 86400000000.0, 0.0) AS duration_days
  FROM pick WHERE rn = 1
), u AS (SELECT * FROM a WHERE duration_days BETWEEN 0 AND 2000),
s AS (SELECT CAST(COUNT(*) AS BIGINT) AS users, COALESCE(AVG(duration_days), 0.0) AS mean_days, COALESCE(median(duration_days), 0.0) AS median_days,
  COALESCE(MIN(duration_days), 0.0) AS min_days, COALESCE(MAX(duration_days), 0.0) AS max_days FROM u)
SELECT *,
  CASE WHEN mean_days >= 1 THEN printf('%.2f Days', mean_days) ELSE
    (floor(mean_days * 86400)::BIGINT // 3600)::VARCHAR || 'h ' || ((floor(mean_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END AS mean_label,
  CASE WHEN median_days >= 1 THEN printf('%.2f Days', median_days) ELSE
    (floor(median_days * 86400)::BIGINT // 3600)::VARCHAR || 'h ' || ((floor(median_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END AS median_label,
  CASE WHEN min_days >= 1 THEN printf('%.2f Days', min_days) ELSE
    (floor(min_days * 86400)::BIGINT // 3600)::VARCHAR || 'h ' || ((floor(min_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END AS min_label,
  CASE WHEN max_days >= 1 THEN printf('%.2f Days', max_days) ELSE
    (floor(max_days * 86400)::BIGINT // 3600)::VARCHAR || 'h ' || ((floor(max_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END AS max_label
FROM s
