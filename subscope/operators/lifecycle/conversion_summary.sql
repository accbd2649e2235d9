-- Conversion delay count, mean, median, minimum and maximum with readable labels.
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL),
pick AS (SELECT *, row_number() OVER (PARTITION BY userID ORDER BY initialSubsStartDate ASC, id ASC) AS rn FROM e),
u AS (
  SELECT userID AS user_id, companyName AS company, customerCreatedTimeUTC AS created_ts, initialSubsStartDate AS start_ts,
    greatest(COALESCE((epoch_us(initialSubsStartDate) - epoch_us(customerCreatedTimeUTC)) / 86400000000.0, 0.0), 0.0) AS delay_days
  FROM pick WHERE rn = 1
),
s AS (SELECT CAST(COUNT(*) AS BIGINT) AS users, COALESCE(AVG(delay_days), 0.0) AS mean_days, COALESCE(median(delay_days), 0.0) AS median_days,
  COALESCE(MIN(delay_days), 0.0) AS min_days, COALESCE(MAX(delay_days), 0.0) AS max_days FROM u)
SELECT *,
  CASE WHEN mean_days >= 1 THEN printf('%.2f Days', mean_days) ELSE concat_ws(' ',
    CASE WHEN floor(mean_days * 86400)::BIGINT // 3600 > 0 THEN (floor(mean_days * 86400)::BIGINT // 3600)::VARCHAR || 'h' END,
    CASE WHEN (floor(mean_days * 86400)::BIGINT % 3600) // 60 > 0 THEN ((floor(mean_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END,
    (floor(mean_days * 86400)::BIGINT % 60)::VARCHAR || 's') END AS mean_label,
  CASE WHEN median_days >= 1 THEN printf('%.2f Days', median_days) ELSE concat_ws(' ',
    CASE WHEN floor(median_days * 86400)::BIGINT // 3600 > 0 THEN (floor(median_days * 86400)::BIGINT // 3600)::VARCHAR || 'h' END,
    CASE WHEN (floor(median_days * 86400)::BIGINT % 3600) // 60 > 0 THEN ((floor(median_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END,
    (floor(median_days * 86400)::BIGINT % 60)::VARCHAR || 's') END AS median_label,
  CASE WHEN min_days >= 1 THEN printf('%.2f Days', min_days) ELSE concat_ws(' ',
    CASE WHEN floor(min_days * 86400)::BIGINT // 3600 > 0 THEN (floor(min_days * 86400)::BIGINT // 3600)::VARCHAR || 'h' END,
    CASE WHEN (floor(min_days * 86400)::BIGINT % 3600) // 60 > 0 THEN ((floor(min_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END,
    (floor(min_days * 86400)::BIGINT % 60)::VARCHAR || 's') END AS min_label,
  CASE WHEN max_days >= 1 THEN printf('%.2f Days', max_days) ELSE concat_ws(' ',
    CASE WHEN floor(max_days * 86400)::BIGINT // 3600 > 0 THEN (floor(max_days * 86400)::BIGINT // 3600)::VARCHAR || 'h' END,
    CASE WHEN (floor(max_days * 86400)::BIGINT % 3600) // 60 > 0 THEN ((floor(max_days * 86400)::BIGINT % 3600) // 60)::VARCHAR || 'm' END,
    (floor(max_days * 86400)::BIGINT % 60)::VARCHAR || 's') END AS max_label
FROM s
