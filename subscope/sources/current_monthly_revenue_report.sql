-- Monthly settled revenue on the current table after applying the change feed.
WITH snap AS (
  SELECT id, userID, siteInstanceID, dateUTC, type, userStatus, customerID, country, email, companyName, productID, recruitMode, customerCreatedTimeUTC, currentPackageName, currentPackageAmountEUR, currentSubsStatus, currentSubsStartDate, currentSubsEndDate, convertedFromTrial, totalRevenueEUR, initialSubsStartDate, lastPaymentReceivedOn, lastAmountPaidEUR, subscriptionUpgradedAt, previousPackageName, previousProductID, subscriptionCanceledAt, cancellationReason, timeCreatedAtUTC, timeUpdatedAtUTC, timeModifiedDB, 0 AS changed, CAST(NULL AS TIMESTAMP) AS modified, CAST(NULL AS TIMESTAMP) AS extracted, CAST(NULL AS VARCHAR) AS change_op
  FROM subscription_events WHERE dateUTC IS NOT NULL
), feed AS (
  SELECT id, userID, siteInstanceID, dateUTC, type, userStatus, customerID, country, email, companyName, productID, recruitMode, customerCreatedTimeUTC, currentPackageName, currentPackageAmountEUR, currentSubsStatus, currentSubsStartDate, currentSubsEndDate, convertedFromTrial, totalRevenueEUR, initialSubsStartDate, lastPaymentReceivedOn, lastAmountPaidEUR, subscriptionUpgradedAt, previousPackageName, previousProductID, subscriptionCanceledAt, cancellationReason, timeCreatedAtUTC, timeUpdatedAtUTC, timeModifiedDB, 1 AS changed, timeModifiedDB AS modified, extracted_at AS extracted, change_op FROM event_changes
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed DESC, modified DESC NULLS LAST, extracted DESC NULLS LAST) AS rn
  FROM (SELECT * FROM snap UNION ALL SELECT * FROM feed)
), cur AS (
  SELECT id, userID, siteInstanceID, dateUTC, type, userStatus, customerID, country, email, companyName, productID, recruitMode, customerCreatedTimeUTC, currentPackageName, currentPackageAmountEUR, currentSubsStatus, currentSubsStartDate, currentSubsEndDate, convertedFromTrial, totalRevenueEUR, initialSubsStartDate, lastPaymentReceivedOn, lastAmountPaidEUR, subscriptionUpgradedAt, previousPackageName, previousProductID, subscriptionCanceledAt, cancellationReason, timeCreatedAtUTC, timeUpdatedAtUTC, timeModifiedDB FROM versions WHERE rn = 1 AND COALESCE(change_op, '') <> 'delete' AND dateUTC IS NOT NULL
),
days AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, SUM(lastAmountPaidEUR) AS revenue
  FROM cur
  WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NOT NULL AND type IS NOT NULL
    AND lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC
  GROUP BY 1
), ranked AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY revenue DESC, day) AS hi,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY revenue ASC, day) AS lo
  FROM days
)
SELECT month,
  CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue,
  CAST(SUM(revenue) AS DOUBLE) / day(last_day(MIN(day))) AS per_calendar_day,
  CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS per_active_day,
  MAX(CASE WHEN hi = 1 THEN day END) AS best_day,
  CAST(MAX(CASE WHEN hi = 1 THEN revenue END) AS DECIMAL(20,2)) AS best_revenue,
  MAX(CASE WHEN lo = 1 THEN day END) AS worst_day,
  CAST(MAX(CASE WHEN lo = 1 THEN revenue END) AS DECIMAL(20,2)) AS worst_revenue
FROM ranked GROUP BY month
