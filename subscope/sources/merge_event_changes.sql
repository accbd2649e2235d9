-- The current source table: the latest change per id applied to the snapshot, deletes removed.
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
)
SELECT * FROM cur
