-- The refreshed snapshot: every dated source row, all 31 columns unchanged.
SELECT id, userID, siteInstanceID, dateUTC, type, userStatus, customerID, country, email, companyName, productID, recruitMode, customerCreatedTimeUTC, currentPackageName, currentPackageAmountEUR, currentSubsStatus, currentSubsStartDate, currentSubsEndDate, convertedFromTrial, totalRevenueEUR, initialSubsStartDate, lastPaymentReceivedOn, lastAmountPaidEUR, subscriptionUpgradedAt, previousPackageName, previousProductID, subscriptionCanceledAt, cancellationReason, timeCreatedAtUTC, timeUpdatedAtUTC, timeModifiedDB
FROM subscription_events WHERE dateUTC IS NOT NULL
