-- Rows of the event table that fail each check, and their percentage.
WITH twice AS (
  SELECT id, row_number() OVER (
    PARTITION BY userID, siteInstanceID, dateUTC, type, userStatus, customerID, country, email, companyName, productID, recruitMode, customerCreatedTimeUTC, currentPackageName, currentPackageAmountEUR, currentSubsStatus, currentSubsStartDate, currentSubsEndDate, convertedFromTrial, totalRevenueEUR, initialSubsStartDate, lastPaymentReceivedOn, lastAmountPaidEUR, subscriptionUpgradedAt, previousPackageName, previousProductID, subscriptionCanceledAt, cancellationReason
    ORDER BY id) > 1 AS repeated FROM subscription_events
),
e AS (SELECT *, lower(type) IN ('new', 'renewed', 'upgraded') AS paid FROM subscription_events JOIN twice USING (id)),
f AS (
  SELECT 'missing_date' AS "check", COUNT(*) FILTER (WHERE dateUTC IS NULL) AS n FROM e
  UNION ALL SELECT 'missing_user', COUNT(*) FILTER (WHERE userID IS NULL) FROM e
  UNION ALL SELECT 'unknown_type', COUNT(*) FILTER (WHERE type IS NULL OR lower(type) NOT IN ('new', 'trial', 'renewed', 'upgraded', 'cancelled')) FROM e
  UNION ALL SELECT 'early_payment', COUNT(*) FILTER (WHERE paid AND lastPaymentReceivedOn < dateUTC) FROM e
  UNION ALL SELECT 'missing_amount', COUNT(*) FILTER (WHERE paid AND lastPaymentReceivedOn IS NOT NULL AND lastAmountPaidEUR IS NULL) FROM e
  UNION ALL SELECT 'cancelled_before_start', COUNT(*) FILTER (WHERE subscriptionCanceledAt < initialSubsStartDate) FROM e
  UNION ALL SELECT 'repeated_event', COUNT(*) FILTER (WHERE repeated) FROM e
)
SELECT "check", CAST(n AS BIGINT) AS "rows", COALESCE(100.0 * n / NULLIF((SELECT COUNT(*) FROM e), 0), 0.0) AS percent FROM f
