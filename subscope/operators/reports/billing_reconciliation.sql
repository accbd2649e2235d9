-- Users whose billed revenue differs from their recorded payments.
WITH twice AS (
  SELECT id, row_number() OVER (
    PARTITION BY userID, siteInstanceID, dateUTC, type, userStatus, customerID, country, email, companyName, productID, recruitMode, customerCreatedTimeUTC, currentPackageName, currentPackageAmountEUR, currentSubsStatus, currentSubsStartDate, currentSubsEndDate, convertedFromTrial, totalRevenueEUR, initialSubsStartDate, lastPaymentReceivedOn, lastAmountPaidEUR, subscriptionUpgradedAt, previousPackageName, previousProductID, subscriptionCanceledAt, cancellationReason
    ORDER BY id) > 1 AS repeated FROM subscription_events
),
e AS (
  SELECT *, COALESCE(lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) IN ('new', 'renewed', 'upgraded'), FALSE) AS paid
  FROM subscription_events JOIN twice USING (id) WHERE NOT repeated AND dateUTC IS NOT NULL AND userID IS NOT NULL
),
last_total AS (
  SELECT userID, totalRevenueEUR FROM e WHERE totalRevenueEUR IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userID ORDER BY dateUTC DESC, id DESC) = 1
),
u AS (
  SELECT userID, COALESCE(SUM(lastAmountPaidEUR) FILTER (WHERE paid), 0) AS recorded, COUNT(*) FILTER (WHERE paid AND lastAmountPaidEUR IS NULL) AS missing_amounts
  FROM e GROUP BY 1
)
SELECT userID AS user_id, CAST(totalRevenueEUR AS DECIMAL(20, 2)) AS billed, CAST(recorded AS DECIMAL(20, 2)) AS recorded,
  CAST(totalRevenueEUR - recorded AS DECIMAL(20, 2)) AS difference, CAST(missing_amounts AS BIGINT) AS missing_amounts
FROM u LEFT JOIN last_total USING (userID) WHERE (totalRevenueEUR - recorded) IS DISTINCT FROM 0
