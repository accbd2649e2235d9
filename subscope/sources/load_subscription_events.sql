-- Dated source rows under canonical names.
SELECT
  id AS event_id,
  userID AS user_id,
  dateUTC AS event_ts,
  type AS event_type,
  country AS country,
  companyName AS company,
  customerCreatedTimeUTC AS created_ts,
  currentPackageName AS package,
  currentPackageAmountEUR AS list_price,
  initialSubsStartDate AS start_ts,
  lastPaymentReceivedOn AS payment_ts,
  lastAmountPaidEUR AS amount,
  subscriptionCanceledAt AS cancel_ts
FROM subscription_events WHERE dateUTC IS NOT NULL
