-- The all-text export typed into canonical columns; bad values become NULL.
SELECT
  CASE WHEN regexp_matches(id, '^-?\d+$') THEN TRY_CAST(id AS BIGINT) END AS event_id,
  CASE WHEN regexp_matches(userID, '^-?\d+$') THEN TRY_CAST(userID AS BIGINT) END AS user_id,
  CASE WHEN regexp_matches(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 2) AS TIMESTAMP) - (CASE WHEN length(regexp_extract(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3)) = 6 THEN (CASE WHEN substr(regexp_extract(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(dateUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 5, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE END AS event_ts,
  type AS event_type,
  country AS country,
  companyName AS company,
  CASE WHEN regexp_matches(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 2) AS TIMESTAMP) - (CASE WHEN length(regexp_extract(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3)) = 6 THEN (CASE WHEN substr(regexp_extract(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(customerCreatedTimeUTC, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 5, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE END AS created_ts,
  currentPackageName AS package,
  CASE WHEN regexp_matches(currentPackageAmountEUR, '^-?\d+(\.\d{1,2})?$') THEN TRY_CAST(currentPackageAmountEUR AS DECIMAL(10,2)) END AS list_price,
  CASE WHEN regexp_matches(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 2) AS TIMESTAMP) - (CASE WHEN length(regexp_extract(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3)) = 6 THEN (CASE WHEN substr(regexp_extract(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(initialSubsStartDate, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 5, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE END AS start_ts,
  CASE WHEN regexp_matches(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 2) AS TIMESTAMP) - (CASE WHEN length(regexp_extract(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3)) = 6 THEN (CASE WHEN substr(regexp_extract(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(lastPaymentReceivedOn, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 5, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE END AS payment_ts,
  CASE WHEN regexp_matches(lastAmountPaidEUR, '^-?\d+(\.\d{1,2})?$') THEN TRY_CAST(lastAmountPaidEUR AS DECIMAL(10,2)) END AS amount,
  CASE WHEN regexp_matches(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 2) AS TIMESTAMP) - (CASE WHEN length(regexp_extract(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3)) = 6 THEN (CASE WHEN substr(regexp_extract(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(subscriptionCanceledAt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$', 3), 5, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE END AS cancel_ts
FROM event_exports
