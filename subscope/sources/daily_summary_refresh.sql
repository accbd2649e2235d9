-- Events and payments by day, country, type and settlement on the current table.
WITH feed AS (
  SELECT * FROM event_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY timeModifiedDB DESC, extracted_at DESC) = 1
),
cur AS (
  SELECT dateUTC, lastPaymentReceivedOn, country, type, lastAmountPaidEUR FROM subscription_events WHERE id NOT IN (SELECT id FROM feed)
  UNION ALL
  SELECT dateUTC, lastPaymentReceivedOn, country, type, lastAmountPaidEUR FROM feed WHERE change_op <> 'delete'
)
SELECT CAST(dateUTC AS DATE) AS event_day, CAST(lastPaymentReceivedOn AS DATE) AS payment_day, country, type,
  COALESCE(lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC, FALSE) AS settled,
  COUNT(*) AS events, COUNT(lastAmountPaidEUR) AS payments, CAST(COALESCE(SUM(lastAmountPaidEUR), 0) AS DECIMAL(20, 2)) AS amount
FROM cur WHERE dateUTC IS NOT NULL GROUP BY ALL
