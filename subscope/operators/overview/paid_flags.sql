-- Never-NULL paid-type and settled flags per event.
SELECT id AS event_id,
  COALESCE(lower(type) IN ('new', 'renewed', 'upgraded'), false) AS is_paid_type,
  COALESCE(lower(type) IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC, false) AS is_settled
FROM subscription_events WHERE dateUTC IS NOT NULL
