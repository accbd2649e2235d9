-- Zero-filled daily counts per normalized type by payment date, with the total.
WITH r AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t0
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL
),
v AS (SELECT day, CASE WHEN t0 IN ('canceled', 'cancellation') THEN 'cancelled' ELSE t0 END AS t FROM r),
k AS (SELECT * FROM v WHERE t IN ('new', 'trial', 'renewed', 'upgraded', 'cancelled')),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
c AS (
  SELECT days.day,
    COUNT(k.t) FILTER (WHERE k.t = 'new') AS new, COUNT(k.t) FILTER (WHERE k.t = 'trial') AS trial,
    COUNT(k.t) FILTER (WHERE k.t = 'renewed') AS renewed, COUNT(k.t) FILTER (WHERE k.t = 'upgraded') AS upgraded,
    COUNT(k.t) FILTER (WHERE k.t = 'cancelled') AS cancelled
  FROM days LEFT JOIN k USING (day) GROUP BY days.day
)
SELECT day, CAST(new AS BIGINT) AS new, CAST(trial AS BIGINT) AS trial, CAST(renewed AS BIGINT) AS renewed,
  CAST(upgraded AS BIGINT) AS upgraded, CAST(cancelled AS BIGINT) AS cancelled,
  CAST(new + trial + renewed + upgraded + cancelled AS BIGINT) AS total
FROM c
