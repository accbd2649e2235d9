-- Zero-filled daily churn and inflow counts by payment date.
WITH r AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t0
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
c AS (
  SELECT days.day, COUNT(r.t0) FILTER (WHERE r.t0 = 'cancelled') AS churn,
    COUNT(r.t0) FILTER (WHERE r.t0 IN ('new', 'renewed', 'upgraded', 'trial')) AS inflow
  FROM days LEFT JOIN r USING (day) GROUP BY days.day
)
SELECT day, CAST(churn AS BIGINT) AS churn, CAST(inflow AS BIGINT) AS inflow FROM c
