-- Kaplan-Meier estimate of the share of users still subscribed, active users timed to 2025-06-01.
WITH pick AS (
  SELECT *, row_number() OVER (PARTITION BY userID ORDER BY dateUTC DESC, id DESC) AS rn
  FROM subscription_events WHERE dateUTC IS NOT NULL AND initialSubsStartDate IS NOT NULL
), u AS (
  SELECT subscriptionCanceledAt IS NOT NULL AS gone,
    CAST(floor(greatest(epoch_us(COALESCE(subscriptionCanceledAt, TIMESTAMP '2025-06-01 00:00:00')) - epoch_us(initialSubsStartDate), 0) / 86400000000.0) AS INTEGER) AS day
  FROM pick WHERE rn = 1
), d AS (SELECT day, COUNT(*) FILTER (WHERE gone) AS cancelled FROM u GROUP BY day HAVING COUNT(*) FILTER (WHERE gone) > 0),
r AS (SELECT d.day, (SELECT COUNT(*) FROM u WHERE u.day >= d.day) AS at_risk, cancelled FROM d)
SELECT day, at_risk, cancelled, 100.0 * product(1.0 - CAST(cancelled AS DOUBLE) / at_risk) OVER (ORDER BY day) AS survival_percent FROM r
