-- Users, trials, conversions, payers, cancellations and settled revenue per acquisition channel.
WITH e AS (
  SELECT *, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t,
    row_number() OVER (PARTITION BY userID ORDER BY dateUTC, id, recruitMode NULLS FIRST) AS rn
  FROM subscription_events WHERE dateUTC IS NOT NULL AND userID IS NOT NULL
), trials AS (SELECT userID, MIN(dateUTC) AS trial FROM e WHERE t = 'trial' GROUP BY 1),
c AS (SELECT userID, COALESCE(recruitMode, 'Unknown') AS channel FROM e WHERE rn = 1)
SELECT channel, COUNT(DISTINCT userID) AS users, COUNT(DISTINCT userID) FILTER (WHERE trial IS NOT NULL) AS trial_users,
  COUNT(DISTINCT userID) FILTER (WHERE t IN ('new', 'renewed', 'upgraded') AND dateUTC >= trial) AS converted_users,
  COALESCE(100.0 * COUNT(DISTINCT userID) FILTER (WHERE t IN ('new', 'renewed', 'upgraded') AND dateUTC >= trial)
    / NULLIF(COUNT(DISTINCT userID) FILTER (WHERE trial IS NOT NULL), 0), 0.0) AS conversion_percent,
  COUNT(DISTINCT userID) FILTER (WHERE t IN ('new', 'renewed', 'upgraded')) AS paid_users,
  COUNT(DISTINCT userID) FILTER (WHERE t = 'cancelled') AS cancelled_users,
  COALESCE(SUM(lastAmountPaidEUR) FILTER (WHERE t IN ('new', 'renewed', 'upgraded') AND lastPaymentReceivedOn >= dateUTC), 0) AS revenue
FROM e JOIN c USING (userID) LEFT JOIN trials USING (userID) GROUP BY channel
