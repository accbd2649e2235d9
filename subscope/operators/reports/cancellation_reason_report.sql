-- Cancellations per month and exit-survey reason, with their share of the month and the mean score.
WITH c AS (
  SELECT strftime(dateUTC, '%Y-%m') AS month,
    CASE WHEN regexp_matches(cancellationReason, '\S') THEN cancellationReason END AS text
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lower(type) = 'cancelled'
), s AS (
  SELECT month, text, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS survey FROM c
), r AS (
  SELECT month,
    CASE WHEN text IS NULL THEN 'not given' WHEN survey IS NULL THEN 'unreadable'
      WHEN json_type(survey, '$.reason') = 'VARCHAR' AND regexp_matches(json_extract_string(survey, '$.reason'), '\S')
        THEN json_extract_string(survey, '$.reason')
      ELSE 'not given' END AS reason,
    CASE WHEN json_type(survey, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(json_extract_string(survey, '$.score') AS DOUBLE) END AS score
  FROM s
)
SELECT month, reason, COUNT(*) AS cancellations,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month) AS percent, AVG(score) AS mean_score
FROM r GROUP BY month, reason
