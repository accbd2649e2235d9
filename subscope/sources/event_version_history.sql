-- Every version of every event with the span in which it held.
WITH latest AS (
  SELECT * FROM event_changes QUALIFY row_number() OVER (PARTITION BY id, timeModifiedDB ORDER BY extracted_at DESC) = 1
),
versions AS (
  SELECT CAST(NULL AS TIMESTAMP) AS valid_from, FALSE AS gone, * FROM subscription_events
  UNION ALL
  SELECT timeModifiedDB, change_op = 'delete', * EXCLUDE (change_op, extracted_at) FROM latest
),
spans AS (
  SELECT valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to, * EXCLUDE (valid_from) FROM versions
)
SELECT * EXCLUDE (gone) FROM spans WHERE NOT gone AND dateUTC IS NOT NULL
