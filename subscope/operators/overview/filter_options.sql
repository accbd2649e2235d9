-- Distinct countries and raw types with display labels (each blank-separated word capitalised).
WITH e AS (SELECT * FROM subscription_events WHERE dateUTC IS NOT NULL)
SELECT DISTINCT 'country' AS dimension, country AS value, country AS label FROM e WHERE country IS NOT NULL
UNION ALL
SELECT dimension, value,
  array_to_string(list_transform(string_split(value, ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS label
FROM (SELECT DISTINCT 'type' AS dimension, type AS value FROM e WHERE type IS NOT NULL)
