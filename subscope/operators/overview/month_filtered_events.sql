-- Events of November 2023 or February 2024 in DE or NL, any type.
SELECT id AS event_id FROM subscription_events
WHERE dateUTC IS NOT NULL AND strftime(dateUTC, '%Y-%m') IN ('2023-11', '2024-02') AND country IN ('DE', 'NL')
