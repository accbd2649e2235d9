-- Months with events and their long and short labels.
SELECT DISTINCT strftime(dateUTC, '%Y-%m') AS month, strftime(dateUTC, '%B %Y') AS label, strftime(dateUTC, '%b %Y') AS short_label
FROM subscription_events WHERE dateUTC IS NOT NULL
