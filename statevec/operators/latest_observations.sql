-- The twenty clean rows with the newest contact time, then by address.
SELECT * FROM clean_observations
ORDER BY event_time DESC NULLS LAST, icao24 ASC
LIMIT 20
