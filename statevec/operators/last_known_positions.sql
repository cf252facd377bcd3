-- Per aircraft, the clean observation with the newest contact time; a null
-- contact time counts as the oldest.
SELECT icao24, callsign, latitude, longitude, altitude_ft, on_ground, event_time, snapshot_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY event_time DESC NULLS LAST) AS rn
  FROM clean_observations
)
WHERE rn = 1
