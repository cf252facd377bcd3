-- Positions of the clean rows kept under the newest snapshot.
SELECT icao24, callsign, latitude, longitude, altitude_ft, on_ground, snapshot_ts
FROM clean_observations
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM clean_observations)
