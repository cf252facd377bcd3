-- The clean table after merging the raw batch: existing rows plus the batch's
-- valid derived rows, one survivor per (icao24, event_time) by the clean
-- table's rule (earliest snapshot, earliest load, smallest remaining columns).
SELECT icao24, callsign, origin_country, latitude, longitude, baro_altitude, altitude_ft,
       velocity, velocity_kmh, true_track, vertical_rate, on_ground, event_time, snapshot_ts,
       ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY icao24, event_time
      ORDER BY snapshot_ts, ingested_at, callsign NULLS LAST, origin_country NULLS LAST,
               latitude NULLS LAST, longitude NULLS LAST, baro_altitude NULLS LAST,
               altitude_ft NULLS LAST, velocity NULLS LAST, velocity_kmh NULLS LAST,
               true_track NULLS LAST, vertical_rate NULLS LAST, on_ground NULLS LAST) AS rn
  FROM (
    SELECT * FROM clean_observations
    UNION ALL
    SELECT icao24, nullif(trim(callsign, ' '), ''), origin_country, latitude, longitude,
           baro_altitude, round(baro_altitude * 3.28084, 0) + 0e0, velocity,
           round(velocity * 3.6, 1) + 0e0, true_track, vertical_rate, on_ground,
           to_timestamp(last_contact), to_timestamp(snapshot_time), ingested_at
    FROM state_history
    WHERE icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
      AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude)
  )
)
WHERE rn = 1
