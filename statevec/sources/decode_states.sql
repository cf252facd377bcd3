-- One typed row per vector of every loadable file, with its snapshot time.
-- Reads envelope_validation's result as the view file_status.
SELECT v ->> '$[0]' AS icao24, v ->> '$[1]' AS callsign, v ->> '$[2]' AS origin_country,
       (v -> '$[3]')::BIGINT AS time_position, (v -> '$[4]')::BIGINT AS last_contact,
       (v -> '$[5]')::DOUBLE AS longitude, (v -> '$[6]')::DOUBLE AS latitude,
       (v -> '$[7]')::DOUBLE AS baro_altitude, (v -> '$[8]')::BOOLEAN AS on_ground,
       (v -> '$[9]')::DOUBLE AS velocity, (v -> '$[10]')::DOUBLE AS true_track,
       (v -> '$[11]')::DOUBLE AS vertical_rate, (v -> '$[12]')::BIGINT[] AS sensors,
       (v -> '$[13]')::DOUBLE AS geo_altitude, v ->> '$[14]' AS squawk,
       (v -> '$[15]')::BOOLEAN AS spi, (v -> '$[16]')::BIGINT AS position_source,
       snapshot_time
FROM (
  SELECT s.file_id, s.snapshot_time, unnest(json_extract(l.body, '$.states[*]')) AS v
  FROM (SELECT file_id, snapshot_time FROM file_status WHERE status = 'ok' AND vectors > 0) s
  JOIN landed_snapshots l USING (file_id)
)
