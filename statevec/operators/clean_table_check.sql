-- Contacts on which the stored clean table and one rebuilt from the raw
-- history (rebuilt) disagree.
WITH both_tables AS (
  SELECT coalesce(s.here, false) AS stored, coalesce(r.here, false) AS built,
         CASE WHEN s.here THEN s.icao24 ELSE r.icao24 END AS icao24,
         CASE WHEN s.here THEN s.event_time ELSE r.event_time END AS event_time,
         list_filter([
           CASE WHEN s.callsign IS DISTINCT FROM r.callsign THEN 'callsign' END,
           CASE WHEN s.origin_country IS DISTINCT FROM r.origin_country THEN 'origin_country' END,
           CASE WHEN s.latitude IS DISTINCT FROM r.latitude THEN 'latitude' END,
           CASE WHEN s.longitude IS DISTINCT FROM r.longitude THEN 'longitude' END,
           CASE WHEN s.baro_altitude IS DISTINCT FROM r.baro_altitude THEN 'baro_altitude' END,
           CASE WHEN s.altitude_ft IS DISTINCT FROM r.altitude_ft THEN 'altitude_ft' END,
           CASE WHEN s.velocity IS DISTINCT FROM r.velocity THEN 'velocity' END,
           CASE WHEN s.velocity_kmh IS DISTINCT FROM r.velocity_kmh THEN 'velocity_kmh' END,
           CASE WHEN s.true_track IS DISTINCT FROM r.true_track THEN 'true_track' END,
           CASE WHEN s.vertical_rate IS DISTINCT FROM r.vertical_rate THEN 'vertical_rate' END,
           CASE WHEN s.on_ground IS DISTINCT FROM r.on_ground THEN 'on_ground' END,
           CASE WHEN s.snapshot_ts IS DISTINCT FROM r.snapshot_ts THEN 'snapshot_ts' END,
           CASE WHEN s.ingested_at IS DISTINCT FROM r.ingested_at THEN 'ingested_at' END
         ], lambda c: c IS NOT NULL) AS differing
  FROM (SELECT *, true AS here FROM clean_observations) s
  FULL JOIN (SELECT *, true AS here FROM rebuilt) r
    ON s.icao24 = r.icao24 AND s.event_time IS NOT DISTINCT FROM r.event_time
)
SELECT icao24, event_time,
       CASE WHEN NOT stored THEN 'missing' WHEN NOT built THEN 'extra' ELSE 'changed' END AS difference,
       CASE WHEN stored AND built THEN differing END AS changed_columns
FROM both_tables WHERE NOT (stored AND built AND len(differing) = 0)
