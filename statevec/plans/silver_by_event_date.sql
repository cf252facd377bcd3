-- Clean rows per contact date before and after merging the raw rows (merged
-- is the clean table after the merge, batch the clean rows of the raw ones).
WITH compared AS (
  SELECT m.event_time::DATE AS event_date, c.icao24 IS NULL AS is_new,
         c.icao24 IS NOT NULL AND (m.callsign, m.origin_country, m.latitude, m.longitude, m.baro_altitude, m.altitude_ft, m.velocity,
           m.velocity_kmh, m.true_track, m.vertical_rate, m.on_ground, m.snapshot_ts, m.ingested_at)
         IS DISTINCT FROM (c.callsign, c.origin_country, c.latitude, c.longitude, c.baro_altitude, c.altitude_ft, c.velocity,
           c.velocity_kmh, c.true_track, c.vertical_rate, c.on_ground, c.snapshot_ts, c.ingested_at) AS is_beaten
  FROM merged m LEFT JOIN clean_observations c
    ON m.icao24 = c.icao24 AND m.event_time IS NOT DISTINCT FROM c.event_time
), batch_dates AS (SELECT DISTINCT event_time::DATE AS event_date, true AS touched FROM batch)
SELECT d.event_date, count(*) FILTER (WHERE NOT is_new) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (WHERE is_new) AS inserted, count(*) FILTER (WHERE is_beaten) AS replaced,
       coalesce(bool_or(touched), false) AS touched
FROM compared d LEFT JOIN batch_dates b ON d.event_date IS NOT DISTINCT FROM b.event_date
GROUP BY d.event_date
