-- Raw rows breaking each rule; a row counts under every rule it breaks.
SELECT 'missing_id' AS rule, count(*) FILTER (WHERE icao24 IS NULL) AS violations FROM state_history
UNION ALL
SELECT 'missing_position', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM state_history
UNION ALL
SELECT 'latitude_out_of_range',
       count(*) FILTER (WHERE latitude IS NOT NULL AND (isnan(latitude) OR latitude NOT BETWEEN -90 AND 90))
FROM state_history
UNION ALL
SELECT 'longitude_out_of_range',
       count(*) FILTER (WHERE longitude IS NOT NULL AND (isnan(longitude) OR longitude NOT BETWEEN -180 AND 180))
FROM state_history
