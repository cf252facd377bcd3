-- Raw rows failing validation with the first rule they break.
SELECT * FROM (
  SELECT *, CASE WHEN icao24 IS NULL THEN 'missing_id'
                 WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position'
                 WHEN isnan(latitude) OR latitude NOT BETWEEN -90 AND 90
                   OR isnan(longitude) OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            END AS reject_reason
  FROM state_history
) WHERE reject_reason IS NOT NULL
