-- Raw rows passing and failing validation, before deduplication.
SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS rejected
FROM (
  SELECT coalesce(icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
                  AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude), false) AS ok
  FROM state_history
)
