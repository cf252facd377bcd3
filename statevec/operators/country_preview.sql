-- Airborne observations per origin country and their exact mean altitude,
-- rounded half away from zero to whole feet.
WITH sums AS (
  SELECT origin_country, count(*) AS flights,
         sum(CASE WHEN NOT isnan(altitude_ft) AND NOT isinf(altitude_ft) THEN round(altitude_ft * 1e6)::HUGEINT END) AS sa,
         count(altitude_ft) FILTER (WHERE NOT isnan(altitude_ft) AND NOT isinf(altitude_ft)) AS na,
         count(*) FILTER (WHERE isnan(altitude_ft)) AS nan_a
  FROM clean_observations WHERE on_ground = false GROUP BY origin_country
)
SELECT origin_country, flights,
       CASE WHEN nan_a > 0 THEN 'NaN'::DOUBLE WHEN na = 0 THEN NULL
            ELSE (sign(sa) * ((2 * abs(sa) + na * 1000000) // (2 * na * 1000000)))::DOUBLE END
         AS avg_altitude_ft
FROM sums
