-- Airborne observations per origin country with exact means: altitude to
-- whole feet, speed to tenths of km/h, both rounded half away from zero.
WITH airborne AS (
  SELECT origin_country, altitude_ft AS a, velocity_kmh AS v
  FROM clean_observations WHERE on_ground = false
), sums AS (
  SELECT origin_country, count(*) AS flights,
         sum(CASE WHEN NOT isnan(a) AND NOT isinf(a) THEN round(a * 1e6)::HUGEINT END) AS sa,
         count(a) FILTER (WHERE NOT isnan(a) AND NOT isinf(a)) AS na,
         count(*) FILTER (WHERE isnan(a)) AS nan_a,
         sum(CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN round(v * 1e7)::HUGEINT END) AS sv,
         count(v) FILTER (WHERE NOT isnan(v) AND NOT isinf(v)) AS nv,
         count(*) FILTER (WHERE isnan(v)) AS nan_v
  FROM airborne GROUP BY origin_country
)
SELECT origin_country, flights,
       CASE WHEN nan_a > 0 THEN 'NaN'::DOUBLE WHEN na = 0 THEN NULL
            ELSE (sign(sa) * ((2 * abs(sa) + na * 1000000) // (2 * na * 1000000)))::DOUBLE END
         AS avg_altitude_ft,
       CASE WHEN nan_v > 0 THEN 'NaN'::DOUBLE WHEN nv = 0 THEN NULL
            ELSE (sign(sv) * ((2 * abs(sv) + nv * 1000000) // (2 * nv * 1000000)))::DOUBLE / 10 END
         AS avg_velocity_kmh
FROM sums
