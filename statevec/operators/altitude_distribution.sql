-- Airborne observations per altitude band; null and NaN fall in the top band.
SELECT altitude_band, band_order::INTEGER AS band_order, count(*) AS flights
FROM (
  SELECT CASE WHEN altitude_ft < 10000 THEN '0-10k ft' WHEN altitude_ft < 20000 THEN '10-20k ft'
              WHEN altitude_ft < 30000 THEN '20-30k ft' ELSE '30k+ ft' END AS altitude_band,
         CASE WHEN altitude_ft < 10000 THEN 1 WHEN altitude_ft < 20000 THEN 2
              WHEN altitude_ft < 30000 THEN 3 ELSE 4 END AS band_order
  FROM clean_observations WHERE on_ground = false
)
GROUP BY altitude_band, band_order
