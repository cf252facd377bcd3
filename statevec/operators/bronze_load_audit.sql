-- One row per load with its rows, distinct addresses and load number.
SELECT snapshot_time, ingested_at, row_count, distinct_aircraft,
       (rank() OVER (PARTITION BY snapshot_time ORDER BY ingested_at))::INTEGER AS load_no
FROM (
  SELECT snapshot_time, ingested_at, count(*) AS row_count, count(DISTINCT icao24) AS distinct_aircraft
  FROM state_history GROUP BY snapshot_time, ingested_at
)
