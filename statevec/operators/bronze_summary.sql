-- Raw rows, exact distinct addresses and the latest load time.
SELECT count(*) AS row_count, count(DISTINCT icao24) AS distinct_aircraft,
       max(ingested_at) AS last_ingested_at
FROM state_history
