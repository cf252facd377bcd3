-- Five-minute slots of the raw history's span that have no clean row.
WITH loaded AS (
  SELECT CAST(floor(snapshot_time / 300.0) * 300 AS BIGINT) AS slot, count(*) AS raw_rows
  FROM state_history WHERE snapshot_time IS NOT NULL GROUP BY 1
), grid AS (
  SELECT unnest(generate_series((SELECT min(slot) FROM loaded), (SELECT max(slot) FROM loaded), 300)) AS slot
), kept AS (
  SELECT DISTINCT CAST(floor(epoch(snapshot_ts) / 300) * 300 AS BIGINT) AS slot FROM clean_observations WHERE snapshot_ts IS NOT NULL
)
SELECT to_timestamp(slot) AS slot_start, coalesce(raw_rows, 0) AS raw_rows
FROM grid LEFT JOIN loaded USING (slot) WHERE slot NOT IN (SELECT slot FROM kept)
