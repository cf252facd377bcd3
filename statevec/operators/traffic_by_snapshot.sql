-- Per snapshot: all clean rows, airborne rows and grounded rows.
SELECT snapshot_ts, count(*) AS total,
       count(*) FILTER (WHERE on_ground = false) AS airborne,
       count(*) FILTER (WHERE on_ground = true) AS grounded
FROM clean_observations GROUP BY snapshot_ts
