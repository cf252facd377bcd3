-- Every landed file classified by its first defect (malformed, missing_time,
-- short_vector, bad_value) or ok, with its snapshot time and vector count.
WITH v AS (
  SELECT file_id, file_path, CASE WHEN json_valid(body) THEN body END AS doc
  FROM landed_snapshots
), f AS (
  SELECT file_id, file_path, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS body
  FROM v
), g AS (
  SELECT *, json_type(body, '$.states') AS st, json_type(body, '$.time') AS tt
  FROM f
), items AS (
  SELECT file_id, unnest(json_extract(body, '$.states[*]')) AS item
  FROM g WHERE st = 'ARRAY'
), checked AS (
  SELECT file_id,
         bool_or(json_type(item) <> 'ARRAY' OR json_array_length(item) < 17) AS short,
         bool_or(NOT (
              json_type(item, '$[0]') IN ('VARCHAR', 'NULL')
          AND json_type(item, '$[1]') IN ('VARCHAR', 'NULL')
          AND json_type(item, '$[2]') IN ('VARCHAR', 'NULL')
          AND json_type(item, '$[3]') IN ('BIGINT', 'UBIGINT', 'NULL')
          AND json_type(item, '$[4]') IN ('BIGINT', 'UBIGINT', 'NULL')
          AND json_type(item, '$[5]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND json_type(item, '$[6]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND json_type(item, '$[7]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND json_type(item, '$[8]') IN ('BOOLEAN', 'NULL')
          AND json_type(item, '$[9]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND json_type(item, '$[10]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND json_type(item, '$[11]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND (json_type(item, '$[12]') = 'NULL'
               OR (json_type(item, '$[12]') = 'ARRAY'
                   AND len(list_filter(json_extract(item, '$[12][*]'),
                                       lambda x: json_type(x) NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0))
          AND json_type(item, '$[13]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          AND json_type(item, '$[14]') IN ('VARCHAR', 'NULL')
          AND json_type(item, '$[15]') IN ('BOOLEAN', 'NULL')
          AND json_type(item, '$[16]') IN ('BIGINT', 'UBIGINT', 'NULL'))) AS bad
  FROM items GROUP BY file_id
), s AS (
  SELECT g.*, c.short, c.bad,
         is_obj AND (st IS NULL OR st IN ('NULL', 'ARRAY')) AS well_formed
  FROM g LEFT JOIN checked c USING (file_id)
)
SELECT file_id, file_path,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN tt IS NULL OR tt NOT IN ('BIGINT', 'UBIGINT') THEN 'missing_time'
            WHEN coalesce(short, false) THEN 'short_vector'
            WHEN coalesce(bad, false) THEN 'bad_value'
            ELSE 'ok' END AS status,
       CASE WHEN well_formed AND tt IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.time')::BIGINT END
         AS snapshot_time,
       CASE WHEN well_formed THEN (CASE WHEN st = 'ARRAY' THEN json_array_length(body, '$.states') ELSE 0 END)::BIGINT END
         AS vectors
FROM s
