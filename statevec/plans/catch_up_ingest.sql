-- States of loadable files (decoded) that the raw history lacks, each once.
SELECT DISTINCT * FROM decoded
EXCEPT
SELECT * EXCLUDE (ingested_at) FROM state_history
