"""Streams of landed snapshot files and the rows decoded from them.

The landing folder holds Parquet files of landed-file rows (file_id,
file_path, landed_at, body); the file source picks up new files in
modification-time order and records in its checkpoint which files each
micro-batch took, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamReader

from statevec.schemas import BRONZE_COLUMNS, LANDED_SCHEMA
from statevec.sources.snapshots import explode_vectors, parse_envelopes


#: Bytes of files that a micro-batch takes unless a number of files is given.
#: A batch has fixed costs, so a backlog must not become more batches just
#: because it lies in more files. Batches keep no rows in memory, and each one
#: rewrites the contact dates it touches, so few large ones are best.
BATCH_BYTES = 1 << 30


def limit_batches(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Bound what one micro-batch takes: by files if ``max_files`` is given, else by bytes."""
    if max_files:
        return reader.option("maxFilesPerTrigger", int(max_files))
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def read_landed_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed files as a stream, one row per file, oldest files first."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    return limit_batches(reader, max_files_per_trigger).parquet(landing)


def batch_instant() -> Column:
    """The micro-batch's timestamp: one value for every row of a batch,
    kept in the offset log, so a replayed batch gets the same value."""
    return F.current_timestamp()


def raw_rows(landed: DataFrame) -> DataFrame:
    """Raw rows of every loadable file, stamped with the batch instant."""
    rows = explode_vectors(parse_envelopes(landed))
    return rows.withColumn("ingested_at", batch_instant()).select(*BRONZE_COLUMNS)
