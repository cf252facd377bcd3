"""Streaming a folder of JSON snapshot files straight into the raw table.

Every file is read whole and known by its name. A micro-batch parses each of its
files once and writes one folder, in which the rows of loadable files and the
record of rejected ones lie side by side. A batch that is run again after a
failure replaces its own folder, so no file is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from statevec.schemas import BRONZE_SCHEMA, STATE_VECTOR_FIELDS
from statevec.sources.snapshots import OK, parse_envelopes
from statevec.streaming.landed import limit_batches

LOADED, REJECTED = "loaded", "rejected"

FILE_ROWS = T.StructType([T.StructField("file_id", T.LongType()), *BRONZE_SCHEMA.fields])
_STORED = T.StructType([
    *FILE_ROWS.fields, T.StructField("file_path", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("batch", T.LongType()), T.StructField("outcome", T.StringType()),
])


def read_json_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The JSON files landing in a folder as a stream, one row per file, oldest
    first. ``file_id`` is the number that names the file, null if none does."""
    reader = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.json")
    return limit_batches(reader, max_files_per_trigger).load(landing).select(
        F.regexp_extract("_metadata.file_name", r"^(-?[0-9]+)\.json$", 1).try_cast("bigint").alias("file_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def files_to_rows(landed: DataFrame) -> DataFrame:
    """Raw rows of loadable files and one row for each rejected file, told
    apart by ``outcome``. Snapshots without vectors give no row."""
    rejected = F.col("status") != F.lit(OK)
    vectors = parse_envelopes(landed).select(
        "file_id", "file_path", "snapshot_time", F.when(rejected, F.col("status")).alias("reason"), F.explode_outer("states").alias("_v")
    ).where(F.col("_v").isNotNull() | F.col("reason").isNotNull())
    typed = [F.variant_get(F.get("_v", i), "$", type_.simpleString()).alias(name) for i, (name, type_) in enumerate(STATE_VECTOR_FIELDS)]
    return vectors.select(
        "file_id", *typed, "snapshot_time", F.current_timestamp().alias("ingested_at"), "file_path", "reason",
        F.when(F.col("reason").isNull(), LOADED).otherwise(REJECTED).alias("outcome"),
    )


def start_json_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Add each JSON file landing in ``landing`` to the raw table at ``target``
    once, however often the stream is stopped and started again."""

    def load(files: DataFrame, batch_id: int) -> None:
        files_to_rows(files).write.mode("overwrite").partitionBy("outcome").parquet(f"{target}/batch={batch_id}")

    writer = read_json_stream(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The raw table that the stream has written, each row with its ``file_id``."""
    return spark.read.schema(_STORED).parquet(target).where(F.col("outcome") == LOADED).select(*FILE_ROWS.fieldNames())


def rejected_files(spark: SparkSession, target: str) -> DataFrame:
    """The files that the stream has set aside, each once, with the reason."""
    stored = spark.read.schema(_STORED).parquet(target).where(F.col("outcome") == REJECTED)
    return stored.select("file_id", "file_path", "reason", "snapshot_time", "ingested_at")
