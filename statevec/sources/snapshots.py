"""Landed snapshot files: classification and decoding into raw state rows.

A snapshot file is one JSON object ``{"time": epoch_seconds, "states":
[[17+ values], ...]}``. Each file arrives as one row (``file_id``,
``file_path``, ``landed_at``, ``body``). Bodies are parsed with Spark's
VARIANT functions, so every JSON token keeps its kind (integer, decimal,
text, boolean, list) and the checks and casts below run inside the JVM,
one file per row, with no shuffle and no Python in the data path.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from statevec.schemas import DECODED_SCHEMA, LANDED_SCHEMA, STATE_VECTOR_FIELDS, VECTOR_LENGTH

# File statuses, in the order the first applicable one is reported.
MALFORMED = "malformed"
MISSING_TIME = "missing_time"
SHORT_VECTOR = "short_vector"
BAD_VALUE = "bad_value"
OK = "ok"
STATUSES = [MALFORMED, MISSING_TIME, SHORT_VECTOR, BAD_VALUE, OK]

# VARIANT type names a JSON token may carry for each kind of column.
_WHOLE = ["BIGINT"]
_NUMBER_PREFIXES = ["DECIMAL", "BIGINT", "DOUBLE", "FLOAT"]  # the usual one first: each is a look at the token
_WHOLE_LISTS = ["ARRAY<BIGINT>", "ARRAY<VOID>"]


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed JSON snapshot files as one row per file.

    ``file_id`` is a 64-bit hash of the path, ``landed_at`` the file's
    modification time. Each file is read whole (``wholetext``), so a
    large snapshot is one row, not one row per line.
    """
    raw = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed files under ``path`` classified and parsed (see
    :func:`parse_envelopes`); a snapshot body is read whole, so
    single-line and multi-line JSON files are both fine."""
    return parse_envelopes(read_landing_files(spark, path))


def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _kind_ok(value: Column, dtype: T.DataType) -> Column:
    """True when a JSON token is null or of the column's kind."""
    kind = _variant_kind(value)
    if isinstance(dtype, T.StringType):
        allowed = kind == F.lit("STRING")
    elif isinstance(dtype, T.LongType):
        allowed = kind.isin(_WHOLE)
    elif isinstance(dtype, T.DoubleType):
        allowed = reduce(or_, [kind.startswith(prefix) for prefix in _NUMBER_PREFIXES])
    elif isinstance(dtype, T.BooleanType):
        allowed = kind == F.lit("BOOLEAN")
    elif isinstance(dtype, T.ArrayType):
        allowed = kind.isin(_WHOLE_LISTS)
    else:  # no other column kinds exist in a state vector
        raise TypeError(f"unsupported vector column type {dtype}")
    return allowed | F.is_variant_null(value) | value.isNull()  # most tokens need the first look only


def _as_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _values_ok(values: Column) -> Column:
    """True when each of the first 17 values is null or of its column's kind."""
    ok = F.lit(True)
    for i, (_, dtype) in enumerate(STATE_VECTOR_FIELDS):
        ok = ok & _kind_ok(F.get(values, i), dtype)
    return ok


#: Name of a member put at the end of a body's object while it is parsed.
BODY_END = "end of snapshot body"

_ENVELOPE = f"time variant, states array<variant>, `{BODY_END}` variant, _defect string"
_STRICT = {"columnNameOfCorruptRecord": "_defect", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_envelopes(landed: DataFrame) -> DataFrame:
    """Classify every landed file and expose its snapshot time and vectors.

    Adds ``status`` (the first of malformed, missing_time, short_vector,
    bad_value that applies, else ok), ``snapshot_time`` (null when malformed
    or missing_time), ``vectors`` (length of ``states``; 0 when it is null,
    empty or missing; null when malformed) and ``states`` (the vectors as
    ``array<array<variant>>``, null unless status is ok), keeping the input
    columns.

    The file is split while it is parsed: each vector becomes a value of its
    own, so a body may be larger than a single VARIANT value can be. A marker
    is put behind the last member of the object. Where text follows the object,
    a bracket or a second object included, the marker isn't part of it and the
    file is malformed. Each body is parsed once; callers select on ``status`` with :func:`explode_vectors`
    rather than a filter, so the optimizer never copies the parse into a
    pushed-down predicate.
    """
    # Only the ends of a body are looked at: trimming or counting its characters
    # takes longer than parsing it.
    whole = F.endswith("body", F.lit("}"))
    body = F.when(whole, F.col("body")).otherwise(F.rtrim("body", F.lit(" \t\r\n")))
    members = F.substring(body.cast("binary"), F.lit(1), F.octet_length(body) - 1).cast("string")
    comma = F.when(F.contains(members, F.lit('"')), ",").otherwise("")  # an object without a quote has no members
    marked = F.when(F.endswith(body, F.lit("}")), F.concat(members, comma, F.lit(f'"{BODY_END}": true}}')))
    d = F.from_json(marked, _ENVELOPE, _STRICT)
    parsed = landed.withColumn("_doc", d)
    states, time_v = F.col("_doc.states"), F.col("_doc.time")
    time_whole = F.coalesce(_variant_kind(time_v).isin(_WHOLE), F.lit(False))
    parts = parsed.select(
        *landed.columns,
        (F.col(f"_doc.`{BODY_END}`").isNotNull() & F.col("_doc._defect").isNull()).alias("_well_formed"),
        states.alias("_items"),
        F.transform(states, _as_list).alias("_vectors"),
        time_whole.alias("_time_whole"),
        F.variant_get(F.when(time_whole, time_v), "$", "bigint").alias("_time"),
    )

    well_formed = F.coalesce(F.col("_well_formed"), F.lit(False))
    # An item that is not a list becomes a null element of _vectors.
    long_enough = F.coalesce(
        F.forall(
            "_vectors", lambda v: F.coalesce(F.array_size(v) >= VECTOR_LENGTH, F.lit(False))
        ),
        F.lit(True),
    )
    typed = F.coalesce(F.forall("_vectors", _values_ok), F.lit(True))
    status = (
        F.when(~well_formed, F.lit(MALFORMED))
        .when(~F.col("_time_whole"), F.lit(MISSING_TIME))
        .when(~long_enough, F.lit(SHORT_VECTOR))
        .when(~typed, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )
    classified = parts.select(
        *landed.columns,
        status.alias("status"),
        F.when(well_formed, F.col("_time")).alias("snapshot_time"),
        F.when(well_formed, F.coalesce(F.array_size("_items"), F.lit(0)).cast("bigint")).alias(
            "vectors"
        ),
        "_vectors",
    )
    return classified.select(
        *landed.columns,
        "status",
        "snapshot_time",
        "vectors",
        F.when(F.col("status") == F.lit(OK), F.col("_vectors")).alias("states"),
    )


def envelope_validation(landed: DataFrame) -> DataFrame:
    """One row per landed file: file_id, file_path, status, snapshot_time, vectors."""
    return parse_envelopes(landed).select(
        "file_id", "file_path", "status", "snapshot_time", "vectors"
    )


def keep_files(envelopes: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``columns`` for the files meeting ``condition``.

    The kept rows come out of a generator and are checked above it, so the
    optimizer cannot push ``condition`` (and with it the body parse it
    depends on) down into the scan, where it would be evaluated again.
    """
    row = F.struct(F.lit(True).alias("_kept"), *columns)
    kept = envelopes.select(F.inline_outer(F.array(F.when(condition, row))))
    return kept.where(F.col("_kept")).drop("_kept")


def snapshot_sizes(landed: DataFrame) -> DataFrame:
    """Vectors per loadable file, 0 for an empty snapshot.

    Empty snapshots add no raw rows, so they appear here but leave a gap in
    the per-snapshot time series.
    """
    env = parse_envelopes(landed)
    return keep_files(
        env,
        F.col("status") == F.lit(OK),
        [F.col("file_id"), F.col("snapshot_time"), F.col("vectors").alias("aircraft")],
    )


def explode_vectors(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed state rows, one per vector of every ``ok`` file.

    Takes the output of :func:`parse_envelopes`. Values past the 17th are
    ignored; whole numbers in double columns become doubles; JSON null gives
    null. ``keep`` names envelope columns carried onto every row.
    """
    keep = keep or []
    # explode_outer plus a null check above it: a plain explode makes the
    # optimizer infer a size filter and push it (with the parse) below.
    vectors = envelopes.select(
        *keep, "snapshot_time", F.explode_outer("states").alias("_v")
    ).where(F.col("_v").isNotNull())
    typed = [
        F.variant_get(F.get(F.col("_v"), i), "$", dtype.simpleString()).alias(name)
        for i, (name, dtype) in enumerate(STATE_VECTOR_FIELDS)
    ]
    return vectors.select(*typed, "snapshot_time", *keep)


def decode_states(landed: DataFrame) -> DataFrame:
    """Decode landed files into typed state rows carrying their snapshot time.

    Only files whose status is ``ok`` give rows; a body delivered under two
    file ids gives its rows twice.
    """
    return explode_vectors(parse_envelopes(landed)).select(DECODED_SCHEMA.fieldNames())


def stamp_ingestion(states: DataFrame, ingested_at: Column) -> DataFrame:
    """Add the load instant shared by every row of one load."""
    return states.withColumn("ingested_at", ingested_at.cast("timestamp"))


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landed files stored as Parquet (one row per file)."""
    return spark.read.parquet(path).select(*LANDED_SCHEMA.fieldNames())
