"""Streaming jobs: raw ingest, clean-table maintenance with deduplication
across batches, the metrics served from it, and running validation counts.

Every job runs with a checkpoint folder. Progress (which landed files each
micro-batch took) and aggregation state live there, so a job can be
stopped and restarted at any point without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from statevec.functions.columns import snapshot_date
from statevec.functions.rules import is_valid
from statevec.operators import metrics as M
from statevec.operators.clean import derive_clean_columns, pick_survivors, valid_rows
from statevec.plans.bronze import rejected_file_rows
from statevec.schemas import GOLD_ALTITUDE, GOLD_COUNTRY, GOLD_SNAPSHOT, SILVER_COLUMNS, SILVER_KEY
from statevec.sources.snapshots import OK, parse_envelopes
from statevec.sources.tables import TableStore
from statevec.streaming.incremental import INCREMENTAL
from statevec.streaming.landed import batch_instant, raw_rows, read_landed_stream

CLEAN_TABLE = "silver"
LIVE_POSITIONS = "live_positions"
QUALITY_TABLE = "stream_quality"

# Survivor order of the streamed clean table: earliest snapshot, then the
# smallest remaining columns; the load instant only breaks exact ties.
STREAM_SURVIVOR_ORDER = (
    ["snapshot_ts"]
    + [c for c in SILVER_COLUMNS if c not in SILVER_KEY + ["snapshot_ts", "ingested_at"]]
    + ["ingested_at"]
)

EVENT_DATE = "event_date"
NEW = "_new"

# Metric tables a clean-table stream can keep current.
METRICS = [GOLD_COUNTRY, GOLD_ALTITUDE, GOLD_SNAPSHOT, LIVE_POSITIONS]


def _start(df_writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_raw_ingest(
    spark: SparkSession,
    landing: str,
    raw_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Add each newly landed file's vectors to the raw table exactly once.

    Two queries share the landing folder: one appends raw rows to
    ``raw_path``, the other records rejected files in ``rejects_path``.
    Both use the file sink, whose commit log makes every micro-batch land
    exactly once; readers see committed batches only. The raw folder must be
    fed by this stream alone.
    """
    rows = raw_rows(read_landed_stream(spark, landing, max_files_per_trigger))
    raw_query = _start(
        rows.writeStream.format("parquet").option("path", raw_path).outputMode("append"),
        f"{checkpoint}/raw",
        available_now,
        processing_time,
    )
    env = parse_envelopes(read_landed_stream(spark, landing, max_files_per_trigger))
    rejects = rejected_file_rows(env, None).withColumn("ingested_at", batch_instant())
    rejects_query = _start(
        rejects.writeStream.format("parquet").option("path", rejects_path).outputMode("append"),
        f"{checkpoint}/rejects",
        available_now,
        processing_time,
    )
    return [raw_query, rejects_query]


def merged_survivors(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """The survivor of each (icao24, event_time) among a batch's clean rows and
    the stored ones, with ``_new``, whether the batch brought it.

    Rows are ranked as they are: packing each into structs to compare them costs
    more than all the rest of a merge.
    """
    given = incoming.select(*SILVER_COLUMNS, F.lit(True).alias(NEW)).unionByName(
        current.select(*SILVER_COLUMNS, F.lit(False).alias(NEW))
    )
    # of equal rows, the stored one stays
    return pick_survivors(given, SILVER_KEY, [*STREAM_SURVIVOR_ORDER, NEW])


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    # a null event_time matches a null one
    return left["icao24"].eqNullSafe(right["icao24"]) & left["event_time"].eqNullSafe(
        right["event_time"]
    )


def with_event_date(df: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of the contact time: the layout of
    the streamed clean table, so a batch rewrites only the dates it touches."""
    return df.withColumn(EVENT_DATE, snapshot_date(F.unix_seconds("event_time")))


def _on_dates(df: DataFrame, dates: list) -> DataFrame:
    present = [d for d in dates if d is not None]
    cond = F.col(EVENT_DATE).isin(present) if present else F.lit(False)
    if len(present) < len(dates):
        cond = cond | F.col(EVENT_DATE).isNull()
    return df.where(cond)


def read_clean(store: TableStore) -> DataFrame:
    """The streamed clean table's rows, in clean-table columns."""
    return store.read(CLEAN_TABLE).select(*SILVER_COLUMNS)


def apply_clean_rows(
    store: TableStore, incoming: DataFrame, batch_id: int, refresh: list[str]
) -> None:
    """Merge one micro-batch of clean rows into the stored clean table.

    1. Stage the batch's rows, which tells the contact dates it touches.
    2. Stage the survivors of these dates, and what the dates' rows have given
       to each requested metric so far (a replayed batch reuses both). Then
       rewrite these partitions.
    3. Move each metric by what the dates give now minus what they gave,
       starting from its state after the previous batch, and serve the result.
    Every step is a function of the batch id and the previous batch's
    tables, so replaying a batch after a failure gives the same tables.
    """
    # the previous batch has committed: its staging is no longer needed
    store.drop_stage(f"clean/{batch_id - 1:012d}")
    stage = f"clean/{batch_id:012d}"
    rows = store.stage(with_event_date(incoming), f"{stage}/rows")
    dates = [r[EVENT_DATE] for r in rows.select(EVENT_DATE).distinct().collect()]
    if not dates:
        return
    current = _on_dates(store.read(CLEAN_TABLE), dates) if store.exists(CLEAN_TABLE) else rows.limit(0)
    merged = store.stage(merged_survivors(rows, current), f"{stage}/merged", reuse=True)
    changes = merged.where(NEW).select(*SILVER_COLUMNS)
    if changes.isEmpty():  # files delivered again
        return
    gave = {
        name: store.stage(INCREMENTAL[name].totals(current, -1), f"{stage}/gave/{name}", reuse=True)
        for name in refresh if name != LIVE_POSITIONS
    }
    store.overwrite_partitions(with_event_date(merged.select(*SILVER_COLUMNS)), CLEAN_TABLE, [EVENT_DATE])

    for name in refresh:
        if name == LIVE_POSITIONS:
            _refresh_live_positions(store, changes, batch_id)
            continue
        metric = INCREMENTAL[name]
        state_name = f"{name}_state"
        state = metric.advance(store.read_before(state_name, batch_id), gave[name], merged)
        store.write_batch_version(
            metric.with_served(state), state_name, batch_id,
            serve=(name, metric.served_columns()),
        )
        store.prune_batch_versions(state_name, batch_id)


def _refresh_live_positions(store: TableStore, changes: DataFrame, batch_id: int) -> None:
    """Keep the rows of the newest snapshot among clean rows.

    A newer snapshot replaces the served rows; rows of the same snapshot
    are updated by key. Only if every row of the newest snapshot moved to an
    earlier one (a late file supplying the same contacts) is the newest
    snapshot looked up again in the clean table.
    """
    state_name = f"{LIVE_POSITIONS}_state"
    live_cols = SILVER_KEY + [c for c in M.MAP_COLUMNS if c not in SILVER_KEY]
    previous = store.read_before(state_name, batch_id)
    incoming = changes.select(*live_cols)
    newest_in = incoming.agg(F.max("snapshot_ts")).first()[0]
    newest_before = None if previous is None else previous.agg(F.max("snapshot_ts")).first()[0]
    if newest_before is None or newest_in > newest_before:
        live = incoming.where(F.col("snapshot_ts") == F.lit(newest_in))
    else:
        kept = previous.join(incoming, _same_key(previous, incoming), "left_anti")
        live = kept.unionByName(incoming.where(F.col("snapshot_ts") == F.lit(newest_before)))
    live = store.stage(live, f"clean/{batch_id:012d}/live")
    if live.isEmpty():
        clean = read_clean(store)
        newest = clean.select(F.max("snapshot_ts")).scalar()
        live = clean.where(F.col("snapshot_ts") == newest).select(*live_cols)
    store.write_batch_version(live, state_name, batch_id, serve=(LIVE_POSITIONS, M.MAP_COLUMNS))
    store.prune_batch_versions(state_name, batch_id)


def start_clean_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    refresh: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the clean table, and the metric tables named in ``refresh``,
    current as snapshot files land.

    The stored clean table is the deduplication state: it holds the survivor
    of every key, and :func:`apply_clean_rows` merges each micro-batch into the
    contact dates it touches. Nothing is kept in memory between batches.
    """
    refresh = refresh or []
    unknown = [m for m in refresh if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metric tables {unknown}")
    clean = derive_clean_columns(valid_rows(raw_rows(read_landed_stream(spark, landing, max_files_per_trigger))))

    def apply_batch(rows: DataFrame, batch_id: int) -> None:
        apply_clean_rows(store, rows, batch_id, refresh)

    writer = clean.writeStream.foreachBatch(apply_batch)
    return _start(writer, checkpoint, available_now, processing_time)


def quality_counts_stream(landed: DataFrame) -> DataFrame:
    """Running totals over a landed-file stream: decoded rows, valid rows,
    rejected rows and rejected files. One global streaming aggregation."""
    env = parse_envelopes(landed)
    vectors = env.select(
        (F.col("status") != F.lit(OK)).alias("_file_rejected"),
        F.explode_outer("states").alias("_v"),
    )
    rows = vectors.select(
        "_file_rejected",
        F.col("_v").isNotNull().alias("_is_row"),
        F.variant_get(F.get("_v", 0), "$", "string").alias("icao24"),
        F.variant_get(F.get("_v", 6), "$", "double").alias("latitude"),
        F.variant_get(F.get("_v", 5), "$", "double").alias("longitude"),
    )
    total = F.count_if(F.col("_is_row"))
    valid = F.count_if(F.col("_is_row") & is_valid())
    return rows.agg(
        total.alias("total"),
        valid.alias("valid"),
        (total - valid).alias("rejected"),
        F.count_if(F.col("_file_rejected")).alias("files_rejected"),
    )


def start_quality_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep running validation counts of streamed rows in a one-row table."""
    counts = quality_counts_stream(read_landed_stream(spark, landing, max_files_per_trigger))

    def apply_batch(totals: DataFrame, batch_id: int) -> None:
        store.replace(totals, QUALITY_TABLE)

    writer = counts.writeStream.outputMode("complete").foreachBatch(apply_batch)
    return _start(writer, checkpoint, available_now, processing_time)
