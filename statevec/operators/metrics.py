"""Metrics over the raw and clean tables: the three dashboard tables, the
quick-look reports and the map dataset.

Aggregates are plain ``groupBy().agg()`` so Spark runs a partial aggregate
before the one shuffle; a hot group (one country or snapshot holding a third
of the rows) is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from statevec.functions import columns as C
from statevec.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# Relative standard deviation asked of the approximate distinct count; the
# estimate then stays well inside 5% of the exact number.
APPROX_DISTINCT_RSD = 0.01

MAP_COLUMNS = [
    "icao24",
    "callsign",
    "latitude",
    "longitude",
    "altitude_ft",
    "on_ground",
    "snapshot_ts",
]


def filter_airborne(clean: DataFrame) -> DataFrame:
    """Rows whose on_ground is false; true and null are not airborne."""
    return clean.where(F.col("on_ground") == F.lit(False))


def country_preview(clean: DataFrame) -> DataFrame:
    """Airborne rows per origin country and their mean altitude in feet."""
    return (
        filter_airborne(clean)
        .groupBy("origin_country")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            C.exact_mean("altitude_ft", 0).alias("avg_altitude_ft"),
        )
    )


def country_traffic(clean: DataFrame) -> DataFrame:
    """Airborne traffic by origin country, null its own group.

    ``flights`` counts observations (an aircraft seen ten times counts ten);
    the means use exact decimal arithmetic, rounded half away from zero to
    whole feet and to tenths of km/h.
    """
    return (
        filter_airborne(clean)
        .groupBy("origin_country")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            C.exact_mean("altitude_ft", 0).alias("avg_altitude_ft"),
            C.exact_mean("velocity_kmh", 1).alias("avg_velocity_kmh"),
        )
    )


def altitude_distribution(clean: DataFrame, null_band: str = "top") -> DataFrame:
    """Airborne rows per altitude band; empty bands are absent.

    By default a null or NaN altitude counts in the top band, as the metric
    table always has; ``null_band="unknown"`` counts it apart.
    """
    band = C.altitude_band("altitude_ft", null_band=null_band)
    return (
        filter_airborne(clean)
        .select(band.alias("b"))
        .groupBy(F.col("b.label").alias("altitude_band"), F.col("b.ordinal").alias("band_order"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def traffic_by_snapshot(clean: DataFrame) -> DataFrame:
    """Per snapshot: all rows, airborne rows and grounded rows.

    A null on_ground counts in the total only; snapshots without rows are
    absent rather than zero.
    """
    on_ground = F.col("on_ground")
    return clean.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(on_ground == F.lit(False)).alias("airborne"),
        F.count_if(on_ground == F.lit(True)).alias("grounded"),
    )


def snapshot_gaps(raw: DataFrame, clean: DataFrame, seconds: int = 300) -> DataFrame:
    """Slots of the time series without clean rows, and the raw rows in each.

    Slots start at whole multiples of ``seconds`` since the epoch and run from
    the earliest raw snapshot to the latest. No raw rows in a gap means that
    nothing was loaded; otherwise every row there was invalid, or repeated a
    contact that another snapshot keeps. Rows are counted by slot before they
    meet, so what is joined grows with the time covered only.
    """
    slot = lambda at: (at - F.pmod(at, F.lit(seconds))).alias("slot")
    loaded = (
        raw.where(F.col("snapshot_time").isNotNull())
        .groupBy(slot(F.col("snapshot_time")))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    span = loaded.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).where("first IS NOT NULL")
    grid = span.select(F.explode(F.sequence("first", "last", F.lit(seconds).cast("bigint"))).alias("slot"))
    kept = clean.select(slot(F.unix_seconds("snapshot_ts"))).distinct()
    return (
        grid.join(kept, "slot", "left_anti")
        .join(loaded, "slot", "left")
        .select(F.timestamp_seconds("slot").alias("slot_start"), F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"))
    )


def newest_snapshot_positions(clean: DataFrame) -> DataFrame:
    """Positions of every observation kept under the newest snapshot.

    The newest snapshot is a scalar subquery; Spark pushes the equality on
    its value into the Parquet scan, so the second read of the clean table
    skips every row group whose snapshot range misses it.
    """
    newest = clean.select(F.max("snapshot_ts")).scalar()
    return clean.where(F.col("snapshot_ts") == newest).select(*MAP_COLUMNS)


def flight_positions(clean: DataFrame, latest_only: bool = True) -> DataFrame:
    """Positions for the flight map: the newest snapshot's observations, or
    every observation when ``latest_only`` is false."""
    if latest_only:
        return newest_snapshot_positions(clean)
    return clean.select(*MAP_COLUMNS)


LAST_POSITION_COLUMNS = [
    "icao24",
    "callsign",
    "latitude",
    "longitude",
    "altitude_ft",
    "on_ground",
    "event_time",
    "snapshot_ts",
]


def last_known_positions(clean: DataFrame) -> DataFrame:
    """Per aircraft, its clean observation with the newest contact time (a
    null contact time counts as oldest): where every aircraft was last seen,
    including those absent from the newest snapshot.

    One aggregation by address; the partial aggregate keeps one row per
    address per task, so an address sending most of the rows stays cheap.
    """
    event = F.col("event_time")
    newest = F.max_by(
        F.struct(*[c for c in LAST_POSITION_COLUMNS if c != "icao24"]),
        F.struct(event.isNotNull(), event),
    )
    return (
        clean.groupBy("icao24")
        .agg(newest.alias("_last"))
        .select("icao24", *[F.col(f"_last.{c}").alias(c) for c in LAST_POSITION_COLUMNS[1:]])
    )


def latest_ingested(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently loaded raw rows, newest first.

    Rows of one load share their load time; ties are broken on the
    remaining columns so the pick is repeatable. A top-k, not a full sort.
    """
    ties = [F.asc_nulls_last(c) for c in BRONZE_COLUMNS if c != "ingested_at"]
    return raw.orderBy(F.desc_nulls_last("ingested_at"), *ties).limit(n)


def latest_observations(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` clean rows with the newest contact time, nulls last, then by
    aircraft address."""
    return (
        clean.orderBy(F.desc_nulls_last("event_time"), F.asc("icao24"))
        .limit(n)
        .select(*SILVER_COLUMNS)
    )


def bronze_summary(raw: DataFrame) -> DataFrame:
    """One row: row count, exact distinct addresses, latest load time."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("icao24").alias("distinct_aircraft"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def approx_bronze_summary(raw: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """The raw summary with a HyperLogLog++ estimate of distinct addresses.

    One pass and one tiny shuffle of sketches, where the exact count needs a
    shuffle of every distinct address.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("icao24", rsd).alias("approx_distinct_aircraft"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def bronze_load_audit(raw: DataFrame) -> DataFrame:
    """One row per load (snapshot_time, ingested_at) with its rows, distinct
    addresses, and its rank among the loads of the same snapshot.

    Rows are first combined per (load, address), which is also the distinct
    step, so hot addresses shrink before the shuffle; the rank window then
    runs over one row per load.
    """
    per_address = raw.groupBy("snapshot_time", "ingested_at", "icao24").agg(
        F.count(F.lit(1)).alias("_n")
    )
    loads = per_address.groupBy("snapshot_time", "ingested_at").agg(
        F.sum("_n").alias("row_count"),
        F.count("icao24").alias("distinct_aircraft"),
    )
    w = Window.partitionBy("snapshot_time").orderBy("ingested_at")
    return loads.select(
        "snapshot_time",
        "ingested_at",
        F.col("row_count").cast("bigint").alias("row_count"),
        "distinct_aircraft",
        F.rank().over(w).alias("load_no"),
    )


def clean_layer_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """(layer, row_count) for the raw table, the clean table built from it,
    its airborne rows and the three metric tables, with one deduplication.

    The metric tables have one row per group, so their sizes are distinct
    counts over the clean rows; all of them come out of one aggregation of
    the clean table (the groups are few, so the partial aggregate collapses
    them before the shuffle). The raw count is a metadata-only scan.
    """
    airborne = F.col("on_ground") == F.lit(False)
    band = C.altitude_band("altitude_ft")["ordinal"]
    counts = clean.agg(
        F.count(F.lit(1)).alias("silver"),
        F.count_if(airborne).alias("silver_airborne"),
        # a struct is never null, so a null country still counts as a group
        F.count_distinct(F.when(airborne, F.struct("origin_country"))).alias("gold_country_traffic"),
        F.count_distinct(F.when(airborne, band)).alias("gold_altitude_bands"),
        F.count_distinct("snapshot_ts").alias("gold_traffic_by_snapshot"),
    )
    names = ["silver", "silver_airborne", "gold_country_traffic", "gold_altitude_bands",
             "gold_traffic_by_snapshot"]
    derived = counts.unpivot([], names, "layer", "row_count")
    return row_count(raw, "bronze").unionByName(
        derived.select("layer", F.col("row_count").cast("bigint").alias("row_count"))
    )


def row_count(df: DataFrame, name: str, label: str = "layer") -> DataFrame:
    """One row (name, row_count) for a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(label), "row_count"
    )


def layer_counts(tables: dict[str, DataFrame], label: str = "layer") -> DataFrame:
    """(name, row_count) for each named table, as one DataFrame.

    All counts run in one job; when the tables share a lineage (the clean
    table feeding the metric tables) Spark reuses its shuffle across them.
    """
    counts = [row_count(df, name, label) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
