"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame.

Input tables:

* ``landed_snapshots``: one row per landed snapshot file.
* ``state_history``: the append-only raw history (Bronze).
* ``clean_observations``: the clean observation table (Silver).

Jobs that write tables do so in a fresh store under the session's shared
work folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statevec.operators import audit
from statevec.operators import clean as clean_ops
from statevec.operators import flights
from statevec.operators import metrics as M
from statevec.plans.bronze import ingest_files
from statevec.plans.dated import DatedCleanTable
from statevec.plans.layers import rebuild_gold, rebuild_silver
from statevec.plans.maintenance import compact_by_date, quarantine_rejects
from statevec.plans.merge import merge_into_clean
from statevec.plans.pipeline import run_report
from statevec.schemas import GOLD_TABLES
from statevec.sources import snapshots as S
from statevec.sources.tables import TableStore

LANDED = "landed_snapshots"
RAW = "state_history"
CLEAN = "clean_observations"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Metrics over the clean table -------------------------------------------


def country_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne observations per origin country and their mean altitude in feet: the quick look after cleaning."""
    return M.country_preview(read_input(spark, tables_dir, CLEAN))


def country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne traffic by origin country (observations, mean feet, mean km/h): the country chart's table."""
    return M.country_traffic(read_input(spark, tables_dir, CLEAN))


def altitude_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne observations per altitude band, null and NaN altitudes in the top band: the altitude chart's table."""
    return M.altitude_distribution(read_input(spark, tables_dir, CLEAN))


def altitude_distribution_unknown_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altitude bands with airborne rows lacking a usable altitude counted apart as ``unknown``."""
    return M.altitude_distribution(read_input(spark, tables_dir, CLEAN), null_band="unknown")


def traffic_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: all, airborne and grounded observations: the traffic chart's time series."""
    return M.traffic_by_snapshot(read_input(spark, tables_dir, CLEAN))


def filter_airborne(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean observations of aircraft in the air, the base of the country and band metrics."""
    return M.filter_airborne(read_input(spark, tables_dir, CLEAN))


def live_map_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions kept under the newest snapshot of the clean table, for the live map."""
    return M.newest_snapshot_positions(read_input(spark, tables_dir, CLEAN))


def last_known_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every aircraft was last seen: its clean observation with the newest contact time."""
    return M.last_known_positions(read_input(spark, tables_dir, CLEAN))


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty clean observations with the newest contact time, as checked after a rebuild."""
    return M.latest_observations(read_input(spark, tables_dir, CLEAN))


def aircraft_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft's sightings joined into flights: start, end, distance, take-off and landing."""
    return flights.aircraft_flights(read_input(spark, tables_dir, CLEAN))


# Reports over the raw history -------------------------------------------


def bronze_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row raw summary: rows, exact distinct aircraft, latest load time."""
    return M.bronze_summary(read_input(spark, tables_dir, RAW))


def approx_bronze_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw summary with a HyperLogLog estimate of distinct aircraft, for very large histories."""
    return M.approx_bronze_summary(read_input(spark, tables_dir, RAW))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows passing and failing validation, counted before deduplication."""
    return clean_ops.quality_report(read_input(spark, tables_dir, RAW))


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking each validation rule, a row counting under every rule it breaks."""
    return clean_ops.rule_violation_counts(read_input(spark, tables_dir, RAW))


def filter_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows inside the capture box (latitude 25 to 50, longitude -125 to -65)."""
    return clean_ops.filter_bbox(read_input(spark, tables_dir, RAW))


def latest_ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most recently loaded raw rows, as checked after an append."""
    return M.latest_ingested(read_input(spark, tables_dir, RAW))


def bronze_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, distinct aircraft and load number within its snapshot, exposing reloads."""
    return M.bronze_load_audit(read_input(spark, tables_dir, RAW))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every layer built from the raw history, with one
    deduplication of the raw rows."""
    raw = read_input(spark, tables_dir, RAW)
    return M.clean_layer_counts(raw, clean_ops.build_silver(raw))


def country_traffic_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country traffic answered from the raw history: raw -> clean -> metrics in one plan."""
    return M.country_traffic(clean_ops.build_silver(read_input(spark, tables_dir, RAW)))


def altitude_distribution_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altitude bands answered from the raw history."""
    return M.altitude_distribution(clean_ops.build_silver(read_input(spark, tables_dir, RAW)))


def traffic_by_snapshot_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-snapshot traffic answered from the raw history; a repeated contact counts in its earliest snapshot."""
    return M.traffic_by_snapshot(clean_ops.build_silver(read_input(spark, tables_dir, RAW)))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute slots without clean rows, and how many raw rows had been loaded for each."""
    raw = read_input(spark, tables_dir, RAW)
    return M.snapshot_gaps(raw, clean_ops.build_silver(raw))


def boxed_country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country traffic inside the capture box; the box filter reaches the
    Parquet scan, and rows outside it never take part in deduplication."""
    raw = clean_ops.filter_bbox(read_input(spark, tables_dir, RAW))
    return M.country_traffic(clean_ops.build_silver(raw))


# Landed files ------------------------------------------------------------


def envelope_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file classified as loadable or by its first defect, with snapshot time and vector count."""
    return S.envelope_validation(read_input(spark, tables_dir, LANDED))


def decode_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows decoded from every loadable landed file, before load stamping."""
    return S.decode_states(read_input(spark, tables_dir, LANDED))


def snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors per loadable landed file, showing empty snapshots that leave gaps in the time series."""
    return S.snapshot_sizes(read_input(spark, tables_dir, LANDED))


# Jobs that write tables --------------------------------------------------


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file into a raw table; returns the appended rows."""
    store = TableStore.for_run(spark, "ingest")
    return ingest_files(store, read_input(spark, tables_dir, LANDED)).appended


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean table from the raw history; returns the stored table."""
    store = TableStore.for_run(spark, "silver")
    return rebuild_silver(store, read_input(spark, tables_dir, RAW)).table


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three metric tables; returns (table_name, row_count)."""
    store = TableStore.for_run(spark, "gold")
    written = rebuild_gold(store, read_input(spark, tables_dir, CLEAN))
    report = run_report(spark, {name: written[name] for name in GOLD_TABLES})
    return report.withColumnRenamed("name", "table_name")


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw rows failing validation, with the first rule each breaks, to a quarantine table."""
    store = TableStore.for_run(spark, "quarantine")
    return quarantine_rejects(store, read_input(spark, tables_dir, RAW))


def bronze_compact_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw history laid out by snapshot date, keeping every row."""
    store = TableStore.for_run(spark, "compact")
    return compact_by_date(store, read_input(spark, tables_dir, RAW))


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw rows into the existing clean table; returns the table."""
    store = TableStore.for_run(spark, "merge")
    existing = read_input(spark, tables_dir, CLEAN)
    return merge_into_clean(store, read_input(spark, tables_dir, RAW), existing=existing).table


def silver_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the clean table out by contact date and merge the raw rows into it, rewriting only the dates they touch: what changed per date."""
    table = DatedCleanTable(TableStore.for_run(spark, "dated"))
    table.create(read_input(spark, tables_dir, CLEAN))
    return table.merge(read_input(spark, tables_dir, RAW))


def clean_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that the stored clean table lacks, has too many or holds differently than a rebuild from the raw history."""
    return audit.clean_table_check(read_input(spark, tables_dir, CLEAN), read_input(spark, tables_dir, RAW))
