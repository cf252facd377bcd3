"""Table maintenance: date layout of the raw history and the reject
quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from statevec.functions.columns import snapshot_date
from statevec.operators.clean import rejected_rows
from statevec.schemas import BRONZE_COLUMNS
from statevec.sources.tables import TableStore


def with_snapshot_date(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``snapshot_date``, the UTC date of their snapshot."""
    return raw.select(*BRONZE_COLUMNS, snapshot_date("snapshot_time").alias("snapshot_date"))


def compact_by_date(store: TableStore, raw: DataFrame, table: str = "bronze_by_date") -> DataFrame:
    """Rewrite the raw history laid out in one folder per snapshot date.

    Every row is kept. Rows are rebalanced on the date before the write, and
    adaptive execution splits a date holding too many rows over several
    tasks, so one busy day does not become one task or one huge file. The
    new table replaces the old one only after the write completes.
    Reading it back with a date filter touches that date's folder only.
    """
    laid_out = with_snapshot_date(raw).hint("rebalance", "snapshot_date")
    store.replace(laid_out, table, partition_by=["snapshot_date"])
    return store.read(table).select(*BRONZE_COLUMNS, "snapshot_date")


def quarantine_rejects(store: TableStore, raw: DataFrame, table: str = "quarantine") -> DataFrame:
    """Write the raw rows failing validation, each with its first broken
    rule, to the quarantine table, replacing it; returns the stored rows."""
    store.replace(rejected_rows(raw), table)
    return store.read(table)


def rows_of_date(table: DataFrame, day: str) -> DataFrame:
    """Rows of one snapshot date (``YYYY-MM-DD``) of a date-laid-out table."""
    return table.where(F.col("snapshot_date") == F.lit(day).cast("date"))
