"""The clean table laid out by contact date.

Each date's rows lie in a folder of their own, and a manifest lists the folder
and the number of rows of every date. A merge reads and writes only the dates
that its batch touches, into new folders, and then replaces the manifest, which
switches all of them in one step. Until then the table is as it was, and the
folders of other dates are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from statevec.functions.columns import snapshot_date
from statevec.operators.clean import derive_clean_columns, valid_rows
from statevec.plans.merge import merge_clean
from statevec.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from statevec.sources.tables import TableStore, new_run_id

EVENT_DATE = "event_date"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null date
MANIFEST = T.StructType([T.StructField(EVENT_DATE, T.DateType()), T.StructField("folder", T.StringType()), T.StructField("row_count", T.LongType())])


class DatedCleanTable:
    """A clean table by contact date, kept under ``name`` in a table store."""

    def __init__(self, store: TableStore, name: str = "silver_by_date") -> None:
        self.store, self.name, self.manifest_name = store, name, f"{name}_manifest"

    def manifest(self) -> DataFrame:
        """``event_date``, ``folder`` and ``row_count`` of every date."""
        if not self.store.exists(self.manifest_name):
            return self.store.spark.createDataFrame([], MANIFEST)
        return self.store.read(self.manifest_name)

    def read(self, dates: list | None = None) -> DataFrame:
        """The clean rows, of all dates or of those given (None for rows
        without a contact time)."""
        listed = self.manifest().collect()  # one row for each date
        folders = [r["folder"] for r in listed if dates is None or r[EVENT_DATE] in dates]
        if not folders:
            return self.store.spark.createDataFrame([], SILVER_SCHEMA)
        return self.store.spark.read.schema(SILVER_SCHEMA).parquet(*folders)

    def _write(self, rows: DataFrame, untouched: DataFrame | None) -> DataFrame:
        """Write ``rows`` (with ``_action``) to new folders and switch to a
        manifest of these and of the untouched dates. Returns how many rows of
        each action every written date has."""
        version = f"{self.store.path(self.name)}/v_{new_run_id()}"
        dated = rows.withColumn(EVENT_DATE, snapshot_date(F.unix_seconds("event_time")))
        # adaptive execution splits busy dates and joins small ones into fewer files
        dated.hint("rebalance", EVENT_DATE).write.partitionBy(EVENT_DATE).parquet(version)
        spark = self.store.spark
        schema = T.StructType([*dated.drop(EVENT_DATE).schema.fields, T.StructField(EVENT_DATE, T.DateType())])
        counts = spark.read.schema(schema).parquet(version).groupBy(EVENT_DATE).agg(
            F.count("*").alias("row_count"), *[F.count_if(F.col("_action") == a).alias(a) for a in ("inserted", "replaced")]
        )
        counts = self.store.stage(counts, f"{self.name}/{version.rsplit('/', 1)[-1]}")
        folder = F.concat(F.lit(f"{version}/{EVENT_DATE}="), F.coalesce(F.col(EVENT_DATE).cast("string"), F.lit(_NO_DATE)))
        new = counts.select(EVENT_DATE, folder.alias("folder"), "row_count")
        self.store.replace(new if untouched is None else untouched.unionByName(new), self.manifest_name)
        return counts

    def create(self, clean: DataFrame) -> None:
        """Lay out a clean table by contact date."""
        self._write(clean.select(*SILVER_COLUMNS).withColumn("_action", F.lit("unchanged")), None)

    def merge(self, batch_raw: DataFrame) -> DataFrame:
        """Merge raw rows into the table, as :func:`merge_clean` defines, and
        report each date: ``rows_before``, ``rows_after``, ``inserted``,
        ``replaced`` and ``touched``, whether the batch has a valid row of it.

        A key belongs to one date, so only the batch's dates are read. If the
        merge fails, or the batch has no valid row, nothing changes.
        """
        spark = self.store.spark
        incoming = derive_clean_columns(valid_rows(batch_raw)).select(snapshot_date(F.unix_seconds("event_time")).alias(EVENT_DATE))
        dates = [r[EVENT_DATE] for r in incoming.distinct().collect()]  # days, not rows
        before = spark.createDataFrame(self.manifest().collect(), MANIFEST)  # as it is now: it is about to be replaced
        touched = spark.createDataFrame([(d,) for d in dates], f"{EVENT_DATE} date").withColumn("touched", F.lit(True))
        known = before.alias("b").join(touched.alias("t"), F.col(f"b.{EVENT_DATE}").eqNullSafe(F.col(f"t.{EVENT_DATE}")), "full_outer")
        if dates:
            untouched = known.where("touched IS NULL").select("b.*")
            counts = self._write(merge_clean(self.read(dates), batch_raw), untouched)
        else:
            counts = touched.select(EVENT_DATE, *[F.lit(0).cast("bigint").alias(c) for c in ("row_count", "inserted", "replaced")])
        date = F.coalesce(f"b.{EVENT_DATE}", f"t.{EVENT_DATE}")
        number = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
        return known.join(counts.alias("c"), F.coalesce("touched", F.lit(False)) & date.eqNullSafe(F.col(f"c.{EVENT_DATE}")), "left").select(
            date.alias(EVENT_DATE), number("b.row_count").alias("rows_before"),
            F.when(F.col("touched"), number("c.row_count")).otherwise(number("b.row_count")).alias("rows_after"),
            number("inserted").alias("inserted"), number("replaced").alias("replaced"), F.coalesce("touched", F.lit(False)).alias("touched"),
        )
