"""Keeping tables up to date without repeats, by date, and checking the result
(hand-made rows and files)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from statevec.operators.audit import clean_table_check, table_differences
from statevec.operators.clean import build_silver
from statevec.plans.dated import DatedCleanTable
from statevec.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from statevec.sources.tables import TableStore
from tests.rows import BASE, NAN, edge_raw, landed, raw_row, vector

DAY = 86400


def test_differences_between_clean_tables(spark):
    raw = edge_raw(spark)
    stored = build_silver(raw)
    assert clean_table_check(stored, raw).count() == 0
    odd = stored.where("icao24 <> 'a00002'").withColumn("callsign", F.when(F.col("icao24") == "a00016", "X").otherwise(F.col("callsign")))
    odd = odd.withColumn("velocity", F.when(F.col("icao24") == "a00016", NAN).otherwise(F.col("velocity")))
    odd = odd.unionByName(stored.where("icao24 = 'a00004'").withColumn("icao24", F.lit("new")))
    found = {(r.icao24, r.event_time is None): (r.difference, r.changed_columns) for r in clean_table_check(odd, raw).collect()}
    assert found == {("a00002", False): ("missing", None), ("new", False): ("extra", None), ("a00016", True): ("changed", ["callsign", "velocity"])}
    assert table_differences(odd, odd).count() == 0  # NaN equals NaN


@pytest.fixture
def dated(spark):
    rows = [raw_row("a", "A", "X", k * DAY, 1.0, 2.0, 3.0, False, 4.0, k * DAY) for k in range(3)]
    rows.append(raw_row("n", "N", "X", None, 1.0, 2.0, 3.0, False, 4.0, 0))
    table = DatedCleanTable(TableStore.for_run(spark, "t_dated"))
    table.create(build_silver(spark.createDataFrame(rows, BRONZE_SCHEMA)))
    return table


def _batch(spark):
    # beats the second day's row, adds one to it, and opens a new day
    rows = [("a", DAY, DAY - 60), ("b", DAY + 5, DAY), ("b", 9 * DAY, 9 * DAY), (None, 0, 0)]
    return spark.createDataFrame([raw_row(i, "Z", "X", t, 1.0, 2.0, 3.0, False, 4.0, s) for i, t, s in rows], BRONZE_SCHEMA)


def test_a_failed_merge_changes_nothing(spark, dated):
    before = sorted(map(str, dated.read().collect())), sorted(map(str, dated.manifest().collect()))
    broken = _batch(spark).withColumn("velocity", F.when(F.col("last_contact") == BASE + 9 * DAY, F.raise_error(F.lit("made to fail")).cast("double")).otherwise(F.col("velocity")))
    with pytest.raises(Exception, match="made to fail"):
        dated.merge(broken)
    assert (sorted(map(str, dated.read().collect())), sorted(map(str, dated.manifest().collect()))) == before
    assert not any(r.touched for r in dated.merge(_batch(spark).limit(0)).collect())
