"""Append-only and replaced tables."""

import pytest
from pyspark.sql import functions as F

from statevec.sources.tables import TableStore


def _store(spark, scratch, db):
    return TableStore(spark, f"{scratch}/tables", database=db)


def test_append_twice_stores_twice(spark, scratch):
    store = _store(spark, scratch, "t_append")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    store.append(df, "raw")
    store.append(df, "raw")
    assert store.read("raw").count() == 10


def test_replace_swaps_rows_and_schema(spark, scratch):
    store = _store(spark, scratch, "t_replace")
    store.replace(spark.range(3), "tbl")
    written = store.replace(spark.range(7).withColumn("x", F.lit("a")), "tbl")
    assert written.get["row_count"] == 7
    assert store.read("tbl").columns == ["id", "x"]
    assert store.read("tbl").count() == 7


def test_failed_replace_keeps_previous_table(spark, scratch):
    store = _store(spark, scratch, "t_fail")
    store.replace(spark.range(4), "tbl")
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        store.replace(failing, "tbl")
    assert sorted(r["id"] for r in store.read("tbl").collect()) == [0, 1, 2, 3]


def test_replaced_table_is_found_from_a_new_store(spark, scratch):
    first = _store(spark, scratch, "t_first")
    first.replace(spark.range(2), "tbl")
    first.replace(spark.range(6), "tbl")
    second = _store(spark, scratch, "t_second")
    assert second.has("tbl")
    assert second.read("tbl").count() == 6


def test_overwrite_partitions_replaces_only_touched_ones(spark, scratch):
    store = _store(spark, scratch, "t_parts")
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v int, day string")
    store.overwrite_partitions(first, "tbl", ["day"])
    store.overwrite_partitions(spark.createDataFrame([(9, "a")], "v int, day string"), "tbl", ["day"])
    got = sorted((r["v"], r["day"]) for r in store.read("tbl").collect())
    assert got == [(3, "b"), (9, "a")]
