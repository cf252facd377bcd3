"""Scheduled runs, incremental merge and date layout on made-up rows."""

import os

import pytest
from pyspark.sql import functions as F
from statevec.plans import maintenance as MT
from statevec.sources.tables import TableStore
from tests.rows import  edge_raw, landed, vector


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_compaction_keeps_rows_and_lays_out_by_date(spark, scratch):
    store = TableStore(spark, f"{scratch}/t", database="compact_test")
    raw = edge_raw(spark).unionByName(edge_raw(spark).withColumn("snapshot_time", F.col("snapshot_time") + 86400))
    out = MT.compact_by_date(store, raw)
    assert out.count() == raw.count()
    day = MT.rows_of_date(out, "2024-01-02")
    assert day.count() == 17
    versions = [p for p in os.listdir(store.path("bronze_by_date")) if p.startswith("v_")]
    folders = os.listdir(f"{store.path('bronze_by_date')}/{versions[0]}")
    assert sorted(f for f in folders if f.startswith("snapshot_date=")) == [
        "snapshot_date=2024-01-01", "snapshot_date=2024-01-02"
    ]
