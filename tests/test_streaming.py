"""Streaming jobs over a landing folder of made-up snapshot files, stopped
and restarted part way through."""

import os

import pytest
from pyspark.sql import functions as F

from statevec.operators import clean as C
from statevec.operators import metrics as M
from statevec.sources import snapshots as S
from statevec.sources.tables import TableStore
from statevec.streaming import jobs as J
from statevec.streaming import landed as landed_files
from tests.rows import BASE, body, landed, vector

# Four made-up files: the last one lands late and holds an earlier snapshot
# repeating a contact first seen in the second file.
FILES = [
    body(time=BASE, states=[vector(), vector(icao="a00002", lat=95.0)]),
    body(time=BASE + 600, states=[vector(contact=BASE + 599, lat=41.0), vector(icao="a00003")]),
    body(time=None, states=[vector()]),
    body(time=BASE + 300, states=[vector(contact=BASE + 599, lat=42.0, on_ground=None)]),
]


def _deliver(spark, landing, start, stop):
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        staging = f"{landing}/../staging-{i}"
        landed(spark, [FILES[i]], start_id=i).coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        dst = f"{landing}/file-{i:03d}.parquet"
        os.replace(f"{staging}/{part}", dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def _run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def _all_files(spark):
    return landed(spark, FILES)


def test_raw_ingest_is_exactly_once_across_restarts(spark, scratch):
    landing, raw, rejects, ckpt = (f"{scratch}/{n}" for n in ("landing", "raw", "rej", "ckpt"))

    def start():
        return J.start_raw_ingest(spark, landing, raw, rejects, ckpt, max_files_per_trigger=1)

    _deliver(spark, landing, 0, 2)
    _run(start())
    first = spark.read.parquet(raw).count()
    _deliver(spark, landing, 2, 4)
    _run(start())
    _run(start())  # nothing new: adds nothing
    got = spark.read.parquet(raw)
    assert first == 4
    assert got.count() == S.decode_states(_all_files(spark)).count() == 5
    per_file = got.groupBy("snapshot_time").agg(F.count_distinct("ingested_at").alias("n"))
    assert {r["n"] for r in per_file.collect()} == {1}
    rejected = spark.read.parquet(rejects).collect()
    assert [(r["file_id"], r["reason"]) for r in rejected] == [(2, "missing_time")]


def test_a_backlog_is_taken_in_batches_of_bounded_bytes(spark, scratch, monkeypatch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    _deliver(spark, landing, 0, 4)
    for batch_bytes, batches in ((1, 4), (1 << 30, 1)):
        monkeypatch.setattr(landed_files, "BATCH_BYTES", batch_bytes)
        _run(J.start_raw_ingest(spark, landing, f"{scratch}/raw{batches}", f"{scratch}/rej{batches}", f"{ckpt}{batches}"))
        assert len([n for n in os.listdir(f"{ckpt}{batches}/raw/commits") if n.isdigit()]) == batches
        assert spark.read.parquet(f"{scratch}/raw{batches}").count() == 5


def test_clean_stream_matches_a_batch_rebuild(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"{scratch}/tables", database="stream_test")

    def start():
        return [J.start_clean_stream(spark, landing, store, ckpt,
                                     refresh=list(J.METRICS), max_files_per_trigger=1)]

    _deliver(spark, landing, 0, 2)
    _run(start())
    before = {r["latitude"] for r in store.read(J.CLEAN_TABLE).collect()}
    assert 41.0 in before
    _deliver(spark, landing, 2, 4)
    _run(start())
    _run(start())
    clean = store.read(J.CLEAN_TABLE)
    decoded = S.stamp_ingestion(S.decode_states(_all_files(spark)), F.lit(None))
    expected = C.build_silver(decoded)
    key = ["icao24", "latitude", "snapshot_ts", "on_ground"]
    assert sorted(map(tuple, clean.select(key).collect())) == sorted(
        map(tuple, expected.select(key).collect())
    )
    # the late file's earlier snapshot took over the repeated contact
    assert 42.0 in {r["latitude"] for r in clean.collect()}
    served = {tuple(r) for r in store.read("gold_traffic_by_snapshot").collect()}
    assert served == {tuple(r) for r in M.traffic_by_snapshot(expected).collect()}
    live = store.read(J.LIVE_POSITIONS).collect()
    assert [r["icao24"] for r in live] == ["a00003"]


def test_clean_stream_goes_on_under_another_store(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    for n, (start, stop) in enumerate(((0, 2), (2, 4))):
        # another catalog schema knows none of the tables, as a new session would
        store = TableStore(spark, f"{scratch}/tables", database=f"session_{n}")
        _deliver(spark, landing, start, stop)
        _run([J.start_clean_stream(spark, landing, store, ckpt, refresh=list(J.METRICS), max_files_per_trigger=1)])
    store = TableStore(spark, f"{scratch}/tables", database="session_2")
    expected = C.build_silver(S.stamp_ingestion(S.decode_states(_all_files(spark)), F.lit(None)))
    key = ["icao24", "latitude", "snapshot_ts", "on_ground"]
    clean = store.read(J.CLEAN_TABLE).select(key)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, expected.select(key).collect()))
    served = {tuple(r) for r in store.read("gold_traffic_by_snapshot").collect()}
    assert served == {tuple(r) for r in M.traffic_by_snapshot(expected).collect()}


@pytest.mark.parametrize("metric", ["gold_altitude_bands", "gold_country_traffic", "live_positions", "gold_traffic_by_snapshot"])
def test_the_clean_table_is_the_only_deduplication_state(spark, scratch, metric):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"{scratch}/tables", database=f"stateless_{metric}")
    served = []
    for n in range(2):  # the second time, the same made-up files are delivered again
        landed(spark, FILES, start_id=10 * n).write.mode("append").parquet(landing)
        _run([J.start_clean_stream(spark, landing, store, ckpt, refresh=[metric])])
        served.append(sorted(map(str, store.read(metric).collect())))
    assert served[0] and served[0] == served[1]
    assert J.read_clean(store).count() == 3
    assert not os.path.exists(f"{ckpt}/state")  # which would hold every key in memory


def _clean(spark, *bodies):
    return C.derive_clean_columns(C.valid_rows(S.stamp_ingestion(S.decode_states(landed(spark, list(bodies))), F.lit(None))))


def test_a_batch_applied_again_counts_once(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables", database="replayed_batch")
    metrics = [m for m in J.METRICS if m != J.LIVE_POSITIONS]
    for batch_id, bodies in enumerate((FILES[:2], FILES[3:])):
        for _ in range(2):  # the second time as after a failure
            J.apply_clean_rows(store, _clean(spark, *bodies), batch_id, metrics)
            expected = M.traffic_by_snapshot(C.dedup_observations(_clean(spark, *FILES[:2], *FILES[3:][:batch_id])))
            served = store.read("gold_traffic_by_snapshot")
            assert sorted(map(tuple, served.collect())) == sorted(map(tuple, expected.collect()))


def test_rows_are_merged_as_they_are(spark):
    rows = _clean(spark, *FILES)
    merged = J.merged_survivors(rows, rows.limit(0))
    assert merged.columns == [*J.SILVER_COLUMNS, J.NEW]  # no second copy of a row
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan  # which sorts rows packed into structs
    assert plan.count("WindowGroupLimit") == 2  # a repeated contact is cut before the shuffle, too


def test_quality_stream_counts(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"{scratch}/tables", database="quality_test")

    def start():
        return [J.start_quality_stream(spark, landing, store, ckpt, max_files_per_trigger=1)]

    _deliver(spark, landing, 0, 3)
    _run(start())
    _deliver(spark, landing, 3, 4)
    _run(start())
    row = store.read(J.QUALITY_TABLE).collect()[0]
    assert (row["total"], row["valid"], row["rejected"], row["files_rejected"]) == (5, 4, 1, 1)
