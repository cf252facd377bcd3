"""Streaming a folder of JSON snapshot files (made-up files)."""

import os

from pyspark.sql import functions as F

from statevec.streaming import folder
from tests.rows import BASE, body, vector


def _land(path: str, **files: str) -> None:
    os.makedirs(path, exist_ok=True)
    for name, text in files.items():
        with open(f"{path}/{name}.json", "w", encoding="utf-8") as f:
            f.write(text)


def _run(spark, scratch: str) -> None:
    query = folder.start_json_ingest(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/checkpoint", max_files_per_trigger=2)
    query.awaitTermination()
    assert query.exception() is None


def test_each_file_is_loaded_once_across_restarts(spark, scratch):
    two = body(states=[vector("a", country="Åland"), vector("b")])
    _land(f"{scratch}/landing", **{"1": two, "2": two.replace("[", "[\n"), "3": "{broken", "4": body(states=[])})
    _run(spark, scratch)
    _land(f"{scratch}/landing", **{"-5": body(time=BASE + 300, states=[vector("c")]), "named": body(time=None), "6": '{"time": 1} x'})
    _run(spark, scratch)
    _run(spark, scratch)
    rows = folder.loaded_rows(spark, f"{scratch}/raw")
    assert rows.schema == folder.FILE_ROWS
    assert sorted((r.file_id, r.icao24, r.snapshot_time) for r in rows.collect()) == [(-5, "c", BASE + 300), (1, "a", BASE), (1, "b", BASE), (2, "a", BASE), (2, "b", BASE)]
    assert rows.where(F.col("origin_country") == "Åland").count() == 2 and rows.where("ingested_at IS NULL").count() == 0
    rejected = folder.rejected_files(spark, f"{scratch}/raw").collect()
    assert sorted((str(r.file_id), r.reason) for r in rejected) == [("3", "malformed"), ("6", "malformed"), ("None", "missing_time")]


def test_a_batch_that_stopped_before_it_was_recorded_is_replaced(spark, scratch):
    _land(f"{scratch}/landing", **{"1": body(states=[vector("a")]), "2": body(states=[vector("b")])})
    _run(spark, scratch)
    # as if the stream had stopped after writing its batch and before recording it
    for name in os.listdir(f"{scratch}/checkpoint/commits"):
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    _run(spark, scratch)
    assert sorted(r.icao24 for r in folder.loaded_rows(spark, f"{scratch}/raw").collect()) == ["a", "b"]
