"""Classification and decoding of landed snapshot files (made-up bodies)."""

import json
import os
import re
import subprocess
import sys

from pyspark.sql import functions as F

from statevec.sources import snapshots as S
from tests.rows import BASE, body, landed, vector


def _status(spark, b):
    return S.envelope_validation(landed(spark, [b])).collect()[0]


def test_plain_file_decodes_one_row(spark):
    rows = S.decode_states(landed(spark, [body(states=[vector()])])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["callsign"] == "AAA1    "  # padding kept
    assert r["squawk"] == "0042"
    assert r["sensors"] == [1, 2]
    assert r["longitude"] == -100.0 and r["latitude"] == 40.0
    assert r["snapshot_time"] == BASE


def test_extra_values_are_ignored(spark):
    v = vector() + ["extra"]
    rows = S.decode_states(landed(spark, [body(states=[v])])).collect()
    assert len(rows) == 1 and rows[0]["position_source"] == 0


def test_empty_states_give_no_rows_and_zero_vectors(spark):
    bodies = [body(states=None), body(states=[]), body(states=...)]
    env = S.envelope_validation(landed(spark, bodies)).collect()
    assert [(r["status"], r["vectors"], r["snapshot_time"]) for r in env] == [("ok", 0, BASE)] * 3
    assert S.decode_states(landed(spark, bodies)).count() == 0
    sizes = S.snapshot_sizes(landed(spark, bodies)).collect()
    assert sorted(r["aircraft"] for r in sizes) == [0, 0, 0]


def test_missing_or_odd_time(spark):
    no_time = json.dumps({"states": [vector()]})
    for b in [no_time, body(time=None, states=[]), body(time="5", states=[]),
              body(time=1.5, states=[]), '{"time": 1.0, "states": []}']:
        r = _status(spark, b)
        assert r["status"] == "missing_time", b
        assert r["snapshot_time"] is None


def test_short_vector(spark):
    r = _status(spark, body(states=[vector(), vector()[:16]]))
    assert (r["status"], r["vectors"]) == ("short_vector", 2)
    assert _status(spark, body(states=[vector(), "not a list"]))["status"] == "short_vector"


def test_short_vector_comes_before_bad_value(spark):
    bad = vector(velocity="fast")
    assert _status(spark, body(states=[bad, vector()[:3]]))["status"] == "short_vector"


def test_whole_numbers_in_double_columns(spark):
    b = body(states=[vector(velocity=100, baro=231)])
    assert _status(spark, b)["status"] == "ok"
    r = S.decode_states(landed(spark, [b])).collect()[0]
    assert r["velocity"] == 100.0 and r["baro_altitude"] == 231.0


def test_bad_values(spark):
    cases = [
        vector(velocity="fast"),
        vector(icao=123),
        vector(contact=1.5),
        vector(on_ground=1),
        vector()[:12] + [[1, "a"]] + vector()[13:],
        vector()[:12] + [5] + vector()[13:],
    ]
    for v in cases:
        assert _status(spark, body(states=[v]))["status"] == "bad_value", v


def test_nulls_are_accepted_anywhere(spark):
    v = [None] * 17
    assert _status(spark, body(states=[v]))["status"] == "ok"
    r = S.decode_states(landed(spark, [body(states=[v])])).collect()[0]
    assert all(r[c] is None for c in r.asDict() if c != "snapshot_time")


def test_malformed_bodies(spark):
    truncated = body(states=[vector()])[:-10]
    for b in [truncated, "[1, 2]", body(states={"a": 1}), body(states=5),
              body(states=[]) + " trailing", body(states=[]) + body(states=[]), ""]:
        r = _status(spark, b)
        assert (r["status"], r["snapshot_time"], r["vectors"]) == ("malformed", None, None), b


def test_escapes_and_raw_utf8_decode_alike(spark):
    escaped = body(states=[vector(country="Dünemark")])
    raw = json.dumps(json.loads(escaped), ensure_ascii=False)
    assert "\\u00fc" in escaped and "ü" in raw
    rows = S.decode_states(landed(spark, [escaped, raw])).collect()
    assert [r["origin_country"] for r in rows] == ["Dünemark", "Dünemark"]


def test_same_body_twice_gives_rows_twice(spark):
    b = body(states=[vector(), vector(icao="a00002")])
    assert S.decode_states(landed(spark, [b, b])).count() == 4


def test_stamp_ingestion(spark):
    rows = S.decode_states(landed(spark, [body(states=[vector()] * 3)]))
    stamped = S.stamp_ingestion(rows, F.lit("2024-01-01 00:00:05").cast("timestamp"))
    assert stamped.select("ingested_at").distinct().count() == 1


def test_read_landing_files(spark, scratch):
    for i, b in enumerate([body(states=[vector()]), body(states=[])]):
        with open(f"{scratch}/states_{i}.json", "w") as f:
            f.write(b)
    files = S.read_landing_files(spark, scratch)
    assert files.count() == 2
    assert S.decode_states(files).count() == 1


def test_read_snapshots_classifies_files(spark, scratch):
    with open(f"{scratch}/good.json", "w") as f:
        f.write(body(states=[vector()]))
    with open(f"{scratch}/cut.json", "w") as f:
        f.write(body(states=[vector()])[:-4])
    statuses = sorted(r["status"] for r in S.read_snapshots(spark, scratch).collect())
    assert statuses == ["malformed", "ok"]


def test_text_after_the_object_is_malformed(spark):
    good = body(time=BASE, states=[vector()])
    bodies = [good, good + "]", good + "] more", good + " more", f"{good}, {good}", ""]
    rows = S.parse_envelopes(landed(spark, bodies)).orderBy("file_id").collect()
    assert [r["status"] for r in rows] == ["ok"] + ["malformed"] * 5


def test_white_space_around_a_body_and_empty_objects(spark):
    good, space = body(time=BASE, states=[vector()]), " \t\r\n"
    bodies = [space + good + space, good[:-1] + space + "}", "{}", f"{space}{{{space}}}{space}", "{,}", "}", "{} }", "{1}", space]
    rows = S.parse_envelopes(landed(spark, bodies)).orderBy("file_id").collect()
    assert [r["status"] for r in rows] == ["ok"] * 2 + ["missing_time"] * 2 + ["malformed"] * 5


def test_characters_of_a_body_are_not_counted(spark):
    """Counting or trimming a long text takes longer than parsing it."""
    plan = S.parse_envelopes(landed(spark, [body(states=[vector()])]))._jdf.queryExecution().analyzed().toString()
    assert "from_json(" in plan and not re.search(r"(?<!octet_)\blength\(|\btrim\(", plan)


# A body of 140 made-up vectors, each followed by a megabyte that is to be ignored.
_LARGE_BODY = """
from pyspark.sql import SparkSession, functions as F
from statevec.sources.snapshots import decode_states

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
vector = '["3c6444", "DLH9LF", "Germany", 1, 2, 8.5, 50.1, 11000, false, 230.5, 90, 0, null, 11200, "1000", false, 0, "'
many = F.col("id").cast("int") + 139  # not a constant, which would become part of the plan
body = F.concat(
    F.lit('{"time": 1772409600, "states": ['),
    F.repeat(F.concat(F.lit(vector), F.repeat(F.lit("x"), F.lit(1 << 20)), F.lit('"], ')), many), F.lit(vector + '"]]}'),
)
landed = spark.range(1).select(F.col("id").alias("file_id"), F.lit("big.json").alias("file_path"), F.current_timestamp().alias("landed_at"), body.alias("body"))
print("decoded", decode_states(landed).where("icao24 = '3c6444' AND baro_altitude = 11000").count())
"""


def test_body_larger_than_a_variant_value_loads():
    # in a process of its own, as such a file needs more memory than other tests
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = {"PYSPARK_SUBMIT_ARGS": "--driver-memory 6g pyspark-shell", "PYTHONPATH": root}
    inherited = {k: v for k, v in os.environ.items() if k != "PYSPARK_GATEWAY_PORT"}
    done = subprocess.run([sys.executable, "-c", _LARGE_BODY], env=inherited | settings, capture_output=True, text=True, timeout=300)
    assert "decoded 140" in done.stdout, done.stderr[-2000:]
