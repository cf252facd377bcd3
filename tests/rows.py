"""Small made-up inputs for tests: raw rows with edge cases and snapshot
file bodies. None of it is real traffic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from statevec.schemas import BRONZE_SCHEMA, LANDED_SCHEMA

BASE = 1704067200  # 2024-01-01 00:00:00 UTC
NAN = float("nan")

# (row, icao24, callsign, country, contact offset, lat, lon, baro, on_ground, velocity, snap offset)
EDGE_ROWS = [
    (1, "a00001", "AAA1    ", "Aland", -1, 40.0, -100.0, 3047.8, False, 100.0, 0),
    (2, "a00002", "        ", "Aland", -2, 90.0, 180.0, 3047.9, False, 200.0, 0),
    (3, "a00003", None, "Aland", -3, -90.0, -180.0, None, False, None, 0),
    (4, "a00004", "BBB4", "Borea", -4, 30.0, -80.0, -30.0, False, 50.0, 0),
    (5, "a00005", "BBB5", "Borea", -5, 30.0, -80.0, None, True, 0.0, 0),
    (6, "a00006", "BBB6", "Borea", -6, 30.0, -80.0, 1000.0, None, 10.0, 0),
    (7, None, "BAD", "Aland", -7, 30.0, -80.0, 1000.0, False, 10.0, 0),
    (8, "a00008", "BAD", "Aland", -8, None, -80.0, 1000.0, False, 10.0, 0),
    (9, "a00009", "BAD", "Aland", -9, 30.0, None, 1000.0, False, 10.0, 0),
    (10, "a00010", "BAD", "Aland", -10, 90.01, -80.0, 1000.0, False, 10.0, 0),
    (11, "a00011", "BAD", "Aland", -11, 30.0, -180.01, 1000.0, False, 10.0, 0),
    (12, "a00012", "BAD", "Aland", -12, NAN, -80.0, 1000.0, False, 10.0, 0),
    (13, "a00001", "AAA1    ", "Aland", -1, 40.0, -100.0, 3047.8, False, 100.0, 600),
    (14, "a00001", "AAA1    ", "Aland", 599, 41.0, -101.0, 6096.0, False, 250.0, 600),
    (15, "", "CCC1", None, 598, 35.0, -90.0, 9144.0, False, 240.0, 600),
    (16, "a00016", "BBB7", "Borea", None, 35.0, -90.0, 500.0, True, 5.0, 0),
    (17, "a00016", "BBB7", "Borea", None, 36.0, -91.0, 600.0, True, 6.0, 600),
]


def ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def raw_row(icao, callsign, country, contact, lat, lon, baro, on_ground, velocity, snap,
            ingested=None):
    last_contact = None if contact is None else BASE + contact
    snapshot = BASE + snap
    ingested_at = ingested or ts(snapshot) + timedelta(seconds=5)
    return (icao, callsign, country, None, last_contact, lon, lat, baro, on_ground, velocity,
            None, None, None, None, None, None, None, snapshot, ingested_at)


def edge_raw(spark: SparkSession) -> DataFrame:
    rows = [raw_row(*r[1:]) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def vector(icao="a00001", callsign="AAA1    ", country="Aland", contact=BASE - 1,
           lon=-100.0, lat=40.0, baro=3047.8, on_ground=False, velocity=100.0):
    return [icao, callsign, country, contact - 1, contact, lon, lat, baro, on_ground, velocity,
            90.0, 0.0, [1, 2], 3100.0, "0042", False, 0]


def body(time=BASE, states=None, **extra) -> str:
    doc = {"time": time, **extra}
    if states is not ...:
        doc["states"] = states
    return json.dumps(doc)


def landed(spark: SparkSession, bodies: list[str], start_id: int = 0) -> DataFrame:
    rows = [
        (start_id + i, f"landing/feed/file_{start_id + i}.json", ts(BASE + 60 * (start_id + i)), b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)
