"""Properties of the clean build and its metrics, and a brute-force check of
the build on random small inputs (made up for the test)."""

import math
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from statevec.operators import clean as C
from statevec.operators import metrics as M
from statevec.schemas import BRONZE_SCHEMA, SILVER_COLUMNS


def _multiset(df):
    from collections import Counter

    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/state_history.parquet")


def test_clean_keys_are_unique(spark, data_root):
    silver = C.build_silver(_raw(spark, data_root))
    assert silver.count() == silver.select("icao24", "event_time").distinct().count()


def test_repartitioning_or_self_append_leaves_clean_unchanged(spark, data_root):
    raw = _raw(spark, data_root)
    once = _multiset(C.build_silver(raw))
    assert _multiset(C.build_silver(raw.repartition(7, "snapshot_time"))) == once
    assert _multiset(C.build_silver(raw.unionByName(raw).orderBy(F.rand(3)))) == once


def test_metric_totals_agree(spark, data_root):
    silver = C.build_silver(_raw(spark, data_root))
    airborne = M.filter_airborne(silver).count()
    assert M.country_traffic(silver).agg(F.sum("flights")).first()[0] == airborne
    assert M.altitude_distribution(silver).agg(F.sum("flights")).first()[0] == airborne
    per_snapshot = M.traffic_by_snapshot(silver).agg(F.sum("total"), F.sum("airborne")).first()
    assert tuple(per_snapshot) == (silver.count(), airborne)


# Brute force ---------------------------------------------------------------

T0 = 1_772_000_000


def _round_half_away(x, places):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def _in_range(v, lo, hi):
    return v is not None and not math.isnan(v) and lo <= v <= hi


def _valid(r):
    icao, lat, lon = r[0], r[6], r[5]
    return icao is not None and _in_range(lat, -90, 90) and _in_range(lon, -180, 180)


def _ts(seconds):
    return None if seconds is None else datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def _nulls_last(v):
    if v is None:
        return (1, 0)
    if isinstance(v, float) and math.isnan(v):
        return (0, (1, 0))
    if isinstance(v, float):
        return (0, (0, v))
    if isinstance(v, str):
        return (0, v.encode("utf-8"))
    return (0, v)


def brute_force_clean(rows):
    clean = []
    for r in rows:
        if not _valid(r):
            continue
        cs = r[1]
        cs = None if cs is None else (cs.strip(" ") or None)
        clean.append((r[0], cs, r[2], r[6], r[5], r[7],
                      _round_half_away(None if r[7] is None else r[7] * 3.28084, 0), r[9],
                      _round_half_away(None if r[9] is None else r[9] * 3.6, 1), r[10], r[11],
                      r[8], _ts(r[4]), _ts(r[17]), r[18].replace(tzinfo=None)))
    best = {}
    for row in clean:
        key = (row[0], row[12])
        order = (row[13], row[14]) + tuple(_nulls_last(v) for v in row[1:12])
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return [row for _, row in best.values()]


def _opt(values):
    return st.one_of(st.none(), st.sampled_from(values))


raw_rows = st.lists(
    st.tuples(
        _opt(["a1", "a2", "", "A1"]),                     # icao24
        _opt(["AB1  ", "   ", "", "AB1\t", " AB1"]),      # callsign
        _opt(["X", "Y"]),                                 # country
        _opt([T0 - 5, T0 - 1, T0]),                        # last_contact
        _opt([0.0, 180.0, -180.0, 180.5, float("nan")]),   # longitude
        _opt([0.0, 90.0, -90.5, 45.25, float("nan")]),     # latitude
        _opt([3047.8, 3047.9, -30.0, float("nan"), 0.1524]),  # baro_altitude
        _opt([True, False]),                              # on_ground
        _opt([100.0, 0.125, 0.375, 7.0]),                 # velocity
        st.sampled_from([T0, T0 + 300]),                  # snapshot_time
        st.sampled_from([0, 60]),                         # load offset
    ),
    max_size=25,
)


@settings(max_examples=20, deadline=None)
@given(raw_rows)
def test_clean_build_matches_brute_force(spark, rows):
    raw = [
        (icao, cs, country, None, contact, lon, lat, baro, ground, vel, 1.5, -2.0, None, None,
         None, None, None, snap, datetime.fromtimestamp(snap + 5 + load, tz=timezone.utc))
        for icao, cs, country, contact, lon, lat, baro, ground, vel, snap, load in rows
    ]
    got = C.build_silver(spark.createDataFrame(raw, BRONZE_SCHEMA)).select(*SILVER_COLUMNS)
    from collections import Counter

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert Counter(norm(r) for r in got.collect()) == Counter(norm(r) for r in brute_force_clean(raw))
