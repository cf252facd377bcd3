"""Column functions: normalisation, unit conversion, bands and exact means."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from statevec.functions import columns as C


def _one(spark, expr, value, dtype):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).collect()[0]["y"]


def test_normalize_callsign(spark):
    cases = {"  AB12  ": "AB12", "        ": None, "": None, "AB\t": "AB\t",
             " AB": " AB", None: None}
    for given_value, expected in cases.items():
        assert _one(spark, C.normalize_callsign, given_value, "string") == expected


def test_unit_conversions(spark):
    assert _one(spark, C.meters_to_feet, 3047.8, "double") == 9999.0
    assert _one(spark, C.meters_to_feet, 3047.9, "double") == 10000.0
    assert _one(spark, C.meters_to_feet, -30.0, "double") == -98.0
    assert _one(spark, C.meters_to_feet, None, "double") is None
    assert _one(spark, C.mps_to_kmh, 240.0, "double") == 864.0
    assert _one(spark, C.mps_to_kmh, 0.125, "double") == 0.5  # 0.45 half away from zero


def test_snapshot_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(_one(spark, C.snapshot_date, 1704067199, "bigint")) == "2023-12-31"
        assert str(_one(spark, C.snapshot_date, 1704067200, "bigint")) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_altitude_bands(spark):
    cases = [(-5.0, 1), (9999.0, 1), (10000.0, 2), (19999.0, 2), (20000.0, 3), (30000.0, 4),
             (None, 4), (float("nan"), 4)]
    for value, order in cases:
        band = _one(spark, lambda c: C.altitude_band(c), value, "double")
        assert band["ordinal"] == order, value
    for value in (None, float("nan")):
        band = _one(spark, lambda c: C.altitude_band(c, null_band="unknown"), value, "double")
        assert (band["label"], band["ordinal"]) == ("unknown", 5)
    assert _one(spark, lambda c: C.altitude_band(c, "unknown"), 31000.0, "double")["ordinal"] == 4


def _half_away(q: Fraction, scale: int) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def _expected_mean(values, scale):
    present = [v for v in values if v is not None]
    if any(v != v for v in present):
        return "nan"
    if not present:
        return None
    exact = sum(Fraction(Decimal(repr(v))) for v in present) / len(present)
    return _half_away(exact, scale)


tenths = st.integers(min_value=-99999, max_value=99999).map(lambda i: i / 10)
values = st.one_of(st.none(), tenths, st.integers(-50000, 50000).map(float))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(values, min_size=1, max_size=12), min_size=1, max_size=6))
def test_exact_mean_matches_brute_force(spark, groups):
    rows = [(g, v) for g, vs in enumerate(groups) for v in vs]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(C.exact_mean("x", 1).alias("m")).collect()}
    for g, vs in enumerate(groups):
        want = _expected_mean(vs, 1)
        assert got[g] == want, (vs, got[g], want)


def test_exact_mean_edges(spark):
    nan, inf = float("nan"), float("inf")
    groups = {
        0: [0.0, 1.0],            # 0.5 rounds away from zero
        1: [-0.0, -1.0],          # -0.5 rounds to -1
        2: [None, None],          # all null: null
        3: [1.0, nan, None],      # any NaN: NaN
        4: [1.0, inf],            # one infinity wins
        5: [inf, -inf],           # both: NaN
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(C.exact_mean("x", 0).alias("m")).collect()}
    assert got[0] == 1.0 and got[1] == -1.0 and got[2] is None
    assert got[3] != got[3] and got[5] != got[5]
    assert got[4] == inf


def test_exact_mean_of_many_rows_near_a_half(spark):
    # 10000 ones and 10001 zeros: the mean 0.499975 must round down, and a
    # group of 2n values alternating 0 and 1 must round up.
    df = spark.range(20001).select(
        F.lit(1).alias("g"), F.when(F.col("id") < 10000, 1.0).otherwise(0.0).alias("x")
    ).unionByName(spark.range(20000).select(F.lit(2).alias("g"), (F.col("id") % 2).cast("double").alias("x")))
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(C.exact_mean("x", 0).alias("m")).collect()}
    assert got == {1: 0.0, 2: 1.0}
