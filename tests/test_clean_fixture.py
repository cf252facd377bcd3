"""The clean table and its metrics on hand-made edge rows, against results
derived by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from statevec.operators import clean as C
from statevec.operators import metrics as M
from tests.rows import BASE, edge_raw, ts


def _ids(df):
    """Row numbers of the edge fixture, identified by (icao24, contact)."""
    return sorted((r["icao24"], r["event_time"]) for r in df.select("icao24", "event_time").collect())


def test_bronze_summary(spark):
    row = M.bronze_summary(edge_raw(spark)).collect()[0]
    assert row["row_count"] == 17
    assert row["distinct_aircraft"] == 13
    assert row["last_ingested_at"] == datetime(2024, 1, 1, 0, 10, 5)


def test_quality_report(spark):
    row = C.quality_report(edge_raw(spark)).collect()[0]
    assert (row["total"], row["valid"], row["rejected"]) == (17, 11, 6)


def test_build_silver_keeps_expected_rows(spark):
    silver = C.build_silver(edge_raw(spark))
    got = {(r["icao24"], r["snapshot_ts"], r["latitude"]) for r in silver.collect()}
    snap0, snap600 = ts(BASE).replace(tzinfo=None), ts(BASE + 600).replace(tzinfo=None)
    expected = {
        ("a00001", snap0, 40.0), ("a00002", snap0, 90.0), ("a00003", snap0, -90.0),
        ("a00004", snap0, 30.0), ("a00005", snap0, 30.0), ("a00006", snap0, 30.0),
        ("a00001", snap600, 41.0), ("", snap600, 35.0), ("a00016", snap0, 35.0),
    }
    assert got == expected


def test_derived_columns(spark):
    silver = C.build_silver(edge_raw(spark))
    rows = {r["icao24"] + str(r["latitude"]): r for r in silver.collect()}
    assert rows["a0000140.0"]["callsign"] == "AAA1"
    assert rows["a0000290.0"]["callsign"] is None
    assert rows["a0000140.0"]["altitude_ft"] == 9999.0
    assert rows["a0000290.0"]["altitude_ft"] == 10000.0
    assert rows["a0000430.0"]["altitude_ft"] == -98.0
    assert rows["a0000290.0"]["velocity_kmh"] == 720.0
    assert rows["a0001635.0"]["event_time"] is None


def test_country_traffic(spark):
    got = {
        (r["origin_country"], r["flights"], r["avg_altitude_ft"], r["avg_velocity_kmh"])
        for r in M.country_traffic(C.build_silver(edge_raw(spark))).collect()
    }
    assert got == {("Aland", 4, 13333.0, 660.0), ("Borea", 1, -98.0, 180.0), (None, 1, 30000.0, 864.0)}


def test_altitude_distribution(spark):
    got = {
        tuple(r) for r in M.altitude_distribution(C.build_silver(edge_raw(spark))).collect()
    }
    assert got == {("0-10k ft", 1, 2), ("10-20k ft", 2, 1), ("20-30k ft", 3, 1), ("30k+ ft", 4, 2)}


def test_altitude_distribution_unknown_band(spark):
    clean = C.build_silver(edge_raw(spark))
    got = {tuple(r) for r in M.altitude_distribution(clean, null_band="unknown").collect()}
    assert got == {("0-10k ft", 1, 2), ("10-20k ft", 2, 1), ("20-30k ft", 3, 1), ("30k+ ft", 4, 1),
                   ("unknown", 5, 1)}


def test_traffic_by_snapshot(spark):
    got = sorted(tuple(r) for r in M.traffic_by_snapshot(C.build_silver(edge_raw(spark))).collect())
    assert got == [(datetime(2024, 1, 1, 0, 0), 7, 4, 2), (datetime(2024, 1, 1, 0, 10), 2, 2, 0)]


def test_newest_snapshot_positions(spark):
    got = M.newest_snapshot_positions(C.build_silver(edge_raw(spark)))
    assert sorted(r["icao24"] for r in got.collect()) == ["", "a00001"]
    assert got.columns == M.MAP_COLUMNS


def test_latest_observations(spark):
    got = M.latest_observations(C.build_silver(edge_raw(spark)), n=3).collect()
    assert [(r["icao24"], r["latitude"]) for r in got] == [("a00001", 41.0), ("", 35.0), ("a00001", 40.0)]


def test_rule_violation_counts_and_quarantine(spark):
    raw = edge_raw(spark)
    counts = {r["rule"]: r["violations"] for r in C.rule_violation_counts(raw).collect()}
    assert counts == {"missing_id": 1, "missing_position": 2, "latitude_out_of_range": 2,
                      "longitude_out_of_range": 1}
    reasons = sorted(r["reject_reason"] for r in C.rejected_rows(raw).collect())
    assert reasons == ["missing_id", "missing_position", "missing_position", "out_of_range",
                       "out_of_range", "out_of_range"]


def test_filter_bbox(spark):
    raw = edge_raw(spark)
    inside = C.filter_bbox(raw).collect()
    assert sorted("-" if r["icao24"] is None else r["icao24"] for r in inside) == [
        "", "-", "a00001", "a00001", "a00001", "a00004", "a00005", "a00006", "a00016", "a00016"
    ]
    assert C.filter_bbox(raw, 40.0, 40.0, -100.0, -100.0).count() == 2


def test_inverted_box_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        C.filter_bbox(edge_raw(spark), lat_min=50, lat_max=25)


def test_load_audit(spark):
    raw = edge_raw(spark)
    again = raw.where(F.col("snapshot_time") == BASE).withColumn(
        "ingested_at", F.lit(ts(BASE + 3600)).cast("timestamp")
    )
    audit = {(r["snapshot_time"], r["load_no"]): (r["row_count"], r["distinct_aircraft"])
             for r in M.bronze_load_audit(raw.unionByName(again)).collect()}
    assert audit == {(BASE, 1): (13, 12), (BASE, 2): (13, 12), (BASE + 600, 1): (4, 3)}


def test_project_silver_and_flight_positions(spark):
    silver = C.build_silver(edge_raw(spark))
    assert C.project_silver(silver.select(*reversed(silver.columns))).columns == silver.columns
    every = M.flight_positions(silver, latest_only=False)
    assert every.columns == M.MAP_COLUMNS and every.count() == silver.count()
    assert M.flight_positions(silver).count() == 2


def test_layer_counts_of_named_tables(spark):
    raw = edge_raw(spark)
    silver = C.build_silver(raw)
    got = {r["layer"]: r["row_count"] for r in M.layer_counts({"bronze": raw, "silver": silver}).collect()}
    assert got == {"bronze": 17, "silver": 9}
    counts = {r["layer"]: r["row_count"] for r in M.clean_layer_counts(raw, silver).collect()}
    assert counts == {"bronze": 17, "silver": 9, "silver_airborne": 6, "gold_country_traffic": 3,
                      "gold_altitude_bands": 4, "gold_traffic_by_snapshot": 2}
