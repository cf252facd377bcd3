"""Plan shape: no Python in the data path, one shuffle for the clean build,
filters and column pruning reaching the Parquet scan."""

import re

import pytest

from statevec import jobs
from statevec.operators import clean as C
from tests.rows import edge_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["country_traffic", "silver_build", "decode_states", "envelope_validation", "layer_counts",
     "bronze_load_audit", "boxed_country_traffic", "live_map_positions"],
)
def test_no_python_in_plans(spark, data_root, name):
    fn = getattr(jobs, name)
    df = fn(spark, f"{data_root}/sf0.001")
    text = _plan(df)
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def test_clean_build_shuffles_once(spark):
    plan = _plan(C.build_silver(edge_raw(spark)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Exchange hashpartitioning(icao24" in plan


def test_box_filter_reaches_the_scan(spark, data_root):
    plan = _optimized(jobs.filter_bbox(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(latitude,25.0)" in plan


def test_country_traffic_reads_only_its_columns(spark, data_root):
    plan = _optimized(jobs.country_traffic(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "altitude_ft", "on_ground", "origin_country", "velocity_kmh"
    ]


def test_bodies_are_parsed_once(spark, data_root):
    plan = _optimized(jobs.decode_states(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json(") == 1


def test_newest_snapshot_filter_reaches_the_scan(spark, data_root):
    df = jobs.live_map_positions(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "EqualTo(snapshot_ts,ScalarSubquery" in plan
    assert "Join" not in plan
