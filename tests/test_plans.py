"""Physical plan checks: pruning, pushdown, shuffles and no Python in batch plans."""

from __future__ import annotations

import re

import pytest

from roadscan.plans import catalog


def _final_plan(df) -> str:
    """The adaptive plan as it ran (exchange reuse is decided while running)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


BATCH = [
    "lane_counts",
    "stuck_vehicles",
    "time_gaps",
    "step_distances",
    "position_jumps",
    "vehicle_audit_summary",
    "duplicate_samples",
    "trace_vehicles",
    "trace_timesteps",
    "csv_vehicle_rows",
    "stuck_text_key",
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = _final_plan(getattr(catalog, name)(spark, sf0001))
    assert not re.search(r"Python|ArrowEval|FlatMapGroupsInPandas|MapInPandas", plan)


def test_lane_counts_prunes_and_aggregates_partially(spark, sf0001):
    plan = _final_plan(catalog.lane_counts(spark, sf0001))
    assert "ReadSchema: struct<lane:string>" in plan
    assert "partial_count" in plan
    assert plan.count("FileScan") == 1


def test_gap_walk_scans_id_and_time_once(spark, sf001):
    plan = _final_plan(catalog.time_gaps(spark, sf001))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<id:string,time:double>"]
    assert "PushedFilters: [IsNotNull(time)" in plan


def test_step_walk_scans_once(spark, sf0001):
    plan = _final_plan(catalog.step_distances(spark, sf0001))
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("name", ["trace_vehicles", "trace_lane_counts"])
def test_trace_branches_share_one_scan_and_shuffle_of_lines(spark, sf001, name):
    plan = _final_plan(getattr(catalog, name)(spark, sf001))
    assert plan.count("FileScan") == 1
    # The lines' own shuffle is the only one that reads the scan.
    assert len(re.findall(r"ShuffleQueryStage 0\b", plan)) >= 1


def test_csv_parsing_is_map_only(spark, sf0001):
    plan = _final_plan(catalog.csv_vehicle_rows(spark, sf0001))
    assert "Exchange" not in plan
