"""Hand fixtures for the audit rules: thresholds, repeats, sentinels and compat mode."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadscan.operators import audits

from helpers import bag, vehicles


def _stuck_rows():
    rows = []
    rows += [("1", 6.1, 49.6, 0.0, "a", float(t)) for t in range(300)]
    rows += [("2", 6.1, 49.6, 0.0, "a", float(t)) for t in range(299)]
    rows += [("3", 6.1, 49.6, 0.0, "a", float(t)) for t in list(range(150)) + list(range(1000, 1150))]
    rows += [("3", 6.2 + t / 1e4, 49.6, 9.0, "a", float(t)) for t in range(150, 1000)]
    rows += [("4", 6.1, 49.6, 0.0, "a" if t < 150 else "b", float(t)) for t in range(300)]
    rows += [("5", 6.1, 49.6, 0.0, "a", float(t)) for t in range(300)]
    rows += [("5", 6.3, 49.6, 0.0, "a", float(t)) for t in range(300, 600)]
    rows += [("6", float("6.1") if t < 150 else float("6.10"), 49.6, 0.0, "a", float(t)) for t in range(300)]
    rows += [("7", 6.1, 49.6, 0.0, "a", 5.0)] * 300
    rows += [("8", 6.1, 49.6, 0.0, "a", None)] * 400
    return rows


def test_stuck_spots(spark):
    got = audits.stuck_spots(vehicles(spark, _stuck_rows())).collect()
    assert bag(got) == bag(
        [
            ("1", 6.1, 49.6, "a", 300, 0, 299),
            ("3", 6.1, 49.6, "a", 300, 0, 1149),
            ("5", 6.1, 49.6, "a", 300, 0, 299),
            ("5", 6.3, 49.6, "a", 300, 300, 599),
            ("6", 6.1, 49.6, "a", 300, 0, 299),
            ("7", 6.1, 49.6, "a", 300, 5, 5),
        ]
    )


def test_stuck_null_key_parts_group_together(spark):
    rows = [("9", None, None, 0.0, None, float(t)) for t in range(300)]
    got = audits.stuck_spots(vehicles(spark, rows)).collect()
    assert bag(got) == bag([("9", None, None, None, 300, 0, 299)])


GAP_ROWS = [
    ("1", [0, 1, 2, 5, 6]),
    ("2", [3, 3, 4]),
    ("3", [7]),
    ("4", [0.0, 0.5, 1.0]),
    ("5", [-1, 4]),
    ("6", [16777216, 16777217]),
    ("10", [9, 7]),
]


def _gap_table(spark):
    rows = [(i, 6.1, 49.6, 1.0, "a", float(t)) for i, ts in GAP_ROWS for t in ts]
    return vehicles(spark, rows)


@pytest.mark.parametrize("block", [1, 2, 600])
def test_time_gaps_default(spark, block):
    got = audits.time_gaps(_gap_table(spark), block_seconds=block).collect()
    assert bag(got) == bag([("1", 2, 5), ("2", 3, 3), ("4", 0, 0), ("5", -1, 4), ("10", 7, 9)])


def test_time_gaps_compat(spark):
    got = audits.time_gaps(_gap_table(spark), compat=True).collect()
    expected = [("1", 2, 5), ("2", 3, 3), ("4", 0, 0), ("6", 16777216, 16777216), ("10", 7, 9)]
    assert bag(got) == bag(expected)


def test_time_gaps_copies_are_a_multiset(spark):
    rows = [("1", 0.0, 0.0, 0.0, "a", t) for t in (3.0, 3.0, 3.0, 4.0, 4.0, 9.0)]
    got = audits.time_gaps(vehicles(spark, rows)).collect()
    assert bag(got) == bag([("1", 3, 3), ("1", 3, 3), ("1", 4, 4), ("1", 4, 9)])


def test_time_gaps_compat_keeps_other_ids_as_text(spark):
    rows = [(i, 0.0, 0.0, 0.0, "a", t) for i in ("veh0", "veh00", "99999999999") for t in (1.0, 4.0)]
    expected = [("veh0", 1, 4), ("veh00", 1, 4), ("99999999999", 1, 4)]
    assert bag(audits.time_gaps(vehicles(spark, rows), compat=True).collect()) == bag(expected)


def test_time_gaps_compat_merges_leading_zero_ids(spark):
    rows = [("007", 0.0, 0.0, 0.0, "a", 1.0), ("+7", 0.0, 0.0, 0.0, "a", 5.0)]
    assert bag(audits.time_gaps(vehicles(spark, rows), compat=True).collect()) == bag([("7", 1, 5)])


# (id, previous row, row) as (x, y, speed, time); metres rounded to 3 places.
JUMP_PAIRS = [
    ("1", (6.1, 49.6, 13.89, 0), (6.10015, 49.600078, 13.89, 1)),
    ("2", (6.1, 49.6, 13.89, 0), (6.102, 49.6, 13.89, 1)),
    ("3", (6.1, 49.6, 0.0, 0), (6.1, 49.6, 10.0, 1)),
    ("4", (0.0, 51.5, 5.0, 0), (0.01, 51.5, 5.0, 1)),
    ("5", (6.1, 49.6, 13.89, 0), (6.1015, 49.60078, 13.89, 10)),
    ("6", (6.1, 49.6, 1.0, 0), (6.102, 49.6, float("nan"), 1)),
    ("7", (10.0, 60.0, 0.0, 0), (11.0, 60.0, 0.0, 1)),
]


def _jump_table(spark):
    rows = []
    for i, a, b in JUMP_PAIRS:
        for x, y, s, t in (a, b):
            rows.append((i, x, y, s, "a", float(t)))
    rows.append(("3", 6.1, 49.6, 10.5, "a", 2.0))
    return vehicles(spark, rows)


def test_step_distances(spark):
    got = {(r.id, r.tick): r.distance_m for r in audits.step_distances(_jump_table(spark)).collect()}
    expected = {
        ("1", 1): 13.859, ("2", 1): 144.135, ("3", 1): 0.0, ("3", 2): 0.0, ("4", 1): 692.205,
        ("5", 10): 138.594, ("6", 1): 144.135, ("7", 1): 55596.934,
    }
    assert {k: round(v, 3) for k, v in got.items()} == expected


def test_position_jumps(spark):
    got = audits.position_jumps(_jump_table(spark), block_seconds=1).collect()
    assert bag(got, 3) == bag(
        [
            ("2", 1, 144.135, 13.89),
            ("3", 2, 0.0, 10.5),
            ("4", 1, 692.205, 5.0),
            ("5", 10, 138.594, 13.89),
            ("7", 1, 55596.934, 0.0),
        ],
        3,
    )


def test_position_jumps_compat(spark):
    got = {r.id: r for r in audits.position_jumps(_jump_table(spark), compat=True).collect()}
    assert sorted(got) == ["2", "3", "5", "7"]
    assert round(got["2"].distance_m, 3) == 144.159
    assert round(got["5"].distance_m, 3) == 138.741
    # Speed passes through single precision.
    assert got["2"].speed == pytest.approx(13.890000343322754, abs=0)


def test_copies_pair_at_zero_distance(spark):
    rows = [("1", 6.1, 49.6, 12.0, "a", 1.0)] * 3 + [("1", 6.1, 49.6, 12.0, "a", 2.0)]
    d = audits.step_distances(vehicles(spark, rows)).collect()
    assert bag(d) == bag([("1", 1, 1, 0.0, 12.0)] * 2 + [("1", 1, 2, 0.0, 12.0)])
    j = audits.position_jumps(vehicles(spark, rows)).collect()
    assert len(j) == 3


def test_null_coordinates_never_jump(spark):
    rows = [("1", 6.1, 49.6, 50.0, "a", 1.0), ("1", None, 49.6, 50.0, "a", 2.0), ("1", 6.1, 49.6, 50.0, "a", 3.0)]
    d = {r.tick: r.distance_m for r in audits.step_distances(vehicles(spark, rows)).collect()}
    assert d[2] is None and d[3] is None
    assert audits.position_jumps(vehicles(spark, rows)).count() == 0


def test_stray_point_gives_out_and_back(spark):
    rows = [("1", 6.1 + 0.0002 * t, 49.6, 14.6, "a", float(t)) for t in range(6)]
    rows[3] = ("1", 6.3, 49.6, 14.6, "a", 3.0)
    ticks = sorted(r.tick for r in audits.position_jumps(vehicles(spark, rows)).collect())
    assert ticks == [3, 4]


def test_jumps_across_gaps(spark):
    rows = [("1", 6.1, 49.6, 0.0, "a", 0.0), ("1", 6.102, 49.6, 0.0, "a", 1.0), ("1", 6.104, 49.6, 0.0, "a", 5.0)]
    got = {r.tick: r.across_gap for r in audits.jumps_across_gaps(vehicles(spark, rows)).collect()}
    assert got == {1: False, 5: True}


def test_lane_jump_counts(spark):
    rows = [("1", 6.1, 49.6, 0.0, "a", 0.0), ("1", 6.102, 49.6, 0.0, "b", 1.0), ("1", 6.102, 49.6, 0.0, None, 2.0)]
    rows += [("2", 6.1, 49.6, 0.0, "b", None)]
    got = audits.lane_jump_counts(vehicles(spark, rows)).collect()
    assert bag(got) == bag([("b", 1, 2)])


def test_duplicate_samples(spark):
    nan = float("nan")
    rows = [
        ("1", 6.1, 49.6, nan, "a", 12.0),
        ("1", 6.1, 49.6, nan, "a", 12.0),
        ("1", 6.1, 49.6, nan, "a", 12.5),
        ("2", None, 49.6, 1.0, "a", 3.0),
        ("2", None, 49.6, 1.0, "a", 3.0),
        ("3", 6.1, 49.6, 1.0, "a", 3.0),
    ]
    got = audits.duplicate_samples(vehicles(spark, rows)).collect()
    assert bag(got) == bag([("1", 12, 3, 2), ("2", 3, 2, 1)])


def test_quantiles_within_rank_tolerance(spark, sf001):
    from roadscan.sources.files import read_table

    v = read_table(spark, sf001, "vehicle_obs")
    got = audits.step_distance_quantiles(v).collect()
    d = np.array(
        [
            r.distance_m
            for r in audits.step_distances(v).collect()
            if r.distance_m is not None and not math.isnan(r.distance_m)
        ]
    )
    d.sort()
    n = len(d)
    for r in got:
        assert r.n_pairs == n
        lo = np.searchsorted(d, r.distance_m, "left")
        hi = np.searchsorted(d, r.distance_m, "right")
        assert lo - 0.001 * n <= r.p * n <= hi + 0.001 * n


def test_vehicle_summary(spark):
    rows = [("1", 6.1, 49.6, 0.0, "a", float(t)) for t in range(300)]
    rows += [("1", 6.2, 49.6, 0.0, "a", 400.0), ("2", 6.1, 49.6, 0.0, "a", None), ("3", 6.1, 49.6, 0.0, "a", 7.0)]
    got = audits.vehicle_summary(vehicles(spark, rows)).collect()
    assert bag(got) == bag([("1", 301, 0, 400, 1, 1, 1), ("3", 1, 7, 7, 0, 0, 0)])


def test_tick_rejects_nan_time(spark):
    rows = [("1", 6.1, 49.6, 0.0, "a", float("nan"))]
    with pytest.raises(Exception, match="NaN"):
        audits.with_tick(vehicles(spark, rows)).collect()


def test_tick_truncates_toward_zero(spark):
    rows = [("1", 0.0, 0.0, 0.0, "a", t) for t in (12.5, -0.5, -1.0, None)]
    got = [r.tick for r in audits.with_tick(vehicles(spark, rows)).orderBy(F.col("time").asc_nulls_first()).collect()]
    assert got == [None, -1, 0, 12]


def test_large_piles_of_copies_spread(spark, monkeypatch):
    monkeypatch.setattr(audits, "SPREAD_ABOVE", 2)
    rows = [("1", 6.1, 49.6, 12.0, "a", 1.0)] * 7 + [("1", 6.1, 49.6, 12.0, "a", 2.0)] * 2
    gaps = audits.time_gaps(vehicles(spark, rows)).collect()
    assert bag(gaps) == bag([("1", 1, 1)] * 6 + [("1", 2, 2)])
    steps = audits.step_distances(vehicles(spark, rows)).collect()
    assert bag(steps) == bag([("1", 1, 1, 0.0, 12.0)] * 6 + [("1", 1, 2, 0.0, 12.0), ("1", 2, 2, 0.0, 12.0)])
    jumps = audits.position_jumps(vehicles(spark, rows), tolerance=11.0).collect()
    assert len(jumps) == 8
