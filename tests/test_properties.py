"""Property tests: audits agree with a naive serial reading, whatever the blocking."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadscan.operators import audits
from roadscan.sources.csvlines import observation_schema

from helpers import bag

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

coord = st.one_of(st.none(), st.sampled_from([6.1, 6.1001, 6.2, 49.6, 0.0, float("nan")]))
speed = st.one_of(st.none(), st.sampled_from([0.0, 5.0, 12.5, 40.0, float("nan")]))
row = st.tuples(
    st.sampled_from(["1", "2", "007", "veh"]),
    coord,
    coord,
    speed,
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.0, 3.0, 7.0, 8.5, 1200.0, -1.0])),
)
tables = st.lists(row, min_size=1, max_size=40).map(lambda rs: rs + rs[: len(rs) // 3])


def _frame(spark, rows):
    full = [(i, x, y, 0.0, s, 0.0, lane, t) for (i, x, y, s, lane, t) in rows]
    return spark.createDataFrame(full, observation_schema("vehicle")).repartition(3)


def _naive(rows, tolerance=10.0):
    gaps, steps, jumps = [], [], []
    groups = {}
    for r in rows:
        if r[5] is None:
            continue
        groups.setdefault(r[0], []).append(r)

    def key(r):
        out = [int(r[5]), r[5]]
        for v in (r[1], r[2], r[3]):
            if v is None:
                out += [0, 0.0]
            elif math.isnan(v):
                out += [2, 0.0]
            else:
                out += [1, v]
        return out

    for vid, rs in groups.items():
        rs = sorted(rs, key=key)
        ticks = sorted(int(r[5]) for r in rs)
        gaps += [(vid, a, b) for a, b in zip(ticks, ticks[1:]) if b - a != 1]
        for p, r in zip(rs, rs[1:]):
            if None in (p[1], p[2], r[1], r[2]):
                d = None
            else:
                la1, lo1, la2, lo2 = map(math.radians, (r[2], r[1], p[2], p[1]))
                a = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
                d = float("nan") if math.isnan(a) else 2 * 6371000.0 * math.atan2(math.sqrt(min(max(a, 0.0), 1.0)), math.sqrt(1 - min(max(a, 0.0), 1.0)))
            steps.append((vid, int(p[5]), int(r[5]), d, r[3]))
            if d is not None and r[3] is not None and not math.isnan(d - r[3]) and abs(d - r[3]) > tolerance:
                jumps.append((vid, int(r[5]), d, r[3]))
    return gaps, steps, jumps


@SETTINGS
@given(rows=tables, width=st.sampled_from([1, 2, 600]))
def test_audits_match_naive_reading(spark, rows, width):
    df = _frame(spark, rows)
    gaps, steps, jumps = _naive(rows)
    assert bag(audits.time_gaps(df, block_seconds=width).collect()) == bag(gaps)
    assert bag(audits.step_distances(df, block_seconds=width).collect(), 3) == bag(steps, 3)
    assert bag(audits.position_jumps(df, block_seconds=width).collect(), 3) == bag(jumps, 3)


@SETTINGS
@given(rows=tables)
def test_counts_sum_to_rows(spark, rows):
    df = _frame(spark, rows)
    assert sum(r.n_obs for r in audits.counts_by(df, "lane").collect()) == len(rows)
    summary = {r.id: r for r in audits.vehicle_summary(df, min_count=2).collect()}
    gaps, _, jumps = _naive(rows)
    for vid, r in summary.items():
        assert r.n_gaps == sum(1 for g in gaps if g[0] == vid)
        assert r.n_jumps == sum(1 for j in jumps if j[0] == vid)
