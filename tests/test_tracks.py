"""Whole-track jobs on small tables built here."""

from __future__ import annotations

from roadscan.operators import tracks

from helpers import bag, vehicles


def test_teleports_walk_each_track_twice_and_know_how_long_it_stood(spark):
    a, b, c = (6.1, 49.6), (6.2, 49.6), (6.3, 49.6)
    stops = [(0, a), (1, a), (1200, a), (1201, b), (1202, a), (1203, c), (1800, c)]
    clean = vehicles(spark, [("7", x, y, 0.0, "l", float(t)) for t, (x, y) in stops])
    found = tracks.teleports(clean)
    assert bag(found.select("id", "from_time", "to_time", "stood_s").collect()) == bag(
        [("7", 1200.0, 1201.0, 1200.0), ("7", 1201.0, 1202.0, 0.0), ("7", 1202.0, 1203.0, 0.0)]
    )
    # Each walk is one join; the second reads the first one twice.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") <= 3
