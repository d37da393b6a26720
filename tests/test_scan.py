"""The two-level ordered scans agree with a plain window over the whole key."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadscan.operators.scan import replicate_rows, running_max, with_previous

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 40), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 7))
def test_running_max_matches_window(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, pos int, v int")
    got = running_max(df, ["k"], ["pos"], ["v"], F.floor(F.col("pos") / width))
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("v_upto", F.max("v").over(w))
    assert sorted(map(tuple, got.select("k", "pos", "v", "v_upto").collect()), key=repr) == sorted(
        map(tuple, exp.collect()), key=repr
    )


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 7))
def test_with_previous_matches_lag(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, pos int, v int")
    got = with_previous(df, ["k"], ["pos"], ["pos", "v"], F.floor(F.col("pos") / width))
    w = Window.partitionBy("k").orderBy("pos")
    exp = df.withColumn("pp", F.lag("pos").over(w)).withColumn("pv", F.lag("v").over(w))
    g = sorted(((r.k, r.pos, r.prev.pos if r.prev else None, r.prev.v if r.prev else None) for r in got.collect()), key=repr)
    e = sorted(((r.k, r.pos, r.pp, r.pv) for r in exp.collect()), key=repr)
    assert g == e


def test_with_previous_orders_nulls_first_and_nan_last(spark):
    rows = [("a", 1, None), ("a", 1, float("nan")), ("a", 1, 2.0), ("a", 0, 5.0)]
    df = spark.createDataFrame(rows, "k string, t int, x double")
    got = with_previous(df, ["k"], ["t", "x"], ["x"], F.lit(0))
    prev = {(r.t, None if r.x is None else ("nan" if r.x != r.x else r.x)): r.prev for r in got.collect()}
    assert prev[(0, 5.0)] is None
    assert prev[(1, None)].x == 5.0
    assert prev[(1, 2.0)].x is None
    assert prev[(1, "nan")].x == 2.0


def test_replicate_rows_large_counts_split(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 1), ("d", 23)], "k string, n long")
    got = Counter(r.k for r in replicate_rows(df, "n", chunk=4).collect())
    assert got == Counter({"a": 5, "c": 1, "d": 23})
