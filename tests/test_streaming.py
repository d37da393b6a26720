"""Streams give the batch answer whatever the batch split, and survive a restart."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from roadscan.operators import audits
from roadscan.sources import csvlines, trace
from roadscan.streaming import queries as sq

from helpers import bag


def _split(pdf: pd.DataFrame, folder: str, parts: int) -> list[str]:
    """Write consecutive slices of ``pdf`` as numbered Parquet files; returns their paths."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    step = max(1, -(-len(pdf) // parts))
    for i, start in enumerate(range(0, len(pdf), step)):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pdf.iloc[start : start + step].to_parquet(path, index=False)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def vehicles_pdf(data_root):
    pdf = pd.read_parquet(os.path.join(data_root, "sf0.001", "vehicle_obs.parquet"))
    # Rows arrive out of time order: a late copy of some rows at the end, and one
    # row delivered first although it belongs in the middle of a track.
    late = pdf.iloc[::97].copy()
    return pd.concat([pdf.iloc[[1500]], pdf, late], ignore_index=True)


def _batch(spark, pdf):
    return spark.createDataFrame(pdf, schema=csvlines.observation_schema("vehicle"))


@pytest.mark.parametrize("parts", [1, 7])
def test_stream_audits_match_batch(spark, vehicles_pdf, scratch, parts):
    src = os.path.join(scratch, "in")
    _split(vehicles_pdf, src, parts)
    batch = _batch(spark, vehicles_pdf)
    cases = [
        (sq.lane_counts, sq.read_lane_counts, audits.counts_by(batch, "lane")),
        (sq.stuck_spots, sq.read_stuck_spots, audits.stuck_spots(batch, "lane", 30)),
        (sq.time_gaps, sq.read_time_gaps, audits.time_gaps(batch)),
        (sq.position_jumps, sq.read_position_jumps, audits.position_jumps(batch)),
    ]
    for i, (run, read, expected) in enumerate(cases):
        out, ck = os.path.join(scratch, f"out{i}"), os.path.join(scratch, f"ck{i}")
        stream = sq.read_stream(spark, src, max_files=2)
        if run is sq.stuck_spots:
            run(stream, out, ck, min_count=30)
        else:
            run(stream, out, ck)
        got = read(spark, out)
        assert bag(got.collect(), 6) == bag(expected.collect(), 6), run.__name__


@pytest.mark.parametrize("name", ["lane_counts", "stuck_spots", "time_gaps", "position_jumps"])
def test_stream_restart_resumes(spark, vehicles_pdf, scratch, name):
    staged = os.path.join(scratch, "staged")
    paths = _split(vehicles_pdf, staged, 6)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for group in (paths[:2], paths[2:]):
        for p in group:
            os.link(p, os.path.join(src, os.path.basename(p)))
        getattr(sq, name)(sq.read_stream(spark, src, max_files=1), out, ck)
    audit = {"lane_counts": audits.counts_by}.get(name) or getattr(audits, name)
    got = getattr(sq, f"read_{name}")(spark, out)
    assert bag(got.collect()) == bag(audit(_batch(spark, vehicles_pdf)).collect())


def test_stream_ingest(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    traces = pd.read_parquet(os.path.join(folder, "trace_lines.parquet"))
    src = os.path.join(scratch, "traces")
    os.makedirs(src)
    # Each arriving file holds whole trace files.
    for i, (_, g) in enumerate(traces.groupby("file")):
        g.to_parquet(os.path.join(src, f"part-{i:04d}.parquet"), index=False)
    out, ck = os.path.join(scratch, "t_out"), os.path.join(scratch, "t_ck")
    sq.ingest_traces(sq.read_stream(spark, src, max_files=1), out, ck)
    got = spark.read.parquet(os.path.join(out, "rows")).drop("batch")
    expected = trace.trace_vehicles(spark.read.parquet(os.path.join(folder, "trace_lines.parquet")))
    assert bag(got.collect()) == bag(expected.collect())

    lines = pd.read_parquet(os.path.join(folder, "csv_lines.parquet"))
    src = os.path.join(scratch, "csv")
    _split(lines, src, 5)
    out, ck = os.path.join(scratch, "c_out"), os.path.join(scratch, "c_ck")
    sq.ingest_csv(sq.read_stream(spark, src, max_files=1), out, ck)
    got = spark.read.parquet(os.path.join(out, "rows")).drop("batch")
    table = spark.read.parquet(os.path.join(folder, "csv_lines.parquet"))
    assert bag(got.collect()) == bag(csvlines.observation_rows(table, "vehicle").collect())
    bad = spark.read.parquet(os.path.join(out, "bad_lines")).drop("batch")
    assert bag(bad.collect()) == bag(csvlines.bad_lines(table, "vehicle").collect())


def test_late_rows_are_placed_however_late(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    for k, ticks in enumerate([[0, 10], [20000], [5]]):
        rows = pd.DataFrame({"id": "7", "x": 6.1, "y": 49.6, "angle": 0.0, "speed": 20.0, "pos": 0.0, "lane": "a", "time": [float(t) for t in ticks]})
        rows.to_parquet(os.path.join(src, f"part-{k}.parquet"), index=False)
    out = os.path.join(scratch, "gaps")
    sq.time_gaps(sq.read_stream(spark, src, max_files=1), out, os.path.join(scratch, "gaps_ck"))
    assert bag(sq.read_time_gaps(spark, out).collect()) == bag([("7", 0, 5), ("7", 5, 10), ("7", 10, 20000)])
    out = os.path.join(scratch, "jumps")
    sq.position_jumps(sq.read_stream(spark, src, max_files=1), out, os.path.join(scratch, "jumps_ck"))
    assert bag(sq.read_position_jumps(spark, out).collect()) == bag([("7", t, 0.0, 20.0) for t in (5, 10, 20000)])


def _observations(folder: str, files: int) -> None:
    for k in range(files):
        rows = pd.DataFrame({"id": "7", "x": 6.1, "y": 49.6, "angle": 0.0, "speed": 20.0, "pos": 0.0, "lane": "a", "time": [3.0 * k]})
        rows.to_parquet(os.path.join(folder, f"part-{k}.parquet"), index=False)


@pytest.mark.parametrize("name", ["lane_counts", "stuck_spots", "time_gaps", "position_jumps"])
def test_small_files_share_a_micro_batch(spark, scratch, name):
    src, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    os.makedirs(src)
    _observations(src, 5)
    getattr(sq, name)(sq.read_stream(spark, src), os.path.join(scratch, "out"), ck)
    assert [f for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit()] == ["0"]


@pytest.mark.parametrize(("name", "count"), [("stuck_spots", "n_obs"), ("time_gaps", "n"), ("position_jumps", "n")])
def test_a_batch_adds_only_its_own_counts(spark, scratch, name, count):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    _observations(src, 1)
    os.link(os.path.join(src, "part-0.parquet"), os.path.join(src, "part-1.parquet"))
    getattr(sq, name)(sq.read_stream(spark, src, max_files=1), out, os.path.join(scratch, "ck"))
    assert bag(spark.read.parquet(out).select("batch", count).collect()) == bag([(0, 1), (1, 1)])


def test_a_spot_is_stuck_by_its_total_over_all_batches(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    _observations(src, 3)
    sq.stuck_spots(sq.read_stream(spark, src, max_files=1), out, os.path.join(scratch, "ck"), min_count=3)
    assert bag(sq.read_stuck_spots(spark, out).collect()) == bag([("7", 6.1, 49.6, "a", 3, 0, 6)])


def test_trace_that_goes_on_in_the_next_file_keeps_its_times(spark, scratch):
    texts = ['<timestep time="4.00">', '<vehicle id="1" x="6.1" y="49.6" lane="a"/>', '<vehicle id="2" x="6.1"', ' y="49.6" lane="a"/>', "</timestep>"]
    lines = pd.DataFrame({"file": "t.xml", "line_no": range(1, 6), "text": texts})
    _split(lines, os.path.join(scratch, "trace_lines.parquet"), 3)
    got = sq.stream_trace_ingest(spark, scratch).select("id", "lane", "time")
    assert bag(got.collect()) == bag([("1", "a", 4.0), ("2", "a", 4.0)])


def test_state_is_kept_on_disk_and_the_session_unchanged(spark, scratch):
    src, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    os.makedirs(src)
    _observations(src, 2)
    sq.time_gaps(sq.read_stream(spark, src), os.path.join(scratch, "out"), ck)
    with open(os.path.join(ck, "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(sq.STATE_STORE, None) is None


def test_csv_files_share_a_micro_batch(spark, scratch):
    lines = pd.DataFrame({"file": "vehicle/a.csv", "line_no": range(1, 6), "text": "7,6.1,49.6,0,20,0,a,1"})
    _split(lines, os.path.join(scratch, "in"), 5)
    sq.ingest_csv(sq.read_stream(spark, os.path.join(scratch, "in")), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert os.listdir(os.path.join(scratch, "out", "rows")) == ["batch=0"]
    assert spark.read.parquet(os.path.join(scratch, "out", "rows")).count() == 5
