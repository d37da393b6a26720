"""CSV sink round trips, save modes, and report text and order."""

from __future__ import annotations

import glob
import os

import pytest

from roadscan.operators import audits
from roadscan.plans import jobs
from roadscan.plans.reports import report_lines, write_report
from roadscan.sources.files import read_observations, read_table, write_observations

from helpers import bag, vehicles


def _read_report(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_csv_round_trip_and_modes(spark, sf001, scratch):
    v = read_table(spark, sf001, "vehicle_obs")
    out = os.path.join(scratch, "v")
    write_observations(v, out, "error", "vehicle")
    back = read_observations(spark, out, "vehicle")
    assert bag(back.collect(), 9) == bag(v.collect(), 9)
    with pytest.raises(Exception):
        write_observations(v, out, "error", "vehicle")
    write_observations(v.limit(3), out, "overwrite", "vehicle")
    assert read_observations(spark, out, "vehicle").count() == 3


def test_csv_text_form(spark, scratch):
    df = vehicles(spark, [("1", 7.0, 13.89, float("nan"), "a,b", 12.5), ("2", None, 1.5, 0.0, 'q"x', None)])
    out = os.path.join(scratch, "t")
    write_observations(df, out, "error", "vehicle")
    lines = sorted(_read_report(out))
    assert lines == ['1,7.0,13.89,0.0,NaN,0.0,"a,b",12.5', '2,,1.5,0.0,0.0,0.0,"q""x",']


def test_report_formats_and_order(spark, scratch):
    rows = [("10", 6.1, 49.6, 0.0, "b", float(t)) for t in range(300)]
    rows += [("2", 6.1, 49.6, 0.0, "a", float(t)) for t in (0, 1, 5)]
    rows += [("veh", 6.1, 49.6, 0.0, None, float(t)) for t in (-1, 4)]
    v = vehicles(spark, rows)
    write_report(audits.counts_by(v, "lane"), "lanes", os.path.join(scratch, "l"))
    assert _read_report(os.path.join(scratch, "l")) == ["\t2", "a\t3", "b\t300"]
    write_report(audits.stuck_spots(v), "stuck", os.path.join(scratch, "s"))
    assert _read_report(os.path.join(scratch, "s")) == ["id: 10 count = 300, min = 0, max = 299"]
    write_report(audits.time_gaps(v), "gaps", os.path.join(scratch, "g"))
    assert _read_report(os.path.join(scratch, "g")) == ["id: veh -1-4", "id: 2 1-5"]


def test_jump_report_rounds_to_millimetres(spark):
    rows = [("1", 6.1, 49.6, 13.89, "a", 0.0), ("1", 6.102, 49.6, 13.89, "a", 1.0), ("1", 7.5, 49.6, 13.89, "a", 2.0)]
    lines = sorted(r.line for r in report_lines(audits.position_jumps(vehicles(spark, rows)), "jumps").collect())
    assert lines[0] == "1 - 1 d: 144.135 s: 13.89"
    assert lines[1].startswith("1 - 2 d: 100") and "E" not in lines[1]


def test_lane_count_job_writes_report_and_quarantine(spark, scratch):
    data = [
        ("vehicle/a.csv", 1, "id,x,y,angle,speed,pos,lane,time"),
        ("vehicle/a.csv", 2, "1,6.1,49.6,0,0,0,e1,1"),
        ("vehicle/a.csv", 3, "1,6.1,49.6,0,0,0,e1,empty"),
        ("vehicle/a.csv", 4, "1,6.1,49.6,0,0,0,d2,2"),
        ("person/b.csv", 1, "p,6.1,49.6,0,0,0,w,2"),
    ]
    lines = spark.createDataFrame(data, "file string, line_no bigint, text string")
    out = os.path.join(scratch, "job")
    result = jobs.lane_count_job(lines, out)
    assert bag(result.collect()) == bag([("e1", 2), ("d2", 1)])
    assert _read_report(os.path.join(out, "report")) == ["d2\t1", "e1\t2"]
    assert [r.line_no for r in spark.read.parquet(os.path.join(out, "bad_lines")).collect()] == [1]
    again = jobs.lane_count_job(lines, out)
    assert again.count() == 2


def test_compat_reports_print_integer_ids_and_float_values(spark):
    rows = [("007", 6.1, 49.6, 13.89, "a", 0.0), ("007", 6.102, 49.6, 13.89, "a", 1.0), ("007", 6.104, 49.6, 13.89, "a", 4.0)]
    v = vehicles(spark, rows)
    gaps = [r.line for r in report_lines(audits.time_gaps(v, compat=True), "gaps_compat").collect()]
    assert gaps == ["id: 7 1-4"]
    jumps = sorted(r.line for r in report_lines(audits.position_jumps(v, compat=True), "jumps_compat").collect())
    assert jumps[0].startswith("7 - 1 d: 144.1") and jumps[0].endswith(" s: 13.890000343322754")


def test_empty_time_reads_as_null(spark, scratch):
    path = f"{scratch}/rows.csv"
    with open(path, "w") as f:
        f.write("1,6.1,49.6,0.0,1.0,2.0,e1_0,empty\n1,6.1,49.6,0.0,1.0,2.0,e1_0,3.0\n")
    assert sorted(r["time"] or 0.0 for r in read_observations(spark, path).collect()) == [0.0, 3.0]


def test_null_and_empty_text_stay_apart_in_csv(spark, scratch):
    rows = vehicles(spark, [("", 6.1, 49.6, None, "", 1.0), ("1", None, 49.6, 2.0, None, None), ('a,"b', 0.5, 49.6, 2.0, "x", 3.0)])
    write_observations(rows, f"{scratch}/rows")
    assert bag(read_observations(spark, f"{scratch}/rows").collect()) == bag(rows.collect())
