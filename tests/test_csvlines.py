"""CSV line validation: valid, bad and blank lines, typed and text forms."""

from __future__ import annotations

import math

from roadscan.sources import csvlines

LINES = [
    ("vehicle/a.csv", 1, "id,x,y,angle,speed,pos,lane,time"),
    ("vehicle/a.csv", 2, "8,10.2,47.3,1.5,NaN,3.0,e1_0,empty\r"),
    ("vehicle/a.csv", 3, "8,10.2,47.3,1.5,2.0,3.0,e1_0, 759"),
    ("vehicle/a.csv", 4, ""),
    ("vehicle/a.csv", 5, "   \r"),
    ("vehicle/a.csv", 6, "8,10.2,47.3,1.5,2.0,3.0,e1_0"),
    ("vehicle/a.csv", 7, "8,10.2,47.3,1.5,2.0,3.0,e1_0,873,0.00"),
    ("vehicle/a.csv", 8, "8,,47.3,1.5,2.0,3.0,e1_0,5"),
    ("vehicle/a.csv", 9, "8,10.2,47.3,1.5,2.0,3.0,e,1_0,5"),
    ("vehicle/a.csv", 10, "8,6.10,47.3,1.5,2.0,3.0,e1_0,5.5"),
    ("vehicle/a.csv", 11, ",10.2,47.3,1.5,2.0,3.0,e1_0,5"),
    ("vehicle/a.csv", 12, "8,10.2,47.3,1.5,2.0,3.0,,5"),
    ("vehicle/a.csv", 13, "8,abc,47.3,1.5,2.0,3.0,e1_0,5"),
    ("vehicle/a.csv", 14, "8,-1.,+.5,1,2,3,e1_0,-1"),
    ("person/b.csv", 1, "p1,10.2,47.3,1.5,1.1,3.0,w1,7\r"),
    ("person/b.csv", 2, "p1,10.2,47.3,1.5,1.1,3.0,w1"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no bigint, text string")


def test_vehicle_rows(spark):
    rows = {r.line_no: r for r in csvlines.observation_rows(_lines(spark), "vehicle").collect()}
    assert sorted(rows) == [2, 3, 10, 14]
    assert math.isnan(rows[2].speed) and rows[2].time is None
    assert rows[3].time == 759.0
    assert rows[10].x == 6.1 and rows[10].time == 5.5
    assert (rows[14].x, rows[14].y, rows[14].time) == (-1.0, 0.5, -1.0)


def test_person_rows(spark):
    rows = csvlines.observation_rows(_lines(spark), "person").collect()
    assert [(r.file, r.line_no, r.edge, r.time) for r in rows] == [("person/b.csv", 1, "w1", 7.0)]


def test_bad_lines_partition_non_blank_lines(spark):
    lines = _lines(spark)
    bad = {(r.file, r.line_no) for r in csvlines.bad_lines(lines).collect()}
    assert bad == {("vehicle/a.csv", n) for n in (1, 6, 7, 8, 9, 11, 12, 13)} | {("person/b.csv", 2)}
    good = {(r.file, r.line_no) for kind in ("vehicle", "person") for r in csvlines.observation_rows(lines, kind).collect()}
    non_blank = {(f, n) for f, n, t in LINES if t.rstrip("\r").strip()}
    assert good | bad == non_blank and not good & bad


def test_bad_lines_keep_stored_text(spark):
    bad = {r.line_no: r.text for r in csvlines.bad_lines(_lines(spark), "vehicle").collect()}
    assert bad[1] == "id,x,y,angle,speed,pos,lane,time"


def test_text_rows_keep_text(spark):
    rows = {r.line_no: r for r in csvlines.text_rows(_lines(spark), "vehicle").collect()}
    assert sorted(rows) == [1, 2, 3, 8, 10, 11, 12, 13, 14]
    assert rows[10].x == "6.10" and rows[3].time == " 759" and rows[1].id == "id"
    assert rows[2].time == "empty"
