"""Trace parsing: hand-written traces and a brute-force reading of whole files."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadscan.sources import trace
from roadscan.sources.files import read_table

from helpers import bag

# A small trace written for these tests (invented values).
BASIC = """<fcd-export>
  <timestep time="0.00">
    <vehicle id="1" x="6.100000" y="49.600000" angle="51.00" type="car" speed="13.89" pos="0.00" lane="e1_0" slope="0.00"/>
    <person id="p1" x="6.110000" y="49.610000" angle="90.00" speed="1.25" pos="3.00" edge="e7" slope="0.00"/>
  </timestep>
  <timestep time="1.00">
    <vehicle id="1" x="6.100150" y="49.600078" angle="51.00" type="car" speed="13.89" pos="13.89" lane="e1_0" slope="0.00"/>
  </timestep>
  <timestep time="2.00"/>
  <timestep time="3.00">
    <vehicle id="2" x="6.200000" y="49.700000" angle="0.00" type="bus" speed="0.00" pos="5.00" lane=":j1_0_0" slope="0.00"/>
  </timestep>
</fcd-export>"""

# Deliberately irregular: an element before the first timestep, reordered, missing
# and extra attributes, an entity, a broken element, CR line ends, a one-line
# timestep, an element after a self-closing timestep and a cut-off last line.
ODD = (
    "<?xml version=\"1.0\"?>\r\n"
    "<fcd-export>\r\n"
    "  <vehicle id=\"9\" x=\"1.5\" y=\"2.5\" angle=\"0.00\" type=\"a&amp;b\" speed=\"0.00\" pos=\"0.00\" lane=\"pre\" slope=\"0\"/>\r\n"
    "  <timestep time=\"5.00\">\r\n"
    "    <vehicle lane=\"l&amp;r\" speed=\"3.00\" id=\"1\" y=\"2.000000\" x=\"1.000000\" z=\"9.1\" angle=\"1.0\" pos=\"0.5\"/>\r\n"
    "    <vehicle id=\"2\" x=\"1.100000\" y=\"2.100000\" angle=\"1.0\" type=\"car\"\r\n"
    "\r\n"
    "        speed=\"4.00\" pos=\"1.00\" lane=\"e2_0\" slope=\"0.00\"/>\r\n"
    "    <person id=\"p2\" x=\"1.2\" y=\"2.2\" angle=\"3\" speed=\"1.1\" edge=\"w1\" slope=\"0\"/>\r\n"
    "  </timestep>\r\n"
    "  <timestep time=\"6.00\"><vehicle id=\"3\" x=\"1.3\" y=\"2.3\" angle=\"0\" speed=\"1\" pos=\"0\" lane=\"e3\"/><person id=\"p3\" x=\"1\" y=\"2\" angle=\"0\" speed=\"1\" pos=\"0\" edge=\"e9\"/></timestep>\r\n"
    "  <timestep time=\"7.00\"/>\r\n"
    "    <vehicle id=\"4\" x=\"1.4\" y=\"2.4\" angle=\"0\" speed=\"1\" pos=\"0\" lane=\"e4\"/>\r\n"
    "  <timestep time=\"8.00\">\r\n"
    "    <vehicle id=\"5\" x=\"1.5\" y=\"2.5\" angle=\"0\" spe"
)


def _lines(spark, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file string, line_no bigint, text string")


@pytest.mark.parametrize("block", [1, 3, 100_000])
def test_basic_trace(spark, block):
    lines = _lines(spark, {"t.xml": BASIC})
    v = trace.trace_vehicles(lines, block).drop("file").collect()
    assert bag(v) == bag(
        [
            ("1", 6.1, 49.6, 51.0, 13.89, 0.0, "e1_0", 0.0),
            ("1", 6.10015, 49.600078, 51.0, 13.89, 13.89, "e1_0", 1.0),
            ("2", 6.2, 49.7, 0.0, 0.0, 5.0, ":j1_0_0", 3.0),
        ]
    )
    p = trace.trace_persons(lines, block).drop("file").collect()
    assert bag(p) == bag([("p1", 6.11, 49.61, 90.0, 1.25, 3.0, "e7", 0.0)])
    steps = trace.trace_timesteps(lines, block).collect()
    assert bag(steps) == bag(
        [("t.xml", None, 0, 0), ("t.xml", 0.0, 1, 1), ("t.xml", 1.0, 1, 0), ("t.xml", 2.0, 0, 0), ("t.xml", 3.0, 1, 0)]
    )


@pytest.mark.parametrize("block", [1, 2, 5, 100_000])
def test_odd_trace(spark, block):
    lines = _lines(spark, {"odd.xml": ODD, "t.xml": BASIC})
    v = trace.trace_vehicles(lines, block).where(F.col("file") == "odd.xml").drop("file").collect()
    assert bag(v) == bag(
        [
            ("9", 1.5, 2.5, 0.0, 0.0, 0.0, "pre", None),
            ("1", 1.0, 2.0, 1.0, 3.0, 0.5, "l&r", 5.0),
            ("2", 1.1, 2.1, 1.0, 4.0, 1.0, "e2_0", 5.0),
            ("3", 1.3, 2.3, 0.0, 1.0, 0.0, "e3", 6.0),
            ("4", 1.4, 2.4, 0.0, 1.0, 0.0, "e4", 6.0),
        ]
    )
    p = trace.trace_persons(lines, block).where(F.col("file") == "odd.xml").drop("file").collect()
    assert bag(p) == bag([("p2", 1.2, 2.2, 3.0, 1.1, None, "w1", 5.0), ("p3", 1.0, 2.0, 0.0, 1.0, 0.0, "e9", 6.0)])
    text = trace.trace_vehicles_text(lines, block).where(F.col("file") == "odd.xml").collect()
    assert {r.id: (r.x, r.lane, r.time) for r in text} == {
        "9": ("1.5", "pre", None),
        "1": ("1.000000", "l&amp;r", "5.00"),
        "2": ("1.100000", "e2_0", "5.00"),
        "3": ("1.3", "e3", "6.00"),
        "4": ("1.4", "e4", "6.00"),
    }
    steps = trace.trace_timesteps(lines, block).where(F.col("file") == "odd.xml").collect()
    assert bag(steps) == bag(
        [("odd.xml", None, 1, 0), ("odd.xml", 5.0, 2, 1), ("odd.xml", 6.0, 1, 1), ("odd.xml", 7.0, 1, 0), ("odd.xml", 8.0, 0, 0)]
    )


_ATTR = re.compile(r'([^\s=<>/"]+)\s*=\s*"([^"]*)"')


def brute_force(pdf: pd.DataFrame):
    """Read each file whole, in line order, token by token (the obvious serial way)."""
    elements, steps = [], []
    for f, g in pdf.sort_values(["file", "line_no"]).groupby("file"):
        text = "\n".join(t[:-1] if t.endswith("\r") else t for t in g.text)
        current, counts = None, [f, None, 0, 0]
        steps.append(counts)
        for tok in re.split(r"(?=<)", text):
            if re.match(r"<timestep(?=[\s/>]|$)", tok):
                head = re.match(r'<timestep(?:[^">]|"[^"]*")*>', tok)
                attrs = dict(_ATTR.findall(head.group(0))) if head else {}
                counts = [f, float(attrs["time"]) if attrs.get("time") else None, 0, 0]
                steps.append(counts)
                if head and not re.search(r"/\s*>$", head.group(0)):
                    current = attrs.get("time")
                continue
            m = re.match(r'<(vehicle|person)(?:\s+[^\s=<>/"]+\s*=\s*"[^"]*")*\s*/>', tok)
            if m:
                attrs = {}
                for k, v in _ATTR.findall(m.group(0)):
                    attrs.setdefault(k, v)
                place = attrs.get("lane") if m.group(1) == "vehicle" else attrs.get("edge")
                elements.append((f, m.group(1), attrs.get("id"), attrs.get("x"), place, current))
                counts[2 if m.group(1) == "vehicle" else 3] += 1
    return elements, steps


@pytest.mark.parametrize("scale,block", [("sf0.001", 5), ("sf0.01", 37)])
def test_matches_brute_force(spark, data_root, scale, block):
    folder = os.path.join(data_root, scale)
    lines = read_table(spark, folder, "trace_lines")
    exp_elements, exp_steps = brute_force(pd.read_parquet(os.path.join(folder, "trace_lines.parquet")))
    el = trace.trace_elements(lines, block)
    e = F.col("element")
    got = el.select(
        "file",
        "kind",
        trace._attr(e, "id"),
        trace._attr(e, "x"),
        F.when(F.col("kind") == "vehicle", trace._attr(e, "lane")).otherwise(trace._attr(e, "edge")),
        "time_text",
    ).collect()
    assert Counter(map(tuple, got)) == Counter(exp_elements)
    steps = trace.trace_timesteps(lines, block).collect()
    assert Counter(map(tuple, steps)) == Counter(map(tuple, exp_steps))


def test_bad_elements_are_the_incomplete_ones(spark):
    lines = _lines(spark, {"odd.xml": ODD})
    bad = trace.trace_bad_elements(lines, 2).collect()
    assert [(r.line_no, r.kind, r.text.strip()) for r in bad] == [(15, "vehicle", '<vehicle id="5" x="1.5" y="2.5" angle="0" spe')]


def test_observations_hold_both_kinds(spark):
    lines = _lines(spark, {"t.xml": BASIC})
    obs = trace.trace_observations(lines).collect()
    assert Counter(r.kind for r in obs) == Counter({"vehicle": 3, "person": 1})
    assert {r.place for r in obs} == {"e1_0", ":j1_0_0", "e7"}


def test_trace_audit_chain_matches_direct_audits(spark, sf0001, scratch):
    from roadscan.operators import audits
    from roadscan.plans import jobs

    lines = read_table(spark, sf0001, "trace_lines")
    got = {r.report: r.n_lines for r in jobs.trace_audit(lines, os.path.join(scratch, "a")).collect()}
    v = trace.trace_vehicles(lines)
    assert got == {
        "lanes": audits.counts_by(v, "lane").count(),
        "stuck": audits.stuck_spots(v).count(),
        "gaps": audits.time_gaps(v).count(),
        "jumps": audits.position_jumps(v).count(),
    }
    back = spark.read.text(os.path.join(scratch, "a", "csv", "kind=person")).count()
    assert back == trace.trace_persons(lines).count()


def test_raw_trace_files(spark, scratch):
    folder = os.path.join(scratch, "traces")
    os.makedirs(folder)
    for name, text in {"odd.xml": ODD, "t.xml": BASIC}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    from_files = trace.file_vehicles(spark, folder).withColumn("file", F.regexp_extract("file", r"([^/]+)$", 1))
    from_lines = trace.trace_vehicles(_lines(spark, {"odd.xml": ODD, "t.xml": BASIC}))
    got = bag(from_files.collect())
    expected = bag(from_lines.collect())
    assert got == expected
    persons = trace.file_persons(spark, folder).drop("file")
    assert bag(persons.collect()) == bag(trace.trace_persons(_lines(spark, {"odd.xml": ODD, "t.xml": BASIC})).drop("file").collect())
    assert trace.read_trace_files(spark, folder).where("is_step").count() == 4 + 4


def test_time_carries_over_file_splits(spark, scratch):
    # Self-closing timesteps with elements after them, over many splits of one file.
    texts = [f'<timestep time="{t}.00"{"/" if t % 7 else ""}>\n<vehicle id="{t}" x="1"\n y="2"/>' for t in range(3, 400)]
    with open(os.path.join(scratch, "t.xml"), "w") as fh:
        fh.write("<fcd-export>" + "\n".join(texts))
    limits = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(k) for k in limits]
    try:
        for k in limits:
            spark.conf.set(k, "1000")
        rows = trace.file_vehicles(spark, scratch)
        got = {int(r.id): r.time for r in rows.collect()}
        assert trace.read_trace_files(spark, scratch).select("block").distinct().count() > 10
    finally:
        for k, v in zip(limits, old, strict=True):
            spark.conf.set(k, v)
    assert got == {t: t // 7 * 7.0 if t >= 7 else None for t in range(3, 400)}


def test_raw_csv_read_keeps_text(spark, scratch):
    from roadscan.sources.files import read_observations

    path = os.path.join(scratch, "v.csv")
    with open(path, "w") as fh:
        fh.write("7,6.10,49.6,1,2,3,e1_0,5.50\n")
    (r,) = read_observations(spark, path, raw=True).collect()
    assert (r.x, r.time) == ("6.10", "5.50")


def test_long_tags_and_cut_off_timesteps(spark):
    attributes = " ".join(f'a{i}="1"' for i in range(5000))
    text = [
        "<!-- " + "long comment " * 4000 + "-->",
        '<timestep time="1.00">',
        f'<vehicle id="1" x="6.1" y="49.6" angle="0.0" speed="1.0" pos="2.0" lane="e1_0" {attributes}/>',
        "</timestep>",
        '<timestep time="2.00"',
    ]
    lines = spark.createDataFrame([("a.xml", i + 1, t) for i, t in enumerate(text)], "file string, line_no bigint, text string")
    assert [(r["id"], r["time"]) for r in trace.trace_vehicles(lines).collect()] == [("1", 1.0)]
    steps = {tuple(r) for r in trace.trace_timesteps(lines).collect()}
    assert steps == {("a.xml", None, 0, 0), ("a.xml", 1.0, 1, 0)}
