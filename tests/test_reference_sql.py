"""Catalog queries agree with plain DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import os
import re
from urllib.parse import unquote
from xml.etree import ElementTree

import duckdb
import pytest

from roadscan.plans import catalog, jobs
from roadscan.plans import reference_sql as sql
from roadscan.sources.files import read_table

from helpers import bag

CASES = {
    "lane_counts": (catalog.lane_counts, sql.LANE_COUNTS),
    "edge_counts": (catalog.edge_counts, sql.EDGE_COUNTS),
    "stuck_vehicles": (catalog.stuck_vehicles, sql.STUCK_VEHICLES),
    "stuck_persons": (catalog.stuck_persons, sql.STUCK_PERSONS),
    "time_ticks": (catalog.time_ticks, sql.TIME_TICKS),
    "time_gaps": (catalog.time_gaps, sql.TIME_GAPS),
    "person_time_gaps": (catalog.person_time_gaps, sql.PERSON_TIME_GAPS),
    "step_distances": (catalog.step_distances, sql.STEP_DISTANCES),
    "person_step_distances": (catalog.person_step_distances, sql.PERSON_STEP_DISTANCES),
    "position_jumps": (catalog.position_jumps, sql.POSITION_JUMPS),
    "person_position_jumps": (catalog.person_position_jumps, sql.PERSON_POSITION_JUMPS),
    "jumps_across_gaps": (catalog.jumps_across_gaps, sql.JUMPS_ACROSS_GAPS),
    "lane_jump_counts": (catalog.lane_jump_counts, sql.LANE_JUMP_COUNTS),
    "duplicate_samples": (catalog.duplicate_samples, sql.DUPLICATE_SAMPLES),
    "gap_length_histogram": (catalog.gap_length_histogram, sql.GAP_LENGTH_HISTOGRAM),
    "vehicle_audit_summary": (catalog.vehicle_audit_summary, sql.VEHICLE_AUDIT_SUMMARY),
    "vehicle_audit_reports": (catalog.vehicle_audit_reports, sql.VEHICLE_AUDIT_REPORTS),
    "report_lanes": (catalog.report_lanes, sql.REPORT_LANES),
    "report_edges": (catalog.report_edges, sql.REPORT_EDGES),
    "report_stuck": (catalog.report_stuck, sql.REPORT_STUCK),
    "report_gaps": (catalog.report_gaps, sql.REPORT_GAPS),
    "csv_vehicle_rows": (catalog.csv_vehicle_rows, sql.CSV_VEHICLE_ROWS),
    "csv_person_rows": (catalog.csv_person_rows, sql.CSV_PERSON_ROWS),
    "csv_bad_lines": (catalog.csv_bad_lines, sql.CSV_BAD_LINES),
    "csv_vehicle_text_rows": (catalog.csv_vehicle_text_rows, sql.CSV_VEHICLE_TEXT_ROWS),
    "stuck_text_key": (catalog.stuck_text_key, sql.STUCK_TEXT_KEY),
    "lane_count_job": (catalog.lane_count_job, sql.LANE_COUNT_JOB),
    "stuck_job": (catalog.stuck_job, sql.STUCK_JOB),
    "gaps_job": (catalog.gaps_job, sql.GAPS_JOB),
    "jumps_job": (catalog.jumps_job, sql.JUMPS_JOB),
    "lane_transitions": (catalog.lane_transitions, sql.LANE_TRANSITIONS),
    "close_following": (catalog.close_following, sql.CLOSE_FOLLOWING),
    "vehicle_person_encounters": (catalog.vehicle_person_encounters, sql.VEHICLE_PERSON_ENCOUNTERS),
    "clean_tracks_job": (catalog.clean_tracks_job, sql.CLEAN_TRACKS),
    "complete_tracks_job": (catalog.complete_tracks_job, sql.COMPLETE_TRACKS),
    "teleport_job": (catalog.teleport_job, sql.TELEPORTS),
    "queue_job": (catalog.queue_job, sql.QUEUES),
    "csv_load_job": (catalog.csv_load_job, sql.CSV_LOAD),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("vehicle_obs", "person_obs", "csv_lines", "trace_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


def test_lane_traffic_matches_sql(spark, tables):
    # Means are compared closely but not rounded: the order of a sum changes their last digits.
    folder, con = tables
    keyed = lambda rows: {tuple(r[:4]): -1 if r[4] is None else r[4] for r in rows}
    assert keyed(catalog.lane_traffic(spark, folder).collect()) == pytest.approx(keyed(con.execute(sql.LANE_TRAFFIC).fetchall()), rel=1e-9)


def test_trips_match_sql(spark, tables, scratch):
    folder, con = tables
    catalog.trace_vehicles(spark, folder).write.parquet(f"{scratch}/rows")
    con.execute(f"CREATE OR REPLACE VIEW trace_rows AS SELECT * FROM '{scratch}/rows/*.parquet'")
    got = catalog.trip_job(spark, folder).collect()
    assert got and bag(got, 4) == bag(con.execute(sql.TRIPS).fetchall(), 4)


def test_demand_matches_sql_and_its_routes(spark, tables, scratch):
    folder, con = tables
    vehicles = catalog.trace_vehicles(spark, folder)
    vehicles.write.parquet(f"{scratch}/rows")
    con.execute(f"CREATE OR REPLACE VIEW trace_rows AS SELECT * FROM '{scratch}/rows/*.parquet'")
    got = {(r.file, r.id): (r.depart, r.roads) for r in jobs.demand_job(read_table(spark, folder, "trace_lines"), f"{scratch}/out").collect()}
    assert got and got == {(f, i): (d, r) for f, i, d, r in con.execute(sql.DEMAND).fetchall()}
    read = {}
    for path in glob.glob(f"{scratch}/out/routes/file=*/*.txt"):
        vehicles = list(ElementTree.parse(path).getroot())
        departs = [float(v.get("depart")) for v in vehicles]
        assert departs == sorted(departs)
        name = unquote(re.search("file=([^/]*)/", path)[1])
        read |= {(name, v.get("id")): (float(v.get("depart")), v[0].get("edges").split(" ")) for v in vehicles}
    assert read == got


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    query, statement = CASES[name]
    got = query(spark, folder).collect()
    expected = con.execute(statement).fetchall()
    assert bag(got) == bag(expected)
