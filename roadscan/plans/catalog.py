"""Named queries over a folder of tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns a DataFrame.  Tables:

* ``vehicle_obs``, ``person_obs`` - typed observation tables (8 columns);
* ``trace_lines`` - lines of XML trace files ``(file, line_no, text)``;
* ``csv_lines``   - lines of headerless observation CSV files ``(file, line_no, text)``.

Queries that write (jobs, CSV and report sinks) put their output in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadscan.operators import audits, traffic
from roadscan.plans import jobs
from roadscan.plans.reports import write_report
from roadscan.plans.workspace import fresh_path
from roadscan.sources import csvlines, trace
from roadscan.sources.files import read_table, write_observations


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_obs")


def _persons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_obs")


def _trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trace_lines")


def _csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


# --- observation tables -----------------------------------------------------


def lane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle observations per lane."""
    return audits.counts_by(_vehicles(spark, folder), "lane")


def edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pedestrian observations per edge."""
    return audits.counts_by(_persons(spark, folder), "edge")


def stuck_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle and exact spot (x, y, lane) seen at least 300 times."""
    return audits.stuck_spots(_vehicles(spark, folder), "lane")


def stuck_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Each pedestrian and exact spot (x, y, edge) seen at least 300 times."""
    return audits.stuck_spots(_persons(spark, folder), "edge")


def time_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's time as a whole-second tick."""
    return audits.with_tick(_vehicles(spark, folder).select("id", "time"))


def time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring ticks of a vehicle that are not one second apart."""
    return audits.time_gaps(_vehicles(spark, folder))


def time_gaps_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Time gaps exactly as the original job computed them (int ids, float time, -1 sentinel)."""
    return audits.time_gaps(_vehicles(spark, folder), compat=True)


def person_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring ticks of a pedestrian that are not one second apart."""
    return audits.time_gaps(_persons(spark, folder))


def step_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle metres between consecutive observations of each vehicle."""
    return audits.step_distances(_vehicles(spark, folder))


def person_step_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle metres between consecutive observations of each pedestrian."""
    return audits.step_distances(_persons(spark, folder))


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle steps whose distance disagrees with the reported speed by more than 10."""
    return audits.position_jumps(_vehicles(spark, folder))


def position_jumps_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Position jumps exactly as the original job computed them."""
    return audits.position_jumps(_vehicles(spark, folder), compat=True)


def person_position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Pedestrian steps whose distance disagrees with the reported speed by more than 10."""
    return audits.position_jumps(_persons(spark, folder))


def jumps_across_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Position jumps, marked whether they span a time gap."""
    return audits.jumps_across_gaps(_vehicles(spark, folder))


def lane_jump_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Position jumps per lane of the later observation."""
    return audits.lane_jump_counts(_vehicles(spark, folder), "lane")


def duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle and tick observed more than once."""
    return audits.duplicate_samples(_vehicles(spark, folder))


def gap_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle gaps counted by their length in seconds."""
    return audits.gap_length_histogram(_vehicles(spark, folder))


def step_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of per-step distance."""
    return audits.step_distance_quantiles(_vehicles(spark, folder))


def vehicle_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per vehicle: extent and counts of gaps, jumps and stuck spots."""
    return audits.vehicle_summary(_vehicles(spark, folder), "lane")


# --- reports ------------------------------------------------------------------


def _report(spark: SparkSession, df: DataFrame, kind: str, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    write_report(df, kind, path, "error")
    return spark.read.text(path).withColumnRenamed("value", "line")


def report_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """The lane report: ``<lane>\\t<n_obs>`` per lane."""
    return _report(spark, lane_counts(spark, folder), "lanes", "report_lanes")


def report_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge report: ``<edge>\\t<n_obs>`` per edge."""
    return _report(spark, edge_counts(spark, folder), "edges", "report_edges")


def report_stuck(spark: SparkSession, folder: str) -> DataFrame:
    """The stuck report: one line per vehicle and spot."""
    return _report(spark, stuck_vehicles(spark, folder), "stuck", "report_stuck")


def report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The gap report: ``id: <id> <prev>-<tick>`` per gap."""
    return _report(spark, time_gaps(spark, folder), "gaps", "report_gaps")


def report_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """The jump report, distances rounded to millimetres."""
    return _report(spark, position_jumps(spark, folder), "jumps", "report_jumps")


def report_gaps_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The gap report exactly as the original job printed it."""
    return _report(spark, time_gaps_compat(spark, folder), "gaps_compat", "report_gaps_compat")


def report_jumps_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The jump report exactly as the original job printed it (unrounded distances)."""
    return _report(spark, position_jumps_compat(spark, folder), "jumps_compat", "report_jumps_compat")


def vehicle_audit_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four reports of the vehicle table; one row per report with its line count."""
    return jobs.audit_reports(_vehicles(spark, folder), fresh_path(spark, "vehicle_audit_reports"))


# --- CSV sinks ----------------------------------------------------------------


def _csv_sink(spark: SparkSession, df: DataFrame, kind: str, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    write_observations(df, path, "error", kind)
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_vehicle_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the vehicle table as headerless CSV; returns the written lines."""
    return _csv_sink(spark, _vehicles(spark, folder), "vehicle", "vehicle_csv")


def write_person_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the person table as headerless CSV; returns the written lines."""
    return _csv_sink(spark, _persons(spark, folder), "person", "person_csv")


# --- raw CSV lines --------------------------------------------------------------


def csv_vehicle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid vehicle CSV lines."""
    return csvlines.observation_rows(_csv_lines(spark, folder), "vehicle")


def csv_person_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid person CSV lines."""
    return csvlines.observation_rows(_csv_lines(spark, folder), "person")


def csv_vehicle_text_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle CSV lines with 8 fields, every field as the text written."""
    return csvlines.text_rows(_csv_lines(spark, folder), "vehicle")


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every non-blank CSV line that does not fit the schema, written to its own folder."""
    path = fresh_path(spark, "csv_bad_lines")
    csvlines.bad_lines(_csv_lines(spark, folder)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def stuck_text_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stuck vehicles keyed on the exact text of id, x, y and lane, from raw CSV lines."""
    rows = csvlines.valid_text_rows(_csv_lines(spark, folder), "vehicle")
    return audits.stuck_spots(rows, "lane")


def lane_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lane counts from raw vehicle CSV lines, with report and quarantine."""
    return jobs.lane_count_job(_csv_lines(spark, folder), fresh_path(spark, "lane_count_job"))


def stuck_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stuck vehicles from raw vehicle CSV lines, with report and quarantine."""
    return jobs.stuck_job(_csv_lines(spark, folder), fresh_path(spark, "stuck_job"))


def gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time gaps from raw vehicle CSV lines, with report and quarantine."""
    return jobs.gaps_job(_csv_lines(spark, folder), fresh_path(spark, "gaps_job"))


def jumps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position jumps from raw vehicle CSV lines, with report and quarantine."""
    return jobs.jumps_job(_csv_lines(spark, folder), fresh_path(spark, "jumps_job"))


# --- raw XML traces -------------------------------------------------------------


def trace_timesteps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per timestep tag (plus each file's preamble) with its element counts."""
    return trace.trace_timesteps(_trace_lines(spark, folder))


def trace_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vehicle rows from the raw traces."""
    return trace.trace_vehicles(_trace_lines(spark, folder))


def trace_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person rows from the raw traces."""
    return trace.trace_persons(_trace_lines(spark, folder))


def trace_vehicles_text(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle rows from the raw traces with every field as written."""
    return trace.trace_vehicles_text(_trace_lines(spark, folder))


def trace_persons_text(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows from the raw traces with every field as written."""
    return trace.trace_persons_text(_trace_lines(spark, folder))


def trace_bad_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: trace elements that are cut off or malformed."""
    return trace.trace_bad_elements(_trace_lines(spark, folder))


def trace_lane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle observations per lane, straight from the raw traces."""
    return audits.counts_by(trace_vehicles(spark, folder), "lane")


def trace_edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pedestrian observations per edge, straight from the raw traces."""
    return audits.counts_by(trace_persons(spark, folder), "edge")


def trace_stuck_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Stuck vehicles straight from the raw traces."""
    return audits.stuck_spots(trace_vehicles(spark, folder), "lane")


def trace_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time gaps straight from the raw traces."""
    return audits.time_gaps(trace_vehicles(spark, folder))


def trace_position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Position jumps straight from the raw traces."""
    return audits.position_jumps(trace_vehicles(spark, folder))


def trace_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw traces to vehicle and person CSV folders; returns the converted rows."""
    return jobs.trace_to_csv(_trace_lines(spark, folder), fresh_path(spark, "trace_to_csv"))


def trace_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Traces to CSV to the four reports; one row per report with its line count."""
    return jobs.trace_audit(_trace_lines(spark, folder), fresh_path(spark, "trace_audit"))


# --- traffic and tracks -----------------------------------------------------------


def lane_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles, their time and mean speed per lane and quarter hour."""
    return traffic.lane_traffic(_vehicles(spark, folder))


def lane_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often vehicles pass directly from one lane to another."""
    return traffic.lane_transitions(_vehicles(spark, folder))


def close_following(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that would reach the one ahead within 3 seconds."""
    return traffic.close_following(_vehicles(spark, folder))


def vehicle_person_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles and pedestrians that came within 50 metres of each other."""
    return traffic.encounters(_vehicles(spark, folder), _persons(spark, folder))


def clean_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned vehicle rows and a quarantine; returns all rows with their status."""
    return jobs.clean_tracks_job(_vehicles(spark, folder), fresh_path(spark, "clean_tracks_job"))


def complete_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a position for every whole second of each vehicle's track."""
    return jobs.complete_tracks_job(_vehicles(spark, folder), fresh_path(spark, "complete_tracks_job"))


def trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every vehicle trip in the traces, and trips per pair of end lanes."""
    return jobs.trip_job(_trace_lines(spark, folder), fresh_path(spark, "trip_job"))


def csv_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV lines into one observation table; one report row per file."""
    return jobs.csv_load_job(_csv_lines(spark, folder), fresh_path(spark, "csv_load_job"))


def teleport_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write where vehicles vanished and reappeared far away, and how often per lane."""
    return jobs.teleport_job(_vehicles(spark, folder), fresh_path(spark, "teleport_job"))


def queue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every queue of standing vehicles, per lane and period."""
    return jobs.queue_job(_vehicles(spark, folder), fresh_path(spark, "queue_job"))


def demand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each trace's departures and routes, as a table and as XML."""
    return jobs.demand_job(_trace_lines(spark, folder), fresh_path(spark, "demand_job"))
