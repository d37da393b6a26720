"""End-to-end jobs: raw input in, result tables, reports and quarantine out.

Each job writes under one output folder and returns its result table read back
from what it wrote, so later actions never recompute the pipeline:

* ``<out>/result``     - the typed result (Parquet);
* ``<out>/report``     - the report text in report order;
* ``<out>/bad_lines``  - quarantined input lines ``(file, line_no, text)`` (CSV jobs).

``mode`` is the save mode for everything the job writes; ``overwrite`` replaces the
output of an earlier run, ``error`` refuses to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscan.operators import audits, tracks, traffic
from roadscan.plans.reports import write_report
from roadscan.sources import csvlines, trace
from roadscan.sources.files import read_observations, write_observations_by_kind


def _save(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _csv_job(lines: DataFrame, out: str, mode: str, compute, report: str) -> DataFrame:
    rows = csvlines.observation_rows(lines, "vehicle").drop("file", "line_no")
    csvlines.bad_lines(lines, "vehicle").write.mode(mode).parquet(f"{out}/bad_lines")
    result = _save(compute(rows), f"{out}/result", mode)
    write_report(result, report, f"{out}/report", mode)
    return result


def lane_count_job(lines: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Observations per lane from raw vehicle CSV lines; writes the lane report."""
    return _csv_job(lines, out, mode, lambda r: audits.counts_by(r, "lane"), "lanes")


def stuck_job(lines: DataFrame, out: str, mode: str = "overwrite", min_count: int = audits.STUCK_MIN_COUNT) -> DataFrame:
    """Vehicles seen at one spot at least ``min_count`` times; writes the stuck report.

    The spot compares x and y as doubles, so ``6.1`` and ``6.100000`` are one spot.
    """
    return _csv_job(lines, out, mode, lambda r: audits.stuck_spots(r, "lane", min_count), "stuck")


def gaps_job(lines: DataFrame, out: str, mode: str = "overwrite", step: int = audits.GAP_STEP) -> DataFrame:
    """Neighbouring ticks of a vehicle not ``step`` apart; writes the gap report."""
    return _csv_job(lines, out, mode, lambda r: audits.time_gaps(r, step), "gaps")


def jumps_job(
    lines: DataFrame, out: str, mode: str = "overwrite", tolerance: float = audits.JUMP_TOLERANCE
) -> DataFrame:
    """Steps whose distance disagrees with speed by more than ``tolerance``; writes the jump report."""
    return _csv_job(lines, out, mode, lambda r: audits.position_jumps(r, tolerance), "jumps")


def trace_to_csv(
    lines: DataFrame,
    out: str,
    mode: str = "overwrite",
    block_lines: int = trace.BLOCK_LINES,
    keep_table: bool = True,
) -> DataFrame:
    """Convert trace lines into vehicle and person tables and write both as CSV.

    ``<out>/csv/kind=vehicle`` and ``<out>/csv/kind=person`` hold the headerless CSV
    ``id,x,y,angle,speed,pos,<lane|edge>,time``, written in one pass.  With
    ``keep_table`` the parsed rows are first saved as ``<out>/observations``
    (Parquet, with ``kind`` and ``file``) and returned; otherwise the trace is parsed
    straight into the CSV and the vehicle CSV is returned, read back.
    """
    parsed = trace.trace_observations(lines, block_lines)
    if keep_table:
        parsed = _save(parsed, f"{out}/observations", mode)
    write_observations_by_kind(parsed, f"{out}/csv", mode)
    if keep_table:
        return parsed
    return read_observations(lines.sparkSession, f"{out}/csv/kind=vehicle", "vehicle")


def audit_reports(vehicles: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Write the lane, stuck, gap and jump reports of a vehicle table.

    Returns ``(report, n_lines)``, one row per report.  Each result is written once
    and both its report and its line count read the written table.
    """
    parts = {
        "lanes": (audits.counts_by(vehicles, "lane"), "lanes"),
        "stuck": (audits.stuck_spots(vehicles, "lane"), "stuck"),
        "gaps": (audits.time_gaps(vehicles), "gaps"),
        "jumps": (audits.position_jumps(vehicles), "jumps"),
    }
    counts = []
    for name, (df, kind) in parts.items():
        result = _save(df, f"{out}/{name}/result", mode)
        write_report(result, kind, f"{out}/{name}/report", mode)
        counts.append(result.agg(F.count(F.lit(1)).alias("n_lines")).select(F.lit(name).alias("report"), "n_lines"))
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return total


def trace_audit(lines: DataFrame, out: str, mode: str = "overwrite", block_lines: int = trace.BLOCK_LINES) -> DataFrame:
    """The whole chain: traces to CSV, then the four reports of the vehicle rows.

    The trace is parsed once into ``<out>/observations``; the CSV folders and the
    four audits all read that table (columnar and pruned), so no text is parsed
    twice.  The CSV round trip is lossless, so the audits see the rows the CSV holds.
    """
    obs = trace_to_csv(lines, out, mode, block_lines, keep_table=True)
    vehicles = obs.where(F.col("kind") == "vehicle").withColumnRenamed("place", "lane")
    return audit_reports(vehicles, f"{out}/reports", mode)


def _partitioned(df: DataFrame, path: str, by: str, mode: str) -> DataFrame:
    """Write one folder per value of the text column ``by``; returns all rows read back."""
    df.write.mode(mode).partitionBy(by).parquet(path)
    columns = [c for c in df.columns if c != by]
    return df.sparkSession.read.schema(df.select(*columns, by).schema).parquet(path)


def clean_tracks_job(vehicles: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Sort vehicle rows into clean and unusable ones, written in one pass.

    ``<out>/tracks/status=clean`` is the cleaned observation table, and the other folders
    beside it are the quarantine, one per reason.  Returns all rows with their ``status``.
    """
    return _partitioned(tracks.clean_tracks(vehicles), f"{out}/tracks", "status", mode)


def complete_tracks_job(vehicles: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Write a position for every whole second of each vehicle's track to ``<out>/result``."""
    return _save(tracks.complete_tracks(vehicles), f"{out}/result", mode)


def trip_job(lines: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Vehicle trips from trace lines.

    Writes the trips to ``<out>/result`` and the number of trips per pair of end lanes to
    ``<out>/origin_destination``.
    """
    vehicles = _save(trace.trace_vehicles(lines), f"{out}/observations", mode)
    result = _save(tracks.trips(vehicles), f"{out}/result", mode)
    pairs = result.groupBy("from_lane", "to_lane").agg(F.count(F.lit(1)).alias("n_trips"))
    pairs.write.mode(mode).parquet(f"{out}/origin_destination")
    return result


def csv_load_job(lines: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Load vehicle and person CSV lines into one observation table.

    Writes the valid rows of both kinds with ``kind`` and ``file`` to
    ``<out>/observations``, bad lines to ``<out>/bad_lines`` and a report with one row per
    file to ``<out>/result``, which is returned.
    """
    csvlines.all_rows(lines).write.mode(mode).parquet(f"{out}/observations")
    csvlines.bad_lines(lines).write.mode(mode).parquet(f"{out}/bad_lines")
    return _save(csvlines.load_report(lines), f"{out}/result", mode)


def trace_load_job(spark: SparkSession, path: str, out: str, mode: str = "overwrite") -> DataFrame:
    """Load the XML trace files under ``path`` into one observation table.

    Writes all vehicles and persons with ``kind`` and ``file``, those without a time
    included, to ``<out>/observations``, and to ``<out>/result`` one row per file: how many
    of each kind it has, how many without a time, their first and last time, how many
    elements are cut off and whether the simulation finished.  Returns the latter.
    """
    steps = trace.read_trace_files(spark, path)
    rows = _save(trace.file_observations(steps), f"{out}/observations", mode)
    loaded = rows.groupBy("file").agg(
        F.count_if(F.col("kind") == "vehicle").alias("n_vehicles"),
        F.count_if(F.col("kind") == "person").alias("n_persons"),
        F.count_if(F.col("time").isNull()).alias("n_no_time"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    counts = ["n_vehicles", "n_persons", "n_no_time"]
    report = trace.file_endings(steps).join(loaded, "file", "left").fillna(0, counts)
    return _save(report.select("file", *counts, "n_cut", "first_time", "last_time", "finished"), f"{out}/result", mode)


def teleport_job(vehicles: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Where vehicles vanished and reappeared far away, from cleaned tracks.

    Writes the teleports to ``<out>/result`` and their number per lane that vehicles
    vanished from, where a jam is likely, to ``<out>/lanes``.
    """
    clean = tracks.clean_tracks(vehicles).where(F.col("status") == "clean")
    result = _save(tracks.teleports(_save(clean, f"{out}/clean", mode)), f"{out}/result", mode)
    result.groupBy("from_lane").agg(F.count(F.lit(1)).alias("n_teleports")).write.mode(mode).parquet(f"{out}/lanes")
    return result


def queue_job(vehicles: DataFrame, out: str, mode: str = "overwrite", least: int = traffic.QUEUE_VEHICLES) -> DataFrame:
    """Write every queue of at least ``least`` standing vehicles to ``<out>/result``."""
    return _save(traffic.queues(vehicles, least), f"{out}/result", mode)


def _xml_text(c: Column) -> Column:
    for ch, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(ch), F.lit(entity))
    return c


def demand_job(lines: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Rebuild each trace's traffic demand from its lines.

    Writes the trips to ``<out>/result`` and, for each trace, one XML file in
    ``<out>/routes/file=<name>`` that a simulator can read: vehicles in order of departure,
    each with the edges of its route.
    """
    result = _save(tracks.demand(trace.trace_vehicles(lines)), f"{out}/result", mode)
    edges = _xml_text(F.array_join("roads", " "))
    vehicle = F.format_string(
        '    <vehicle id="%s" depart="%s"><route edges="%s"/></vehicle>', _xml_text(F.col("id")), F.col("depart").cast("string"), edges
    )
    rows = result.select("file", F.lit(1).alias("part"), "depart", "id", vehicle.alias("text"))
    line = lambda part, text: F.struct(F.lit(part).alias("part"), F.lit(text).alias("text"))
    frame = F.inline(F.array(line(0, "<routes>"), line(2, "</routes>")))
    rows = rows.unionByName(result.select("file").distinct().select("file", frame), allowMissingColumns=True)
    ordered = rows.repartition("file").sortWithinPartitions("file", "part", "depart", "id")
    ordered.select("file", "text").write.mode(mode).partitionBy("file").text(f"{out}/routes")
    return result
