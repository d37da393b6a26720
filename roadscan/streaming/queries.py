"""Incremental versions of ingest and the audits, on Structured Streaming.

Every stream reads a folder (or glob) of Parquet files as they arrive, in micro-batches
bounded by bytes (or by files), so that their number follows the amount of data and not
how many files hold it.  It keeps its progress in a checkpoint folder: stop it and start
it again with the same checkpoint and it resumes after the last committed batch.  Sinks are idempotent per batch (each batch writes its own folder,
replaced if the batch is replayed), so a replay never adds rows twice.

* ``ingest_csv``     - validate raw CSV lines; good rows and bad lines to two tables.
* ``ingest_traces``  - convert whole trace files (lines) to vehicle observations.
* ``lane_counts``    - running counts per lane (Spark's streaming aggregation).
* ``stuck_spots``    - running count/min/max per spot; spots reaching the threshold.
* ``time_gaps`` / ``position_jumps`` - running counts per distinct observation; the
  reader walks the totals, so rows may arrive in any order and however late.

Lanes are few, so Spark's state store holds their totals.  Spots and observations grow
with the input: their state is a table, to which each batch adds its own counts and
from which the readers take the totals.  A batch so costs what its rows cost, however
large the state has grown.

Each stream function runs with the ``availableNow`` trigger (process what has
arrived, then stop; run it again to pick up new files), and the ``read_*``
functions read the current result from the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscan.functions.columns import tick
from roadscan.operators import audits
from roadscan.plans.workspace import fresh_path
from roadscan.sources import csvlines, trace


# Bytes of files that one micro-batch takes: each has a fixed cost for every state partition.
BATCH_BYTES = 1 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or glob), oldest first.

    A micro-batch takes ``max_files`` files if given, else files of about ``max_bytes``.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", max_bytes)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(path)


def _per_batch(out: str):
    """A foreachBatch sink writing each batch to its own folder under ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def _add_counts(rows: DataFrame, by: list[str], counts: list[Column], out: str, checkpoint: str) -> None:
    """Add the ``counts`` of each batch, grouped by ``by``, to the state table at ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _per_batch(out)(batch.groupBy(*by).agg(*counts), batch_id)

    _run(rows, write, checkpoint)


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    # State is kept on disk, unless the session names another store.
    conf = stream.sparkSession.conf
    unset = conf.get(STATE_STORE, None) is None
    if unset:
        conf.set(STATE_STORE, ROCKSDB)
    try:
        q = writer.start()  # takes a copy of the settings
    finally:
        if unset:
            conf.unset(STATE_STORE)
    q.awaitTermination()


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(out).drop("batch")
    except Exception as err:  # the sink folder does not exist until a batch wrote rows
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# --- ingest -----------------------------------------------------------------------


def ingest_csv(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Validate streamed vehicle CSV lines: ``<out>/rows`` and ``<out>/bad_lines``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        vehicle = batch.where(F.col("file").startswith("vehicle/"))
        csvlines.observation_rows(vehicle, "vehicle").write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        csvlines.bad_lines(vehicle).write.mode("overwrite").parquet(f"{out}/bad_lines/batch={batch_id}")

    _run(lines, sink, checkpoint)


def ingest_traces(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Convert streamed trace lines to vehicle rows in ``<out>/rows``.

    All lines of a trace must arrive in one batch, so every trace is parsed, and
    committed, in one piece.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        trace.trace_vehicles(batch).write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")

    _run(lines, sink, checkpoint)


# --- audits ---------------------------------------------------------------------------


def lane_counts(obs: DataFrame, out: str, checkpoint: str, place: str = "lane") -> None:
    """Keep counts per ``place`` in Spark's state store; ``<out>`` holds the latest totals.

    Each batch writes the totals of the lanes it changed; the current count of a
    lane is its largest written total.
    """
    counts = audits.counts_by(obs, place)
    _run(counts, _per_batch(out), checkpoint, mode="update")


def read_lane_counts(spark: SparkSession, out: str, place: str = "lane") -> DataFrame:
    t = _read_batches(spark, out, f"{place} string, n_obs bigint")
    return t.groupBy(place).agg(F.max("n_obs").alias("n_obs"))


def stuck_spots(obs: DataFrame, out: str, checkpoint: str, place: str = "lane", min_count: int = 300) -> None:
    """Keep count, first and last tick per spot, and the count from which it is stuck."""
    rows = obs.where(F.col("time").isNotNull()).select("id", "x", "y", place, tick("time").alias("tick"))
    counts = [
        F.count(F.lit(1)).alias("n_obs"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.lit(min_count).cast("long").alias("min_count"),
    ]
    _add_counts(rows, ["id", "x", "y", place], counts, out, checkpoint)


def read_stuck_spots(spark: SparkSession, out: str, place: str = "lane") -> DataFrame:
    schema = f"id string, x double, y double, {place} string, n_obs bigint, first_tick bigint, last_tick bigint, min_count bigint"
    spots = _read_batches(spark, out, schema).groupBy("id", "x", "y", place).agg(
        F.sum("n_obs").alias("n_obs"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.min("min_count").alias("min_count"),
    )
    return spots.where(F.col("n_obs") >= F.col("min_count")).drop("min_count")


def _totals(counts: DataFrame) -> DataFrame:
    """Each key's count over all batches."""
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def time_gaps(obs: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the number of observations of each vehicle's tick."""
    rows = obs.where(F.col("time").isNotNull()).select("id", tick("time").alias("tick"))
    _add_counts(rows, ["id", "tick"], [F.count(F.lit(1)).alias("n")], out, checkpoint)


def read_time_gaps(spark: SparkSession, out: str, step: int = 1) -> DataFrame:
    return audits.gaps_of_counts(_totals(_read_batches(spark, out, "id string, tick bigint, n bigint")), step)


def position_jumps(obs: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the count of each distinct observation."""
    rows = obs.where(F.col("time").isNotNull()).select("id", tick("time").alias("tick"), "time", "x", "y", "speed")
    _add_counts(rows, ["id", *audits.STEP_ORDER], [F.count(F.lit(1)).alias("n")], out, checkpoint)


def read_position_jumps(spark: SparkSession, out: str, tolerance: float = 10.0) -> DataFrame:
    schema = "id string, tick bigint, time double, x double, y double, speed double, n bigint"
    return audits.jumps_of_counts(_totals(_read_batches(spark, out, schema)), tolerance)


# --- named queries over a folder of tables ------------------------------------------


def _source(folder: str, name: str) -> str:
    # A one-character class turns the table's path into a glob the file source accepts.
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream csv_lines through validation; returns the appended vehicle rows."""
    base = fresh_path(spark, "stream_csv_ingest")
    ingest_csv(read_stream(spark, _source(folder, "csv_lines")), f"{base}/out", f"{base}/checkpoint")
    schema = "file string, line_no bigint, id string, x double, y double, angle double, speed double, pos double, lane string, time double"
    return _read_batches(spark, f"{base}/out/rows", schema)


def stream_trace_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trace_lines through conversion; returns the appended vehicle rows."""
    base = fresh_path(spark, "stream_trace_ingest")
    # A trace may go on in the table's next file: what has arrived is never divided.
    lines = read_stream(spark, _source(folder, "trace_lines"), max_bytes=1 << 62)
    ingest_traces(lines, f"{base}/out", f"{base}/checkpoint")
    schema = "file string, id string, x double, y double, angle double, speed double, pos double, lane string, time double"
    return _read_batches(spark, f"{base}/out/rows", schema)


def stream_lane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running lane counts over streamed vehicle_obs; returns the final counts."""
    base = fresh_path(spark, "stream_lane_counts")
    lane_counts(read_stream(spark, _source(folder, "vehicle_obs")), f"{base}/out", f"{base}/checkpoint")
    return read_lane_counts(spark, f"{base}/out")


def stream_stuck_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Stuck spots over streamed vehicle_obs; returns the final spots."""
    base = fresh_path(spark, "stream_stuck_vehicles")
    stuck_spots(read_stream(spark, _source(folder, "vehicle_obs")), f"{base}/out", f"{base}/checkpoint")
    return read_stuck_spots(spark, f"{base}/out")


def stream_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time gaps over streamed vehicle_obs, corrected for late rows; returns the final gaps."""
    base = fresh_path(spark, "stream_time_gaps")
    time_gaps(read_stream(spark, _source(folder, "vehicle_obs")), f"{base}/out", f"{base}/checkpoint")
    return read_time_gaps(spark, f"{base}/out")


def stream_position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Position jumps over streamed vehicle_obs, corrected for late rows; returns the final jumps."""
    base = fresh_path(spark, "stream_position_jumps")
    position_jumps(read_stream(spark, _source(folder, "vehicle_obs")), f"{base}/out", f"{base}/checkpoint")
    return read_position_jumps(spark, f"{base}/out")
