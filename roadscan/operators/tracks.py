"""Whole vehicle tracks: cleaning, completing, and trips.

Each works on a vehicle's observations in order of time, walked in blocks
(``roadscan.operators.scan``), so no track has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscan.functions.columns import disagrees, haversine_m
from roadscan.operators.audits import BLOCK_SECONDS, JUMP_TOLERANCE
from roadscan.operators.scan import with_previous
from roadscan.operators.traffic import known, placed

# Seconds filled from one array; longer gaps take several.
FILL_CHUNK = 1 << 16


def clean_tracks(df: DataFrame, tolerance: float = JUMP_TOLERANCE, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Each distinct row with ``status``, the first that applies.

    ``no_time`` (null, NaN or negative), ``no_position`` (a coordinate null, NaN or 0),
    ``conflict`` (another usable row of the id at that time), ``stray`` or ``clean``.  A
    row is stray when the speeds needed to reach and to leave it disagree with the
    reported ones by more than ``tolerance``, while going past it does not.
    """
    columns = df.columns
    no_time = ~(known("time") & F.coalesce(F.col("time") >= 0, F.lit(False)))
    no_position = ~(known("x", "y") & F.coalesce((F.col("x") != 0) & (F.col("y") != 0), F.lit(False)))
    rows = df.distinct().withColumn("status", F.when(no_time, "no_time").when(no_position, "no_position"))
    usable = rows.where("status is null").drop("status")
    times = usable.groupBy(F.struct("id").alias("_id"), F.col("time").alias("_time")).agg((F.count(F.lit(1)) > 1).alias("_shared"))
    checked = usable.join(times, (F.struct("id") == F.col("_id")) & (F.col("time") == F.col("_time")))
    conflicts = checked.where("_shared").select(*columns, F.lit("conflict").alias("status"))

    single = checked.where("not _shared").select(*columns, (-F.col("time")).alias("_back"))
    carried = ["time", "x", "y", "speed"]
    block = F.floor(F.col("time") / block_seconds)
    walked = with_previous(single, ["id"], ["time"], carried, block, prev="_p")
    walked = with_previous(walked, ["id"], ["_back"], carried, -block, prev="_n")

    def wrong(a: str, b: str) -> Column:
        pace = haversine_m(f"{a}y", f"{a}x", f"{b}y", f"{b}x") / (F.col(f"{b}time") - F.col(f"{a}time"))
        return disagrees(pace, f"{b}speed", tolerance)

    inner = F.col("_p").isNotNull() & F.col("_n").isNotNull()
    stray = inner & wrong("_p.", "") & wrong("", "_n.") & ~wrong("_p.", "_n.")
    judged = walked.select(*columns, F.when(stray, "stray").otherwise("clean").alias("status"))
    return rows.where("status is not null").unionByName(conflicts).unionByName(judged)


def complete_tracks(df: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """A position for every whole second of each track: ``(id, tick, x, y, filled)``.

    Seconds without an observation lie on the straight line between the observations
    around them.  Several positions at one time are averaged first.
    """
    spots = placed(df).select("id", "time", "x", "y").distinct()
    spots = spots.groupBy("id", "time").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    walked = with_previous(spots, ["id"], ["time"], ["time", "x", "y"], F.floor(F.col("time") / block_seconds), prev="p")
    # Each observation gives the seconds after the one before it, up to its own.
    first = F.when(F.col("p").isNull(), F.ceil("time")).otherwise(F.floor("p.time") + 1)
    spans = walked.withColumn("first", first).withColumn("last", F.floor("time")).where("first <= last")
    chunk = F.explode(F.sequence("first", "last", F.lit(FILL_CHUNK).cast("long")))
    end = F.least(F.col("last"), F.col("from") + FILL_CHUNK - 1)
    ticks = spans.withColumn("from", chunk).withColumn("tick", F.explode(F.sequence("from", end)))
    filled = F.col("tick") != F.col("time")
    part = (F.col("tick") - F.col("p.time")) / (F.col("time") - F.col("p.time"))
    on_line = lambda c: F.when(filled, F.col(f"p.{c}") + (F.col(c) - F.col(f"p.{c}")) * part).otherwise(F.col(c)).alias(c)
    return ticks.select("id", "tick", on_line("x"), on_line("y"), filled.alias("filled"))


def trips(vehicles: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per vehicle and trace file, from rows with ``file``.

    ``(file, id, depart, arrive, from_lane, to_lane, distance_m, standing_s)``: the lanes
    are those first and last known, ``standing_s`` counts times with speed 0.  Repeated
    rows change nothing.
    """
    key = ["file", "id"]
    seen = vehicles.where(F.col("id").isNotNull() & F.col("time").isNotNull())
    per_time = seen.groupBy(*key, "time").agg(F.min("lane").alias("lane"), F.max(F.col("speed") == 0).alias("stands"))
    on_lane = F.col("lane").isNotNull()
    ends = per_time.groupBy(*key).agg(
        F.min("time").alias("depart"),
        F.max("time").alias("arrive"),
        F.min_by("lane", F.when(on_lane, F.col("time"))).alias("from_lane"),
        F.max_by("lane", F.when(on_lane, F.col("time"))).alias("to_lane"),
        F.count_if("stands").alias("standing_s"),
    )
    spots = seen.where("x is not null and y is not null").select(*key, "time", "x", "y").distinct()
    walked = with_previous(spots, key, ["time", "x", "y"], ["x", "y"], F.floor(F.col("time") / block_seconds), prev="p")
    driven = walked.groupBy(*key).agg(F.sum(haversine_m("p.y", "p.x", "y", "x")).alias("distance_m"))
    return ends.join(driven, key, "left").select(
        *key, "depart", "arrive", "from_lane", "to_lane", F.coalesce("distance_m", F.lit(0.0)).alias("distance_m"), "standing_s"
    )


def teleports(clean: DataFrame, tolerance: float = JUMP_TOLERANCE, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Steps that no driving explains, from clean rows with one position per id and time.

    ``(id, from_time, to_time, from_lane, to_lane, distance_m, stood_s)``: the speed needed
    is more than ``tolerance`` above both reported ones.  ``stood_s`` is how long the
    vehicle had been at the exact spot that it vanished from.
    """
    block = F.floor(F.col("time") / block_seconds)
    rows = clean.select("id", "time", "x", "y", "speed", "lane")
    walked = with_previous(rows, ["id"], ["time"], ["time", "x", "y", "speed", "lane"], block, prev="p")
    # A teleport ends at a new spot; the vehicle came to the one before it at the last such arrival.
    stays = F.coalesce((F.col("p.x") == F.col("x")) & (F.col("p.y") == F.col("y")), F.lit(False))
    arrivals = walked.where(~stays)
    steps = with_previous(arrivals, ["id"], ["time"], ["time"], block, prev="came").where("p is not null")
    metres = haversine_m("p.y", "p.x", "y", "x")
    excess = metres / (F.col("time") - F.col("p.time")) - F.greatest("speed", "p.speed")
    found = steps.where(known("speed", "p.speed")).where(excess > tolerance)
    return found.select(
        "id",
        F.col("p.time").alias("from_time"),
        F.col("time").alias("to_time"),
        F.col("p.lane").alias("from_lane"),
        F.col("lane").alias("to_lane"),
        metres.alias("distance_m"),
        (F.col("p.time") - F.col("came.time")).alias("stood_s"),
    )


def demand(vehicles: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """When each trip began and the roads it drove: ``(file, id, depart, roads)``.

    From rows with ``file``.  A lane's road is its name before the last underscore; lanes
    inside junctions belong to none.  Successive observations on one road count once.
    """
    key = ["file", "id"]
    seen = vehicles.where(F.col("id").isNotNull() & F.col("time").isNotNull()).select(*key, "time", "lane").distinct()
    departs = seen.groupBy(*key).agg(F.min("time").alias("depart"))
    roads = seen.where(~F.col("lane").startswith(":")).withColumn("road", F.regexp_replace("lane", "_[^_]*$", ""))
    walked = with_previous(roads, key, ["time", "lane"], ["road"], F.floor(F.col("time") / block_seconds), prev="p")
    turns = walked.where(~F.col("p.road").eqNullSafe(F.col("road")))
    driven = F.sort_array(F.collect_list(F.struct("time", "lane", "road")))
    routes = turns.groupBy(*key).agg(F.transform(driven, lambda r: r["road"]).alias("roads"))
    return routes.join(departs, key).select(*key, "depart", "roads")
