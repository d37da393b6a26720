"""Traffic on the lanes and between road users, from observation tables.

Rows without a usable time (null, NaN or negative) are left out everywhere, and copies
of a row count once.  All groupings are on fine keys first (vehicle and second, lane
and instant), so a busy lane is spread over many tasks before its few totals meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadscan.functions.columns import EARTH_RADIUS_M, haversine_m, tick
from roadscan.operators.audits import BLOCK_SECONDS
from roadscan.operators.scan import with_previous

INTERVAL_SECONDS = 900
CONTACT_SECONDS = 3.0
ENCOUNTER_METRES = 50.0
QUEUE_VEHICLES = 2


def known(*columns: str) -> Column:
    """True where none of the numeric ``columns`` is null or NaN."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in columns])


def timed(df: DataFrame) -> DataFrame:
    """Rows with a usable time."""
    return df.where(known("time") & (F.col("time") >= 0))


def placed(df: DataFrame) -> DataFrame:
    """Rows with a usable time and position; a coordinate of exactly 0 is a failed fix."""
    return timed(df).where(known("x", "y") & (F.col("x") != 0) & (F.col("y") != 0))


def lane_traffic(df: DataFrame, interval: int = INTERVAL_SECONDS) -> DataFrame:
    """Traffic per lane and interval: ``(lane, interval_start, n_vehicles, vehicle_seconds, mean_speed)``.

    ``vehicle_seconds`` counts distinct vehicles and seconds; ``mean_speed`` is the mean
    over those of each one's mean distinct speed, null where no speed is known.
    """
    rows = timed(df).where(F.col("lane").isNotNull())
    speed = F.when(~F.isnan("speed"), F.col("speed")).alias("speed")
    seconds = (
        rows.select("lane", "id", tick("time").alias("tick"), speed)
        .distinct()
        .groupBy("lane", "id", "tick")
        .agg(F.avg("speed").alias("speed"))
    )
    start = (F.col("tick") - F.col("tick") % interval).alias("interval_start")
    per_vehicle = seconds.groupBy("lane", start, "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total"), F.count("speed").alias("n_speeds")
    )
    return per_vehicle.groupBy("lane", "interval_start").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.sum("n").alias("vehicle_seconds"),
        F.try_divide(F.sum("total"), F.sum("n_speeds")).alias("mean_speed"),
    )


def lane_transitions(df: DataFrame, longest: float = 1.0, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Direct moves between lanes: ``(from_lane, to_lane, n_moves, n_vehicles)``.

    A move is two neighbouring observations of a vehicle on different lanes, at most
    ``longest`` seconds apart.  Observations at one time are ordered by lane.
    """
    seen = timed(df).where(F.col("lane").isNotNull()).select("id", "time", "lane").distinct()
    walked = with_previous(seen, ["id"], ["time", "lane"], ["time", "lane"], F.floor(F.col("time") / block_seconds), prev="p")
    moves = walked.where((F.col("p.lane") != F.col("lane")) & (F.col("time") - F.col("p.time") <= longest))
    per_vehicle = moves.groupBy(F.col("p.lane").alias("from_lane"), F.col("lane").alias("to_lane"), "id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_vehicle.groupBy("from_lane", "to_lane").agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_vehicles")
    )


def queues(df: DataFrame, least: int = QUEUE_VEHICLES, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Unbroken periods in which at least ``least`` vehicles stand on a lane.

    ``(lane, start_time, end_time, max_vehicles, vehicle_seconds)``.  A vehicle stands from
    one observation to its next if both have speed 0 at one position and lane.
    """
    stands = known("speed", "x", "y") & (F.col("speed") == 0) & F.col("lane").isNotNull()
    spots = F.collect_set(F.when(stands, F.struct("x", "y", "lane"))).alias("spots")
    seen = timed(df).groupBy("id", "time").agg(spots)
    walked = with_previous(seen, ["id"], ["time"], ["time", "spots"], F.floor(F.col("time") / block_seconds), prev="p")
    same = F.array_distinct(F.transform(F.array_intersect("spots", "p.spots"), lambda s: s["lane"]))
    periods = walked.select("id", F.col("p.time").alias("start"), F.col("time").alias("end"), F.explode(same).alias("lane"))

    # Vehicles that come and go at one instant cancel out, so a lane has one row an instant.
    change = lambda at, n: F.struct(F.col(at).alias("time"), F.lit(n).alias("n"))
    ends = F.inline(F.array(change("start", 1), change("end", -1)))
    changes = periods.select("lane", ends).groupBy("lane", "time").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lane").orderBy("time")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.where("n <> 0").select("lane", "time", F.sum("n").over(upto).alias("n"), F.lead("time").over(order).alias("next"))
    opens = (F.col("n") >= least) & (F.coalesce(F.lag("n").over(order), F.lit(0)) < least)
    levels = levels.withColumn("opens", opens)
    levels = levels.withColumn("queue", F.sum(F.col("opens").cast("int")).over(upto))
    return levels.where(F.col("n") >= least).groupBy("lane", "queue").agg(
        F.min("time").alias("start_time"),
        F.max("next").alias("end_time"),
        F.max("n").alias("max_vehicles"),
        F.sum(F.col("n") * (F.col("next") - F.col("time"))).alias("vehicle_seconds"),
    ).drop("queue")


def close_following(df: DataFrame, within: float = CONTACT_SECONDS) -> DataFrame:
    """Vehicles that would reach the one ahead on their lane in under ``within`` seconds.

    Returns ``(lane, time, id, leader_id, gap_m, closing_speed, contact_s)``.  The leader
    is the nearest other vehicle further along the lane at the same instant; several at
    one position all count.

    Positions on a lane at one instant are scanned once, without pairing vehicles: the
    next position is the leader's unless only the vehicle itself is seen there, and then
    it is the first one after that vehicle's own run of positions.
    """
    usable = timed(df).where(F.col("lane").isNotNull() & known("pos", "speed"))
    rows = usable.select("lane", "time", "id", "pos", "speed").distinct()
    only = F.when(F.min("id") == F.max("id"), F.min("id")).alias("only_id")
    spots = rows.groupBy("lane", "time", "pos").agg(only)
    ahead = Window.partitionBy("lane", "time").orderBy("pos")
    new_run = ~F.coalesce(F.col("only_id") == F.lag("only_id").over(ahead), F.lit(False))
    runs = spots.withColumn("run_pos", F.when(new_run, F.col("pos")))
    # Counted from the far end, so that the minimum grows row by row.
    from_end = Window.partitionBy("lane", "time").orderBy(F.desc("pos"))
    after_run = F.min("run_pos").over(from_end.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("after_run", after_run)
    nexts = runs.select(
        "lane",
        "time",
        "pos",
        F.lead("pos").over(ahead).alias("next_pos"),
        F.lead("only_id").over(ahead).alias("next_only"),
        F.lead("after_run").over(ahead).alias("next_run"),
    )
    own = F.coalesce(F.col("next_only") == F.col("id"), F.lit(False))
    followers = rows.join(nexts, ["lane", "time", "pos"]).select(
        "lane", "time", "id", "pos", "speed", F.when(own, F.col("next_run")).otherwise(F.col("next_pos")).alias("lead_pos")
    )
    leaders = rows.select(
        "lane", "time", F.col("pos").alias("lead_pos"), F.col("id").alias("leader_id"), F.col("speed").alias("lead_speed")
    )
    pairs = followers.join(leaders, ["lane", "time", "lead_pos"]).where(
        (F.col("id") != F.col("leader_id")) & (F.col("speed") > F.col("lead_speed"))
    )
    gap, closing = F.col("lead_pos") - F.col("pos"), F.col("speed") - F.col("lead_speed")
    out = pairs.select(
        "lane", "time", "id", "leader_id", gap.alias("gap_m"), closing.alias("closing_speed"), (gap / closing).alias("contact_s")
    )
    return out.where(F.col("contact_s") < within)


def _cells(reach: float, size: float) -> list[Column]:
    """The first and last cell, along each axis through the earth, within ``reach`` of a point."""
    lat, lon = F.radians("y"), F.radians("x")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor((a * EARTH_RADIUS_M + side * reach) / size) for a in axes for side in (-1, 1)]


def encounters(vehicles: DataFrame, persons: DataFrame, within: float = ENCOUNTER_METRES) -> DataFrame:
    """Vehicles and pedestrians that came within ``within`` metres of each other.

    Returns ``(vehicle_id, person_id, n_times, first_time, last_time, min_distance_m)``.
    They meet at exactly equal times.  Space is cut into cubes, which need no care at the
    poles or the date line: a vehicle lies in one cube, and a pedestrian is looked for from
    every cube within reach.
    """
    size = 4 * within
    of = lambda df: placed(df).select("id", "time", "x", "y").distinct()
    names = ["cx", "cy", "cz"]
    at = [c.alias(n) for c, n in zip(_cells(0.0, size)[::2], names, strict=True)]
    cars = of(vehicles).select(F.col("id").alias("vehicle_id"), "time", F.col("x").alias("vx"), F.col("y").alias("vy"), *at)
    # A centimetre more, so that rounding loses no one at the very edge.
    ends = _cells(within + 0.01, size)
    walkers = of(persons)
    for k, n in enumerate(names):
        walkers = walkers.withColumn(n, F.explode(F.sequence(ends[2 * k], ends[2 * k + 1])))
    metres = haversine_m("vy", "vx", "y", "x")
    near = (
        cars.join(walkers.withColumnRenamed("id", "person_id"), ["time", *names])
        .select("vehicle_id", "person_id", "time", metres.alias("d"))
        .where(F.col("d") <= within)
    )
    return (
        near.groupBy("vehicle_id", "person_id", "time")
        .agg(F.min("d").alias("d"))
        .groupBy("vehicle_id", "person_id")
        .agg(
            F.count(F.lit(1)).alias("n_times"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.min("d").alias("min_distance_m"),
        )
    )
