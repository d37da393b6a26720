"""The trajectory audits: counts per lane, stuck spots, clock gaps and position jumps.

Input is an observation table with columns ``id, x, y, angle, speed, pos, <place>,
time`` where ``place`` is ``lane`` for vehicles and ``edge`` for persons; ``x`` is
longitude and ``y`` latitude in degrees, ``speed`` m/s and ``time`` simulation
seconds.  Results are unordered DataFrames; ``roadscan.plans.reports`` renders and
orders report text.

``compat=True`` reproduces the original batch jobs exactly where they differ from
the clean semantics: integer ids compared as numbers, time and coordinates passed
through single precision, and zero/-1 sentinels standing for "no previous row".

Scale notes.  Counts and stuck spots are plain aggregates; Spark aggregates each
map task partially before the shuffle, so a hot lane or a spot repeated a billion
times costs one row per task.  The per-vehicle ordered audits first collapse exact
ties (rows equal in every column the audit reads) with the same partial
aggregation, then walk each vehicle in tick blocks (``roadscan.operators.scan``), so
neither a long-lived vehicle nor a pile of copies lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscan.functions.columns import (
    disagrees,
    haversine_m,
    number_id,
    single,
    tick,
    tick_single,
)
from roadscan.operators.scan import expand_rows, spread_rows, with_previous

# Defaults of the original jobs.
STUCK_MIN_COUNT = 300
GAP_STEP = 1
JUMP_TOLERANCE = 10.0
# Width, in seconds, of the tick blocks used to walk one vehicle's track in parallel.
BLOCK_SECONDS = 600
# Columns that order one vehicle's observations.
STEP_ORDER = ("tick", "time", "x", "y", "speed")
# Groups of more copies than this expand over several tasks.
SPREAD_ABOVE = 1 << 20


def with_tick(df: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``tick``: time truncated toward zero (through single precision under compat)."""
    return df.withColumn("tick", tick_single("time") if compat else tick("time"))


def counts_by(df: DataFrame, by: str = "lane") -> DataFrame:
    """Observations per value of ``by``: ``(by, n_obs)``.

    Every row counts, copies and null times included; a null value is its own group.
    """
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n_obs"))


def stuck_spots(
    df: DataFrame,
    place: str = "lane",
    min_count: int = STUCK_MIN_COUNT,
    compat: bool = False,
    key: tuple[str, ...] | None = None,
) -> DataFrame:
    """Each ``(id, x, y, place)`` seen at least ``min_count`` times, with first and last tick.

    Rows with null time are left out.  Groups compare exact values (null equals null),
    visits need not be consecutive and speed is ignored.  Returns
    ``(id, x, y, place, n_obs, first_tick, last_tick)``.
    """
    key = list(key or ("id", "x", "y", place))
    rows = with_tick(df.where(F.col("time").isNotNull()).select(*key, "time"), compat)
    return (
        rows.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
        )
        .where(F.col("n_obs") >= F.lit(min_count))
    )


def _id(compat: bool):
    # No alias on the plain column: it would keep Spark from sharing one scan between branches.
    return number_id("id").alias("id") if compat else F.col("id")


def time_gaps(
    df: DataFrame,
    step: int = GAP_STEP,
    compat: bool = False,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Neighbouring ticks of one id that do not differ by ``step``: ``(id, prev_tick, tick)``.

    Ticks are ordered ascending within an id.  Equal ticks are neighbours too, so k
    rows at one tick give k-1 pairs ``(t, t)``; the result is a multiset.  Nothing is
    reported before an id's first tick or after its last.

    Each (id, tick) is counted first (partial aggregation collapses copies), the walk
    then runs over distinct ticks only, and repeated ticks are expanded at the end.
    Under ``compat`` integer ids compare as numbers, ticks pass through single precision
    and a pair whose earlier tick is -1 is not reported.
    """
    rows = df.where(F.col("time").isNotNull()).select(_id(compat), "time")
    per_tick = with_tick(rows, compat).groupBy("id", "tick").agg(F.count(F.lit(1)).alias("n"))
    out = gaps_of_counts(per_tick, step, block_seconds)
    return out.where(F.col("prev_tick") != -1) if compat else out


def gaps_of_counts(per_tick: DataFrame, step: int = GAP_STEP, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``time_gaps`` from the number of observations ``n`` of each ``(id, tick)``."""
    walked = with_previous(
        per_tick, ["id"], ["tick"], ["tick"], F.floor(F.col("tick") / block_seconds), prev="p"
    )
    # Each distinct tick yields at most two kinds of pair: with the previous distinct
    # tick, and n-1 repeats of itself.  One explode keeps both in a single branch.
    kinds = F.array(
        F.when(
            F.col("p").isNotNull() & ((F.col("tick") - F.col("p.tick")) != step),
            F.struct(F.col("p.tick").alias("prev_tick"), F.lit(1).cast("long").alias("k")),
        ),
        F.when(
            F.lit(step != 0) & (F.col("n") > 1) & (F.col("n") - 1 <= SPREAD_ABOVE),
            F.struct(F.col("tick").alias("prev_tick"), (F.col("n") - 1).alias("k")),
        ),
    )
    pairs = (
        walked.select("id", "tick", F.explode(kinds).alias("e"))
        .where(F.col("e").isNotNull())
        .select("id", F.col("e.prev_tick").alias("prev_tick"), "tick", F.col("e.k").alias("_k"))
    )
    # Huge piles of copies at one tick expand straight from the counts, spread out.
    piles = per_tick.where(F.lit(step != 0) & (F.col("n") - 1 > SPREAD_ABOVE)).select(
        "id", F.col("tick").alias("prev_tick"), "tick", (F.col("n") - 1).alias("_k")
    )
    return expand_rows(pairs, "_k").unionByName(spread_rows(piles, "_k", SPREAD_ABOVE))


def _step_pairs(
    df: DataFrame,
    compat: bool,
    extra: tuple[str, ...] = (),
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Consecutive observations of each id as pairs, before expanding copies.

    Returns one row per distinct ``(id, tick, time, x, y, speed, *extra)`` with its
    multiplicity ``n`` and ``p``, the previous distinct row (null for an id's first),
    plus ``d_prev`` (metres from ``p``) and ``d_self`` (metres between two copies of
    this row: 0, or null/NaN for missing coordinates).
    """
    rows = df.where(F.col("time").isNotNull())
    if compat:
        rows = rows.select(
            number_id("id").alias("id"),
            tick_single("time").alias("tick"),
            "time",
            single("x").alias("x"),
            single("y").alias("y"),
            single("speed").alias("speed"),
            *extra,
        )
    else:
        rows = rows.select("id", tick("time").alias("tick"), "time", "x", "y", "speed", *extra)
    distinct = rows.groupBy("id", *STEP_ORDER, *extra).agg(F.count(F.lit(1)).alias("n"))
    return _walk(distinct, compat, extra, block_seconds)


def _walk(
    distinct: DataFrame, compat: bool = False, extra: tuple[str, ...] = (), block_seconds: int = BLOCK_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Pair each distinct row with the one before it; piles of copies come apart from the rest."""
    block = F.floor(F.col("tick") / block_seconds)
    walked = with_previous(distinct, ["id"], [*STEP_ORDER, *extra], ["tick", "x", "y"], block, prev="p")
    capped = not compat
    walked = walked.select(
        "*",
        haversine_m("y", "x", "p.y", "p.x", capped=capped).alias("d_prev"),
        haversine_m("y", "x", "y", "x", capped=capped).alias("d_self"),
    )
    piles = distinct.where(F.col("n") - 1 > SPREAD_ABOVE).select(
        "*", haversine_m("y", "x", "y", "x", capped=capped).alias("d_self")
    )
    return walked, piles


def _expand(walked_piles, cols, prev_ok, self_ok) -> DataFrame:
    """Turn walked distinct rows into the multiset of step pairs that pass the filters.

    A distinct row pairs once with the previous distinct row (distance ``d_prev``)
    and n-1 times with its own copies (distance ``d_self``); one explode emits both.
    Piles of more than ``SPREAD_ABOVE`` copies expand from the counts instead,
    spread over tasks.
    """
    pairs, piles = walked_piles
    kinds = F.array(
        F.when(
            F.col("p").isNotNull() & prev_ok,
            F.struct(F.col("p.tick").alias("pt"), F.col("d_prev").alias("d"), F.lit(1).cast("long").alias("k")),
        ),
        F.when(
            (F.col("n") > 1) & (F.col("n") - 1 <= SPREAD_ABOVE) & self_ok,
            F.struct(F.col("tick").alias("pt"), F.col("d_self").alias("d"), (F.col("n") - 1).alias("k")),
        ),
    )
    one = pairs.select("*", F.explode(kinds).alias("e")).where(F.col("e").isNotNull())
    small = expand_rows(one.select(*cols(F.col("e.pt"), F.col("e.d")), F.col("e.k").alias("_k")), "_k")
    # Tied to the pile size, the test stays above the aggregate instead of being
    # pushed down to every raw row (which would also stop the shuffle being shared).
    keep = F.when(F.col("n") - 1 > SPREAD_ABOVE, self_ok).otherwise(F.lit(False))
    big = piles.where(keep).select(*cols(F.col("tick"), F.col("d_self")), (F.col("n") - 1).alias("_k"))
    return small.unionByName(spread_rows(big, "_k", SPREAD_ABOVE))


def step_distances(df: DataFrame, compat: bool = False, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Great-circle metres between consecutive observations of each id.

    Returns ``(id, prev_tick, tick, distance_m, speed)``, one row per row after an
    id's first, ordered within the id by tick, then time, x, y, speed (nulls first).
    ``distance_m`` is haversine with lat = y, lon = x on a 6,371 km sphere; a null
    coordinate gives null and exact copies give 0.
    """
    pairs = _step_pairs(df, compat, block_seconds=block_seconds)

    def cols(prev_tick, dist):
        return ["id", prev_tick.alias("prev_tick"), "tick", dist.alias("distance_m"), "speed"]

    return _expand(pairs, cols, F.lit(True), F.lit(True))


def _jump_filters(compat: bool, tolerance: float):
    prev_ok = disagrees("d_prev", "speed", tolerance)
    self_ok = disagrees("d_self", "speed", tolerance)
    if compat:
        # The original job used a zero coordinate to mean "no previous row".
        prev_ok = prev_ok & (F.col("p.x") != 0) & (F.col("p.y") != 0)
        self_ok = self_ok & (F.col("x") != 0) & (F.col("y") != 0)
    return prev_ok, self_ok


def position_jumps(
    df: DataFrame,
    tolerance: float = JUMP_TOLERANCE,
    compat: bool = False,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Steps whose distance disagrees with the reported speed by more than ``tolerance``.

    Returns ``(id, tick, distance_m, speed)`` with the later row's tick and speed.
    The test is strict and two-sided and ignores elapsed time; null or NaN never
    qualifies.  The previous row always advances, so one stray point usually gives
    two rows (out and back).
    """
    return jumps_with_steps(df, tolerance, compat, block_seconds).select("id", "tick", "distance_m", "speed")


def jumps_with_steps(
    df: DataFrame,
    tolerance: float = JUMP_TOLERANCE,
    compat: bool = False,
    block_seconds: int = BLOCK_SECONDS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Position jumps with the step they span: ``(id, prev_tick, tick, distance_m, speed, *extra)``.

    ``extra`` columns of the later row are carried along (for example ``lane``); they
    also break ties between rows equal in tick, time, x, y and speed.
    """
    return _jumps(_step_pairs(df, compat, extra=extra, block_seconds=block_seconds), tolerance, compat, extra)


def jumps_of_counts(distinct: DataFrame, tolerance: float = JUMP_TOLERANCE) -> DataFrame:
    """``position_jumps`` from the count ``n`` of each distinct ``(id, tick, time, x, y, speed)``."""
    return _jumps(_walk(distinct), tolerance).select("id", "tick", "distance_m", "speed")


def _jumps(pairs: tuple[DataFrame, DataFrame], tolerance: float, compat: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    prev_ok, self_ok = _jump_filters(compat, tolerance)

    def cols(prev_tick, dist):
        return ["id", prev_tick.alias("prev_tick"), "tick", dist.alias("distance_m"), "speed", *extra]

    return _expand(pairs, cols, prev_ok, self_ok)


def jumps_across_gaps(
    df: DataFrame, tolerance: float = JUMP_TOLERANCE, step: int = GAP_STEP, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Position jumps flagged ``across_gap`` when the step spans other than ``step`` seconds.

    Jumps over a one-second step are ones elapsed time cannot explain; those across a
    gap are usually just normal driving during missing samples.
    """
    j = jumps_with_steps(df, tolerance, block_seconds=block_seconds)
    return j.withColumn("across_gap", (F.col("tick") - F.col("prev_tick")) != step)


def lane_jump_counts(
    df: DataFrame, place: str = "lane", tolerance: float = JUMP_TOLERANCE, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Jumps per lane of the later observation, with all observations on that lane.

    Returns ``(place, n_jumps, n_obs)`` for lanes with at least one jump; ``n_obs``
    counts every row of the lane, null times included.
    """
    j = jumps_with_steps(df, tolerance, block_seconds=block_seconds, extra=(place,))
    per_lane = j.groupBy(place).agg(F.count(F.lit(1)).alias("n_jumps"))
    # Null lanes must match each other, so join on a null-safe key.
    obs = counts_by(df, place).withColumnRenamed(place, "_p")
    out = per_lane.join(obs, per_lane[place].eqNullSafe(obs["_p"]), "left")
    return out.select(place, "n_jumps", "n_obs")


def gap_length_histogram(df: DataFrame, step: int = GAP_STEP, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Gaps by length: ``(gap_s, n_gaps, n_vehicles)`` with ``gap_s = tick - prev_tick``.

    Separates repeated ticks (0, from copies and sub-second sampling), short runs of
    missing samples and long outages.  Vehicles are counted exactly, by grouping on
    (length, id) before counting, so no id set is gathered in one place.
    """
    gaps = time_gaps(df, step, block_seconds=block_seconds).select(
        (F.col("tick") - F.col("prev_tick")).alias("gap_s"), "id"
    )
    per_vehicle = gaps.groupBy("gap_s", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy("gap_s").agg(
        F.sum("n").cast("long").alias("n_gaps"), F.count(F.lit(1)).alias("n_vehicles")
    )


def duplicate_samples(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each (id, tick) held by two or more rows: ``(id, tick, n_rows, n_versions)``.

    ``n_versions`` counts distinct rows over all columns (null equals null, NaN equals
    NaN); 1 means exact copies only.  Copies are collapsed by a first, partially
    aggregated grouping on every column, so a hot sample never reaches one task whole.
    """
    cols = list(columns or df.columns)
    rows = with_tick(df.where(F.col("time").isNotNull()))
    versions = rows.groupBy("id", "tick", *[c for c in cols if c != "id"]).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id", "tick")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def step_distance_quantiles(
    df: DataFrame,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10000,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Approximate quantiles of per-step distance: ``(p, distance_m, n_pairs)``.

    Uses Spark's mergeable quantile sketch, so the population is never sorted or
    gathered; ``accuracy`` 10000 keeps each answer's rank within n/10000 of p*n.
    ``n_pairs`` is the exact number of finite distances.
    """
    d = step_distances(df, block_seconds=block_seconds).select("distance_m")
    d = d.where(F.col("distance_m").isNotNull() & ~F.isnan("distance_m"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = d.agg(
        F.percentile_approx("distance_m", probs, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    return agg.select(
        F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("distance_m"))).alias("z"), "n_pairs"
    ).select(F.col("z.p").alias("p"), F.col("z.distance_m").alias("distance_m"), "n_pairs")


def vehicle_summary(
    df: DataFrame,
    place: str = "lane",
    min_count: int = STUCK_MIN_COUNT,
    step: int = GAP_STEP,
    tolerance: float = JUMP_TOLERANCE,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """One audit row per id with a timed row.

    ``(id, n_obs, first_tick, last_tick, n_gaps, n_jumps, n_stuck_spots)``.  A single
    walk over each id's distinct rows feeds every count: the walk is ordered by tick
    first, so its neighbouring ticks are exactly the gap pairs, and copies count
    n-1 repeats without being expanded.  Only the stuck spots need their own
    aggregate (they key on the lane).
    """
    walked, _ = _step_pairs(df, False, block_seconds=block_seconds)
    prev_ok, self_ok = _jump_filters(False, tolerance)
    has_prev = F.col("p").isNotNull()
    copies = F.col("n") - 1
    gaps = F.when(has_prev & ((F.col("tick") - F.col("p.tick")) != step), 1).otherwise(0)
    if step != 0:
        gaps = gaps + copies
    jumps = F.when(has_prev & prev_ok, 1).otherwise(0) + F.when(self_ok, copies).otherwise(0)
    base = walked.groupBy("id").agg(
        F.sum("n").alias("n_obs"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.sum(gaps).alias("n_gaps"),
        F.sum(jumps).alias("n_jumps"),
    )
    stuck = stuck_spots(df, place, min_count).groupBy("id").agg(F.count(F.lit(1)).alias("n_stuck_spots"))
    out = base.join(stuck, base["id"].eqNullSafe(stuck["id"]), "left")
    return out.select(
        base["id"],
        "n_obs",
        "first_tick",
        "last_tick",
        F.col("n_gaps").cast("long").alias("n_gaps"),
        F.col("n_jumps").cast("long").alias("n_jumps"),
        F.coalesce("n_stuck_spots", F.lit(0)).cast("long").alias("n_stuck_spots"),
    )
