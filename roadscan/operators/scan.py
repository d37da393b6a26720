"""Ordered scans that stay parallel when one key holds most of the data.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  Trace files and vehicle tracks can be arbitrarily long, so the scans here
split each key into *blocks* of its ordering column and run in two levels:

1. inside a block, an ordinary window (bounded by the block size);
2. across blocks, a window over one summary row per block (the block count per key
   is the data size divided by the block width, small by construction);

then join the block's carry-in back.  The large side is shuffled once on
``(key, block)``; each block's last row is read off the same window, so the extra
work is a shuffle of one summary row per block.  ``block`` may name a column the
caller already partitioned by, in which case no further shuffle is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_blk"


def _with_block(df: DataFrame, block: Column | str) -> tuple[DataFrame, str]:
    # The window on (key, block) adds the one shuffle it needs, or reuses the
    # caller's partitioning when ``block`` names an existing column.  The block is
    # made non-nullable so that the join adds no not-null filter of its own, which
    # would make the two uses of the window differ and stop the shuffle being shared.
    if isinstance(block, str):
        return df, block
    return df.withColumn(_BLOCK, F.coalesce(block.cast("long"), F.lit(0).cast("long"))), _BLOCK


def _keyed(df: DataFrame, by: Sequence[str], null_safe: bool) -> tuple[DataFrame, list[str]]:
    """Key columns for the scan: ``by`` itself, or a non-null struct per key column.

    A struct holding a null is itself non-null and equal to another such struct, so
    null keys still join to their carry-in through a plain equi-join; the window,
    the join and the shuffle then all use the same columns, and the large side is
    shuffled only once even when the carry table is too big to broadcast.
    """
    if not null_safe:
        return df, list(by)
    names = [f"_k{i}" for i in range(len(by))]
    return df.select("*", *[F.struct(F.col(c)).alias(n) for c, n in zip(by, names)]), names


def running_max(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    block: Column | str,
    suffix: str = "_upto",
    null_safe: bool = True,
) -> DataFrame:
    """Add ``<value><suffix>``: the max of each value over rows at or before this one.

    Rows are ordered by ``order`` within ``by`` (a total order).  ``block`` must be
    non-decreasing in that order (typically ``floor(position / width)``).  Values may
    be structs, which compare field by field with nulls lowest; nulls are skipped, so
    a running max of ``struct(position, payload)`` is a forward fill of the last
    non-null payload.  With ``null_safe=False`` the ``by`` columns must not be null,
    and a caller partitioning on ``(by, block)`` is reused as is.
    """
    shuffled, blk = _with_block(df, block)
    shuffled, kcols = _keyed(shuffled, by, null_safe)
    keys = [*kcols, blk]

    ordered = Window.partitionBy(*keys).orderBy(*order)
    inside = ordered.rowsBetween(Window.unboundedPreceding, 0)
    local = shuffled.select(
        "*",
        *[F.max(v).over(inside).alias(f"_loc_{v}") for v in values],
        F.lead(F.lit(1)).over(ordered).isNull().alias("_last"),
    )
    # The running value at a block's last row is the block's max.
    tails = local.where("_last").select(*keys, *[F.col(f"_loc_{v}").alias(f"_sum_{v}") for v in values])
    before = Window.partitionBy(*kcols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, *[F.max(f"_sum_{v}").over(before).alias(f"_in_{v}") for v in values])

    out = local.join(carry, keys, "left")
    filled = [F.greatest(F.col(f"_loc_{v}"), F.col(f"_in_{v}")).alias(f"{v}{suffix}") for v in values]
    drop = {"_last", *(f"_loc_{v}" for v in values), *(f"_in_{v}" for v in values)}
    if null_safe:
        drop.update(kcols)
    if not isinstance(block, str):
        drop.add(blk)
    return out.select(*[c for c in out.columns if c not in drop], *filled)


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    block: Column | str,
    prev: str = "prev",
    null_safe: bool = True,
) -> DataFrame:
    """Add struct column ``prev``: the ``carry`` columns of the previous row.

    The previous row is taken within ``by`` in ascending ``order`` with nulls first
    (NaN sorts above every number); the first row of each key gets null.  ``order``
    must be a total order within a key (callers pre-aggregate exact ties), and
    ``block`` must be non-decreasing in it.
    """
    shuffled, blk = _with_block(df, block)
    shuffled, kcols = _keyed(shuffled, by, null_safe)
    keys = [*kcols, blk]

    inside = Window.partitionBy(*keys).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    # Plain columns, not a struct: a struct would be built before the shuffle, for this use only.
    before_it = F.struct(*[F.lag(c).over(inside).alias(c) for c in carry])
    local = shuffled.select(
        "*",
        F.when(F.lag(F.lit(1)).over(inside).isNotNull(), before_it).alias("_lag"),
        F.lead(F.lit(1)).over(inside).isNull().alias("_last"),
    )
    # Each block's last row, read off the same window: no extra scan or aggregate.
    # The tail keeps every input column, so both uses of the window read the same
    # columns and Spark can reuse one shuffle for them.
    everything = F.struct(*[F.col(c) for c in df.columns])
    tails = local.where("_last").select(*keys, everything.alias("_all"))
    before = Window.partitionBy(*kcols).orderBy(blk)
    carry_in = tails.select(*keys, F.lag("_all").over(before).alias("_in_all")).select(
        *keys, F.when(F.col("_in_all").isNotNull(), F.struct(*[F.col(f"_in_all.{c}").alias(c) for c in carry])).alias("_in")
    )

    out = local.join(carry_in, keys, "left")
    out = out.withColumn(prev, F.coalesce(F.col("_lag"), F.col("_in")))
    out = out.drop("_lag", "_in", "_last", *(kcols if null_safe else []))
    return out if isinstance(block, str) else out.drop(blk)


def expand_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times in place (for counts known to be moderate)."""
    n = F.col(count)
    return df.where(n > 0).withColumn("_r", F.explode(F.array_repeat(F.lit(0), n.cast("int")))).drop("_r", count)


def spread_rows(df: DataFrame, count: str, chunk: int = 1 << 20) -> DataFrame:
    """Repeat each row ``count`` times, splitting large counts over many tasks.

    Each row becomes chunk-sized pieces that a shuffle spreads over tasks before they
    expand, so one huge group of copies never expands inside a single task.
    """
    n = F.col(count)
    key = [c for c in df.columns if c != count][:1]
    pieces = df.where(n > 0).withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    spread = pieces.repartition("_c", *key)
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_c") * chunk)
    return spread.withColumn("_r", F.explode(F.array_repeat(F.lit(0), size.cast("int")))).drop("_r", "_c", count)


def replicate_rows(df: DataFrame, count: str, chunk: int = 1 << 20) -> DataFrame:
    """Repeat each row ``count`` times (rows with count <= 0 vanish).

    Counts up to ``chunk`` expand in place; larger ones go through ``spread_rows``.
    """
    n = F.col(count)
    return expand_rows(df.where(n <= chunk), count).unionByName(spread_rows(df.where(n > chunk), count, chunk))
