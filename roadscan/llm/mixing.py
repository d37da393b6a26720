"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies each of its
documents should get on average.  The whole part is taken as it is; the
fractional parts are rounded together.  Two documents are paired and mass moves
between them at random until one of them is settled at 0 or 1 copy; the other
goes on.  Mass is copies times size, so the words a source gives stay at their
target up to one document, while each document keeps its expected copies.

Pairing runs as a reduction tree: blocks of documents fold in parallel, each
leaves at most one unsettled document, and these meet in the blocks of the next
level.  All random choices are hashes of ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadscan.llm.exprs import word_count
from roadscan.plans.workspace import fresh_path, materialize

#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)

#: No source gives more than this many times its size.
MOST_COPIES = 3

#: Expected number of documents folded in one block of the reduction tree.
BLOCK = 128


def targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` for documents with ``source`` and ``size``.

    Sources in code point order (null last) weigh ``WEIGHTS``, repeating, and share
    the size of the whole corpus.  A target stops at ``MOST_COPIES`` times its
    source's size and the excess is shared by the others by weight.  The window runs
    over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    index = (F.row_number().over(order) - 1) % len(WEIGHTS)
    weighed = per.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), index + 1).cast("double"))
    # Sources reach their caps in the order of cap / weight.  Source k is capped if the
    # share per weight, were all before it capped, still exceeds its own ratio.
    cap = (MOST_COPIES * F.col("source_size")).cast("double")
    ranked = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shares = weighed.withColumn("share", share).withColumn("capped", F.col("share") * F.col("weight") >= cap)
    level = F.max(F.when(~F.col("capped"), F.col("share"))).over(everything)
    return shares.select(
        "source",
        "source_size",
        F.when(F.col("capped"), cap).otherwise(level * F.col("weight")).alias("target"),
    )


def _chance(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / float(1 << 52)


def _pair(a: Column, b: Column, seed: int) -> Column:
    """Move mass between units ``a`` and ``b`` until one is settled.

    Gives ``(done, rest)``; ``rest`` may be settled too, and then settles the next
    pairing without moving anything.
    """
    up = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])  # a gains, b loses
    down = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    rise = _chance(seed, a["key"], b["key"]) * (up + down) < down

    def unit(x: Column, p: Column) -> Column:
        inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        return F.struct(x["key"].alias("key"), x["size"].alias("size"), inside.alias("p"))

    a_full = (1 - a["p"]) * a["size"] <= b["p"] * b["size"]
    a_empty = a["p"] * a["size"] <= (1 - b["p"]) * b["size"]
    one, zero = F.lit(1.0), F.lit(0.0)

    def both(done: Column, rest: Column) -> Column:
        return F.struct(done.alias("done"), rest.alias("rest"))

    return (
        F.when(rise & a_full, both(unit(a, one), unit(b, b["p"] - up / b["size"])))
        .when(rise, both(unit(b, zero), unit(a, a["p"] + up / a["size"])))
        .when(a_empty, both(unit(a, zero), unit(b, b["p"] + down / b["size"])))
        .otherwise(both(unit(b, one), unit(a, a["p"] - down / a["size"])))
    )


def _fold(units: DataFrame, blocks: Column, seed: int) -> DataFrame:
    """Fold each block to at most one open unit: ``source, key, size, p, open``."""
    unit = F.struct("key", "size", "p")
    gathered = (
        units.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key", "size"), blocks))
        .groupBy("source", "block")
        .agg(F.sort_array(F.collect_list(unit)).alias("units"))
    )
    kind = "struct<key:bigint,size:bigint,p:double>"
    first = F.struct(F.element_at("units", 1).alias("rest"), F.expr(f"cast(array() as array<{kind}>)").alias("done"))

    def step(acc: Column, x: Column) -> Column:
        moved = F.transform(F.array(_pair(acc["rest"], x, seed)), lambda m: F.struct(
            m["rest"].alias("rest"), F.concat(acc["done"], F.array(m["done"])).alias("done")))
        return F.element_at(moved, 1)

    folded = gathered.select("source", F.aggregate(F.slice("units", 2, F.size("units")), first, step).alias("f"))
    settled = folded.select("source", F.concat("f.done", F.array("f.rest")).alias("all"))
    return settled.select("source", F.inline("all")).withColumn("open", (F.col("p") > 0) & (F.col("p") < 1))


def copies(sizes: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``doc_id, source, size``; the result adds ``source_size, target,
    copies``.  Documents without words are never taken.  Equal rows are separate
    documents with the same copies.  A null source is a source of its own.
    """
    spark = sizes.sparkSession
    goal = targets(sizes).withColumnRenamed("source", "of")
    ratio = F.least(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)), F.lit(float(MOST_COPIES)))
    wanted = sizes.join(goal, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    wanted = materialize(
        wanted.withColumn("whole", F.floor(ratio))
        .withColumn("p", ratio - F.col("whole"))
        .withColumn("key", F.xxhash64("doc_id", F.lit(seed))),
        fresh_path(spark, "mix-wanted"),
    )
    todo = wanted.where((F.col("p") > 0) & (F.col("size") > 0)).select("source", "key", "size", "p").distinct()
    largest = todo.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = None, 0
    while largest:
        blocks = max(1, -(-largest // BLOCK))
        level += 1
        done = materialize(_fold(todo, F.lit(blocks), seed + level), fresh_path(spark, "mix-level"))
        closed = done.where(~F.col("open"))
        todo = done.where("open").select("source", "key", "size", "p")
        settled = closed if settled is None else settled.unionByName(closed)
        if blocks == 1:
            # One unit per source is left: the nearer side keeps the source closest to its target.
            last = todo.withColumn("p", (F.col("p") >= 0.5).cast("double"))
            settled = settled.unionByName(last.withColumn("open", F.lit(False)))
            break
        largest = blocks
    if settled is None:
        return wanted.withColumn("copies", F.when(F.col("size") > 0, F.col("whole")).otherwise(0)).drop("whole", "p", "key")
    chosen = settled.where("p = 1").select(F.col("key").alias("k"), F.col("size").alias("s"), F.col("source").alias("f"))
    extra = (F.col("key") == F.col("k")) & (F.col("size") == F.col("s")) & F.col("source").eqNullSafe(F.col("f"))
    joined = wanted.join(chosen, extra, "left")
    taken = F.when(F.col("size") > 0, F.col("whole") + F.col("k").isNotNull().cast("long")).otherwise(0)
    return joined.select(*sizes.columns, "source_size", "target", taken.cast("long").alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` with the number of words as size (0 for null)."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    spark = docs.sparkSession
    sizes = materialize(sized(docs), fresh_path(spark, "mix-sizes"))
    plan = copies(sizes).where("copies > 0").select(F.col("doc_id").alias("_mix_id"), F.col("copies").alias("_mix_copies")).distinct()
    joined = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_mix_id")))
    repeated = joined.withColumn("_mix_copies", F.explode(F.sequence(F.lit(1), F.col("_mix_copies").cast("int"))))
    return repeated.select(docs.columns)
