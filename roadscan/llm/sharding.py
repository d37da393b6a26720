"""Balanced label propagation: linked documents share shards, shards stay even.

Documents carry links (any key that several documents share, such as their exact
text).  The few groups of linked documents that are large beside a shard are placed
first, each on as few shards as its bytes need.  Every other group then moves to the
shard that holds most of it, as far as that shard has room; those left out ask again,
until none can move.  Groups without a neighbour on an open shard, and documents
without links, then fill the shards up to equal sizes, the large ones first.

Only a bounded number of rows reaches the driver: one per shard, and one per large
group.  Everything else is joins and aggregates over narrow rows without texts.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadscan.plans.workspace import fresh_path, materialize

SHARDS = 24

#: A document's size is its text's bytes and this many for its id.
ROW_BYTES = 8

#: Running totals are taken in this many hashed parts, which are then added up.
PARTS = 1024

#: A group of linked documents with this share of a shard's bytes or rows is large.
LARGE = 1 / 200

#: A shard may exceed its quota by this share to keep a large group whole.
SLACK = 1 / 200

#: Documents fill the shards in these classes: smallest size as a share of a shard.
CLASSES = (1 / 50, 1 / 1000, 0.0)


def _before(df: DataFrame, value: Column, within: list[str], key: str = "doc_id") -> DataFrame:
    """``df`` with ``before``: the total of ``value`` over the rows ahead in its group.

    Rows are ordered by a hashed part, then by ``key``.  Each part runs on its own and
    starts from the total of the parts ahead of it.
    """
    part = F.pmod(F.xxhash64(F.lit(7), key), F.lit(PARTS)).cast("int")
    df = df.withColumn("part", part).withColumn("value", value)
    totals = df.groupBy(*within, "part").agg(F.sum("value").alias("total"))
    ahead = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*within, "part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*within, "part").orderBy(key, "size").rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("own", F.coalesce(F.sum("value").over(inside), F.lit(0)))
    return own.join(totals, [*within, "part"]).withColumn("before", F.col("start") + F.col("own")).drop("part", "value", "start", "own")


def _loads(df: DataFrame, shards: int) -> list[int]:
    got = {r[0]: r[1] for r in df.groupBy("shard").agg(F.sum("size")).collect()}
    return [got.get(s, 0) for s in range(shards)]


def _added(loads: list[float], df: DataFrame) -> list[float]:
    return [a + b for a, b in zip(loads, _loads(df, len(loads)), strict=True)]


def _lookup(values: list[float], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), at + 1)


def _groups(nodes: DataFrame) -> DataFrame:
    """``link, size, n, homes`` of every shared link; ``homes`` has its bytes on each shard."""
    tally = nodes.where("link is not null").groupBy("link", "shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    homes = F.collect_list(F.struct("bytes", "shard")).alias("homes")
    return tally.groupBy("link").agg(F.sum("bytes").alias("size"), F.sum("n").alias("n"), homes).where("n > 1")


def _pack(sizes: list[int], quota: float, shards: int) -> list[list[tuple[int, float]]]:
    """``(shard, bytes)`` parts of each group, for sizes in falling order.

    A group goes whole to the emptiest shard.  If that has no room for it, it fills the
    emptiest shards one after the other, which are then as few as can hold it.
    """
    room, placed = [quota] * shards, []
    for left in sizes:
        parts = []
        while left > 0:
            at = max(range(shards), key=room.__getitem__)
            # Rounding may leave a last group without any room: it stays whole.
            taken = left if left <= room[at] + SLACK * quota or room[at] <= 0 else room[at]
            room[at] -= taken
            left -= taken
            parts.append((at, taken))
        placed.append(parts)
    return placed


def _place_large(nodes: DataFrame, large: DataFrame, quota: float, shards: int) -> tuple[DataFrame, DataFrame]:
    """The documents of the large groups with their shard, and all other documents."""
    rows = sorted(large.select("link", "size").collect(), key=lambda r: (-r["size"], r["link"]))
    plan = [
        {"large": r["link"], "shards": [s for s, _ in parts], "bounds": list(accumulate(b for _, b in parts))[:-1]}
        for r, parts in zip(rows, _pack([r["size"] for r in rows], quota, shards), strict=True)
    ]
    kind = f"array<struct<large:{large.schema['link'].dataType.simpleString()},shards:array<int>,bounds:array<double>>>"
    table = nodes.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), kind)))
    found = nodes.drop("shard").join(F.broadcast(table), F.col("link") == F.col("large"), "left")
    found = materialize(found, fresh_path(nodes.sparkSession, "shard-large"))
    middle = F.col("before") + F.col("size") / 2
    shard = F.get("shards", F.size(F.filter("bounds", lambda b: b <= middle)))
    inside = _before(found.where("large is not null"), F.col("size"), ["link"]).withColumn("shard", shard)
    extra = ("large", "shards", "bounds")
    return inside.drop("before", *extra), found.where("large is null").drop(*extra)


def _propagate(groups: DataFrame, loads: list[float], quota: float, seed: int) -> DataFrame:
    """One round: ``groups`` with the ``shard`` that each can move to, null for the others.

    A group asks for the shard with most of its bytes among those with room for all of
    it.  Ties are drawn, with chances in proportion to the room.
    """
    room = [max(0.0, quota - x) for x in loads]
    draw = lambda s: (F.pmod(F.xxhash64(F.lit(seed), "link", s), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    fits = F.filter("homes", lambda h: _lookup(room, h["shard"]) >= F.col("size"))
    ranked = F.transform(
        fits, lambda h: F.struct(h["bytes"].alias("bytes"), (F.log(draw(h["shard"])) / _lookup(room, h["shard"])).alias("lot"), h["shard"].alias("shard"))
    )
    asked = groups.withColumn("target", F.array_max(ranked)["shard"])
    moving = _before(asked.where("target is not null"), F.col("size"), ["target"], "link")
    moves = F.col("before") + F.col("size") <= _lookup(room, F.col("target"))
    moved = moving.withColumn("shard", F.when(moves, F.col("target"))).drop("before", "target")
    stuck = asked.where("target is null").withColumn("shard", F.lit(None).cast("int")).drop("target")
    return materialize(moved.unionByName(stuck), fresh_path(groups.sparkSession, "shard-round"))


def _fill(loads: list[float], total: float) -> list[float]:
    """How much of ``total`` each shard takes so that loads end as even as they can."""
    low, order = 0.0, sorted(loads)
    for k, load in enumerate(order, 1):
        low = (total + sum(order[:k])) / k
        if k == len(order) or low <= order[k]:
            break
    return [max(0.0, low - x) for x in loads]


def _deal(units: DataFrame, loads: list[float], quota: float, key: str) -> tuple[list[DataFrame], list[float]]:
    """``units`` with a ``shard`` each so that loads end even, and the new loads."""
    dealt, above, size = [], None, F.col("size")
    for share in CLASSES:
        chosen = units.where(size >= share * quota if above is None else (size >= share * quota) & (size < above))
        above = share * quota
        total = chosen.agg(F.sum("size")).first()[0]
        if total is None:
            continue
        bounds = list(accumulate(_fill(loads, total)))[:-1]
        middle = F.col("before") + size / 2
        shard = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= middle)) if bounds else F.lit(0)
        placed = _before(chosen, size, [], key).withColumn("shard", shard.cast("int")).drop("before")
        dealt.append(materialize(placed, fresh_path(units.sparkSession, "shard-dealt")))
        loads = _added(loads, dealt[-1])
    return dealt, loads


def _settle(groups: DataFrame, loads: list[float], quota: float, seed: int) -> tuple[DataFrame, list[float]]:
    """``link, shard`` of every group, each whole on one shard, and the new loads."""
    settled, waiting = [], groups
    while True:
        asked = _propagate(waiting, loads, quota, seed + len(settled))
        settled.append(asked.where("shard is not null"))
        waiting = asked.where("shard is null").drop("shard")
        after = _added(loads, settled[-1])
        if after == loads or waiting.isEmpty():
            break
        loads = after
    dealt, loads = _deal(waiting, after, quota, "link")
    return reduce(DataFrame.unionByName, settled + dealt).select(F.col("link").alias("l"), "shard"), loads


def assign(nodes: DataFrame, shards: int = SHARDS, seed: int = 5) -> DataFrame:
    """Give every node a ``shard`` and a ``slot``, gapless from 0 in its shard.

    ``nodes`` has ``doc_id, size, link`` and any other columns, which stay as they are; ones
    named ``shard`` or ``slot`` are replaced.  A null or unshared ``link`` links nothing.
    Equal rows are separate nodes.
    """
    spark = nodes.sparkSession
    # Carried as one column, so that their names never meet those used here.
    extra = [c for c in nodes.columns if c not in ("doc_id", "size", "link", "shard", "slot")]
    nodes = nodes.select("doc_id", "size", "link", F.struct(*extra or [F.lit(0)]).alias("carried"))
    start = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).cast("int")
    nodes = materialize(nodes.withColumn("shard", start), fresh_path(spark, "shard-start"))
    total, rows = nodes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    quota = total / shards

    groups = materialize(_groups(nodes), fresh_path(spark, "shard-groups"))
    large = (F.col("size") >= LARGE * quota) | (F.col("n") >= LARGE * rows / shards)
    done, others = _place_large(nodes, groups.where(large), quota, shards)
    done = materialize(done, fresh_path(spark, "shard-linked"))
    homes, loads = _settle(groups.where(~large), _loads(done, shards), quota, seed)
    others = materialize(others.join(homes, F.col("link") == F.col("l"), "left").drop("l"), fresh_path(spark, "shard-others"))
    dealt, _ = _deal(others.where("shard is null").drop("shard"), loads, quota, "doc_id")
    done = reduce(DataFrame.unionByName, [done, others.where("shard is not null"), *dealt])
    placed = _before(done, F.lit(1).cast("long"), ["shard"]).withColumn("slot", F.col("before").cast("long"))
    return placed.select("doc_id", "size", "link", *[F.col("carried")[c].alias(c) for c in extra], "shard", "slot")


def text_nodes(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, link``: documents of equal text are linked (null as empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    return docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(F.md5(text)).alias("link"))


def shard(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document, sizes in bytes near equal."""
    return assign(text_nodes(docs)).drop("link")
