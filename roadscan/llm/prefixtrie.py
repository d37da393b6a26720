"""Conversations that begin alike, as a trie of their turns.

A node stands for one sequence of first turns; the conversations that start with it are
its members.  Training on a trie reads every shared beginning once.

Turns are grouped by fixed-length blocks first.  A block is named by a 128-bit
fingerprint of everything up to its end, so equal names mean equal beginnings, and
conversations are counted per block, not per turn.  Only where several different blocks
follow the same beginning can a boundary lie inside a block; only there the turns of the
different blocks (not of all conversations) are grouped one by one.

Every node belongs to its smallest member.  A conversation's own nodes are the last ones
of its path, so what a subtree holds is a sum over paths of running totals, and no step
walks the trie level by level or holds a node's members together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadscan.plans.workspace import fresh_path, materialize

#: Turns in a block.
BLOCK_TURNS = 4

_NODE = "struct<depth:long,a:long,b:long>"


def number(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, n_bytes``: turns counted from 1, a digest for role and text.

    Turns are ordered by ``turn`` (null first); equal ones by role, then text.  A null
    role or text is empty.  Repeated rows are turns of their own.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.select("conv_id", "turn", role, text).select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("turn"),
        F.unhex(F.md5(content)).alias("digest"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )


def nodes(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every node of the trie over numbered turns (see ``number``).

    ``conversations`` (``conv_id``) adds conversations without turns; they end at the
    root.  Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``: a node is known by its smallest member and its depth.
    ``saved_tokens`` adds up, over the node's subtree, the bytes of each last text times
    the members beyond the first; ``ends_sha256`` is a digest of the members that end at
    the node.  Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    keep = lambda df, name: materialize(df, fresh_path(spark, f"trie-{name}"))
    blocks = keep(_blocks(turns, conversations, block_turns), "blocks")
    classes = keep(_endings(blocks), "endings")
    # Of equal conversations the first stands for all, with their number as its weight.
    ends = classes.select("conv_id", "weight", F.col("node").alias("last"))
    paths = keep(blocks.join(ends, "conv_id"), "paths")
    steps = keep(_steps(paths), "steps")

    # What conversations own beyond a block that another one owns.
    totals = steps.groupBy("conv_id").agg(F.max("saved_all").alias("s"), F.max("leaves_all").alias("l"))
    beyond = paths.select("conv_id", "end").join(totals, "conv_id").groupBy("end").agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    steps = steps.join(beyond, "end").select(
        "conv_id", "node", "parent", "n_convs", "head", "inner", "splits", "hangs",
        (F.col("saved") + F.col("s") - F.col("saved_all")).alias("saved_tokens"),
        (F.col("leaves") + F.col("l") - F.col("leaves_all")).alias("n_leaves"),
    )
    steps = keep(steps, "sums")

    # Inside a block without siblings every node has one child and no endings.
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    inner = steps.where("inner").select("*", F.lit(1).cast("long").alias("n_children"), nothing.alias("ends_sha256"))
    outer = steps.where(~F.col("inner"))
    shared = outer.where("splits").groupBy("node").agg(F.sum("saved_tokens").alias("saved"), F.sum("n_leaves").alias("leaves"))
    children = steps.where("hangs").groupBy(F.col("parent").alias("node"))
    outer = (
        outer.where(F.col("n_convs").isNotNull())
        .join(shared, "node", "left")
        .join(children.agg(F.count("*").alias("n_children")), "node", "left")
        .join(classes.select("node", "ends_sha256"), "node", "left")
        .withColumn("saved_tokens", F.coalesce("saved", "saved_tokens"))
        .withColumn("n_leaves", F.coalesce("leaves", "n_leaves"))
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    )
    every = keep(outer.select(inner.columns).unionByName(inner), "nodes")

    # A conversation's first own node hangs below another one's; the others below its own.
    owners = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    heads = every.where("head").join(owners, "parent", "left")
    rest = every.where(~F.col("head")).withColumn("parent_conv_id", F.col("conv_id"))
    return heads.unionByName(rest).select(
        "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def _blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> DataFrame:
    """``conv_id, start, end, steps``: each conversation's turns in blocks, the root in its own."""
    # The root is a step before the first turn.
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).distinct()
    root = ids.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in turns.select("turn", "digest").dtypes), F.lit(0).cast("long").alias("n_bytes"))
    rows = turns.select("conv_id", "turn", "digest", "n_bytes").withColumn("root", F.lit(0)).unionByName(root.withColumn("root", F.lit(-1)))
    order = Window.partitionBy("conv_id").orderBy("root", "turn", "digest")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long") - 1)

    def mark(seed: int) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "digest")).otherwise(F.lit(0).cast("long"))

    # Marks of place and turn are combined by exclusive or, which a running window can do.
    rows = rows.withColumns({"a": mark(1), "b": mark(2)})
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    a, b = F.bit_xor("a").over(upto), F.bit_xor("b").over(upto)
    rows = rows.select("conv_id", "depth", "n_bytes", "a", "b", a.alias("to_a"), b.alias("to_b"))
    parent = F.struct(
        (F.col("depth") - 1).alias("depth"),
        F.col("to_a").bitwiseXOR(F.col("a")).alias("a"),
        F.col("to_b").bitwiseXOR(F.col("b")).alias("b"),
    )
    step = F.struct(
        F.struct("depth", F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("node"),
        F.when(F.col("depth") > 0, parent).alias("parent"),
        "n_bytes",
    )
    block = F.floor((F.col("depth") - 1) / block_turns)
    grouped = rows.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return grouped.select(
        "conv_id", F.element_at("steps", 1)["parent"].alias("start"), F.element_at("steps", -1)["node"].alias("end"), "steps"
    )


def _endings(blocks: DataFrame) -> DataFrame:
    """``node, conv_id, weight, ends_sha256`` of every node where conversations end.

    A digest of a list has to see it in order, so each node's members stream through one
    task, sorted by Spark; only the digest's state is held.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, n, state = None, 0, 0, None
        for batch in batches:
            parts = [batch["node"].field(i).to_numpy() for i in range(3)]
            ids = batch["conv_id"].to_numpy()
            new = np.any([p[1:] != p[:-1] for p in parts], axis=0)
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(ids)]
            done = []
            for at, stop in zip(cuts[:-1], cuts[1:], strict=True):
                here = tuple(int(p[at]) for p in parts) if len(ids) else key
                members = ids[at:stop].tolist()
                if here != key:
                    if key is not None:
                        done.append((key, first, n, state.hexdigest()))
                    key, first, n, state = here, members[0], 0, hashlib.sha256()
                state.update(("," * (n > 0) + ",".join(map(str, members))).encode() if members else b"")
                n += len(members)
            yield _rows(done)
        if key is not None:
            yield _rows([(key, first, n, state.hexdigest())])

    last = blocks.groupBy("conv_id").agg(F.max("end").alias("node"))
    ordered = last.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
    return ordered.mapInArrow(hashed, f"node {_NODE}, conv_id long, weight long, ends_sha256 string")


def _rows(done: list[tuple]) -> pa.RecordBatch:
    keys = np.array([d[0] for d in done], np.int64).reshape(-1, 3)
    node = pa.StructArray.from_arrays([pa.array(keys[:, i]) for i in range(3)], ["depth", "a", "b"])
    rest = [pa.array([d[i] for d in done], kind) for i, kind in ((1, pa.int64()), (2, pa.int64()), (3, pa.string()))]
    return pa.record_batch([node, *rest], names=["node", "conv_id", "weight", "ends_sha256"])


def _steps(paths: DataFrame) -> DataFrame:
    """The turns of every different block, with the sums over its first conversation's own nodes.

    ``n_convs`` is null for a node that another conversation owns.
    """
    groups = paths.groupBy("start", "end").agg(F.sum("weight").alias("n"), F.min("conv_id").alias("conv_id"))
    siblings = groups.groupBy("start").agg(F.count("*").alias("count"), F.min("end").alias("end"))
    alone = siblings.where("count = 1").select("end", F.lit(True).alias("alone"))
    groups = groups.join(alone, "end", "left").select("end", "conv_id", "n", F.col("alone").isNull().alias("splits"))
    steps = paths.join(groups, ["end", "conv_id"]).select(
        "conv_id", "weight", "last", "start", "end", "n", "splits", F.inline("steps")
    )

    # Different blocks after one beginning: group their turns. A node's row and its
    # smallest member's step pair up one to one, whatever the number of members.
    shared = steps.where("splits").groupBy("node").agg(F.sum("n").alias("members"), F.min("conv_id").alias("conv_id"))
    split = steps.where("splits").join(shared, ["node", "conv_id"], "left")
    whole = steps.where(~F.col("splits")).withColumn("members", F.col("n"))
    steps = split.unionByName(whole)

    mine = F.col("members").isNotNull()
    saved = F.when(mine, (F.col("members") - 1) * F.col("n_bytes")).otherwise(0)
    leaf = (mine & (F.col("node") == F.col("last")) & (F.col("members") == F.col("weight"))).cast("long")
    every = Window.partitionBy("conv_id")
    below = every.orderBy(F.desc("node.depth")).rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumns({"own_saved": saved, "own_leaf": leaf}).select(
        "conv_id", "end", "node", "parent", "splits",
        F.col("members").alias("n_convs"),
        (~F.col("splits") & (F.col("node") != F.col("end"))).alias("inner"),
        (mine & (F.col("splits") | (F.col("parent") == F.col("start"))) & F.col("parent").isNotNull()).alias("hangs"),
        (F.col("node.depth") == F.min(F.when(mine, F.col("node.depth"))).over(every)).alias("head"),
        F.sum("own_saved").over(below).alias("saved"),
        F.sum("own_leaf").over(below).alias("leaves"),
        F.sum("own_saved").over(every).alias("saved_all"),
        F.sum("own_leaf").over(every).alias("leaves_all"),
    )
