"""Exact Jaccard links between documents over their word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of
0.75 or more.  Documents with equal sets form one class, and classes are compared:

1. Two linked sets share one of their rarest shingles, whatever the order of rarity is,
   as long as all use the same.  Shingles are ordered by a counting table of fixed size
   over the whole corpus, so common passages come last.  Classes that share such a
   shingle, and whose sizes and places of it allow a link, fall into one group.
2. A group's classes, ordered by set size, are cut into bands of bounded total size.
   Two bands whose sizes can link at all meet in a tile.
3. Tiles first hold hashed bitmaps only, which bound each overlap from above and split
   the groups further.  Tiles of what is left intersect the sorted sets themselves.
   Pairs already connected are not looked at again, so a tile returns a spanning forest
   of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadscan.llm import tokens
from roadscan.llm.components import components
from roadscan.plans.workspace import fresh_path, materialize

WIDTH = 5
#: Similarity as a fraction, to compare in whole numbers.
NUMERATOR, DENOMINATOR = 3, 4

#: Slots of the counting table (a power of 2), and the pieces it is summed in.
SLOTS = 1 << 22
PIECES = 64
#: Tasks' tables added up at once.
TABLES = 64

#: Most shingles in one band of a tile of sets or of bitmaps, apart from a single larger set.
SET_BAND = 1 << 20
BIT_BAND = 1 << 21


def _texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _fingerprint(shingles: np.ndarray) -> int:
    """One number for a set; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = tokens.mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(tokens.mix(total).view(np.int64)[0]) or 1


def _bitmap(shingles: np.ndarray) -> bytes:
    """The set's shingles hashed to 2 to 4 bits each, at least 64 bits."""
    flags = np.zeros(64 << max(0, int(len(shingles) * 2 - 1) // 64).bit_length(), bool)
    flags[shingles & np.uint64(len(flags) - 1)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and fingerprint, then the task's shingle counts in pieces."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("bits", pa.binary()), ("part", pa.int32()), ("piece", pa.int32()), ("counts", pa.binary())])
    part, seen = TaskContext.get().partitionId(), np.zeros(SLOTS, np.uint32)
    for batch in batches:
        sizes, prints, bits = [], [], []
        for s in tokens.shingles(_texts(batch["text"]), WIDTH):
            sizes.append(len(s))
            prints.append(_fingerprint(s))
            bits.append(_bitmap(s))
            np.add.at(seen, s & np.uint64(SLOTS - 1), np.uint32(1))
        n = len(sizes)
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(bits, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)
    if seen.any():
        parts = [x.tobytes() for x in np.split(seen, PIECES)]
        empty = pa.nulls(PIECES, pa.int64())
        yield pa.record_batch([empty, empty, empty, pa.nulls(PIECES, pa.binary()), pa.array([part] * PIECES, pa.int32()), pa.array(range(PIECES), pa.int32()), pa.array(parts, pa.binary())], schema=schema)


def _added(group: pd.DataFrame) -> pd.DataFrame:
    """The counts of one piece over some tasks, up to the largest 32-bit number."""
    total = np.zeros(SLOTS // PIECES, np.uint64)
    for c in group["counts"]:
        total += np.frombuffer(c, np.uint32)
    counts = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pd.DataFrame({"part": [group["part"].iloc[0] // TABLES], "piece": [group["piece"].iloc[0]], "counts": [counts.tobytes()]})


def _logarithms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    level = lambda c: np.minimum(255, np.log2(1 + np.frombuffer(c, np.uint32).astype(float)) * 6).astype(np.uint8).tobytes()
    for batch in batches:
        yield pd.DataFrame({"piece": batch["piece"], "level": batch["counts"].map(level)})


def _levels(counts: DataFrame) -> np.ndarray | None:
    """How frequent the shingles of each slot are, as a logarithm in one byte; None without any.

    ``counts`` (``part, piece, counts``) holds a table of each task, in pieces.  They are
    added up in levels, ``TABLES`` at a time, so no group grows with the number of tasks.
    """
    spark = counts.sparkSession
    last = counts.agg(F.max("part")).first()[0]
    if last is None:
        return None
    while True:
        groups = counts.groupBy("piece", F.floor(F.col("part") / TABLES))
        counts = materialize(groups.applyInPandas(_added, "part int, piece int, counts binary"), fresh_path(spark, "shingle-counts"))
        if last < TABLES:
            break
        last //= TABLES
    # One byte for each slot: SLOTS bytes, whatever the corpus.
    levels = {r["piece"]: r["level"] for r in counts.select("piece", "counts").mapInPandas(_logarithms, "piece int, level binary").collect()}
    return np.frombuffer(b"".join(levels[k] for k in range(PIECES)), np.uint8)


def _can_link(a: int | np.ndarray, b: int | np.ndarray, both: int | np.ndarray) -> bool | np.ndarray:
    return DENOMINATOR * both >= NUMERATOR * (a + b - both)


def _by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each tile in turn, from rows in order of ``tile``."""
    held = []
    for batch in batches:
        columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        tile = columns["tile"]
        edges = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if start == stop:
                continue
            if held and held[0]["tile"][0] != tile[start]:
                yield _joined(held)
                held = []
            held.append({name: c[start:stop] for name, c in columns.items()})
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _forest(group: dict[str, np.ndarray], likely: Callable[[int, np.ndarray], Iterable[int]]) -> list[tuple[int, int]]:
    """A spanning forest of one tile; ``likely(i, near)`` gives the rows of ``near`` linked to ``i``.

    Rows come in order of set size.  In a tile of two bands only pairs across them count.
    """
    size, node, band = (group[c] for c in ("n", "node", "band"))
    root, links, across = np.arange(len(size)), [], band.min() != band.max()
    for i in range(len(size) - 1):
        stop = int(np.searchsorted(size, size[i] * DENOMINATOR // NUMERATOR, "right"))
        near = np.arange(i + 1, stop)
        near = near[(root[near] != root[i]) & ((band[near] != band[i]) | (not across))]
        for j in likely(i, near) if len(near) else ():
            if root[j] != root[i]:
                links.append((node[i], node[j]))
                root[root == root[j]] = root[i]
    return links


def _bit_links(group: dict[str, np.ndarray]) -> list[tuple[int, int]]:
    """Links that the bitmaps of one tile do not rule out."""
    size, maps = group["n"], [np.frombuffer(b, np.uint64) for b in group["bits"]]
    width = np.array([len(m) for m in maps])
    own = {w: np.stack([m for m in maps if len(m) == w]) for w in np.unique(width).tolist()}
    first = {w: int(np.searchsorted(width, w)) for w in own}
    # A set up to a third larger may have a map twice as wide, which folds in half.
    half = {w: m[:, : w // 2] | m[:, w // 2 :] for w, m in own.items()}

    def likely(i: int, near: np.ndarray) -> Iterator[int]:
        for w, table in ((width[i], own), (2 * width[i], half)):
            same = near[width[near] == w]
            for part in np.array_split(same, len(same) * width[i] // (1 << 20) + 1):
                if len(part):
                    other = table[w][part - first[w]]
                    only = np.bitwise_count(maps[i] & ~other).sum(1, dtype=np.int64)
                    rest = np.bitwise_count(~maps[i] & other).sum(1, dtype=np.int64)
                    yield from part[_can_link(size[i], size[part], np.minimum(size[i] - only, size[part] - rest))]

    return _forest(group, likely)


def _set_links(group: dict[str, np.ndarray]) -> list[tuple[int, int]]:
    """Links between the sets of one tile."""
    size, sets = group["n"], [np.frombuffer(s, np.uint64) for s in group["shingles"]]

    def likely(i: int, near: np.ndarray) -> Iterator[int]:
        # All near sets are looked up in set i at once.
        for part in np.array_split(near, int(size[near].sum()) // SET_BAND + 1):
            if len(part):
                values = np.concatenate([sets[j] for j in part])
                at = np.minimum(np.searchsorted(sets[i], values), size[i] - 1)
                both = np.add.reduceat((sets[i][at] == values).astype(np.int64), np.cumsum(size[part]) - size[part])
                yield from part[_can_link(size[i], size[part], both)]

    return _forest(group, likely)


def _candidates(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``a, b``: sets that share a rare shingle, each with the next smaller set that has it.

    With ``i`` shingles ahead of a shared one, a set of ``n`` can share ``n - i`` at most.
    That bounds the size of its partner (``reach``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, done = shared.value, set()
        for batch in batches:
            keys, nodes, sizes, reach = [], [], [], []
            for s in tokens.shingles(_texts(batch["text"]), WIDTH):
                node = _fingerprint(s)
                if not node or node in done:
                    continue
                done.add(node)
                n = len(s)
                take = n - -(-NUMERATOR * n // DENOMINATOR) + 1
                # Sorted by level, then by hash: s is sorted and the sort is stable.
                first = s[np.argsort(level[s & np.uint64(SLOTS - 1)], kind="stable")[:take]]
                keys.append(first)
                nodes.append(np.full(take, node, np.int64))
                sizes.append(np.full(take, n, np.int32))
                reach.append(((n - np.arange(take)) * (NUMERATOR + DENOMINATOR) // NUMERATOR - n).astype(np.int32))
            if keys:
                columns = [np.concatenate(keys).view(np.int64), *map(np.concatenate, (nodes, sizes, reach))]
                yield pa.record_batch(columns, names=["shingle", "node", "n", "reach"])

    posted = docs.select("text").mapInArrow(rare, "shingle long, node long, n int, reach int")
    order = Window.partitionBy("shingle").orderBy("n", "node")
    smaller = order.rowsBetween(Window.unboundedPreceding, -1)
    chained = posted.withColumn("b", F.lag("node").over(order)).withColumn("far", F.max("reach").over(smaller))
    return chained.where("far >= n and node <> b").select(F.col("node").alias("a"), "b").distinct()


def _tiles(groups: DataFrame, most: int) -> DataFrame:
    """``groups`` (``component, node, n``) with the ``band`` and ``tiles`` of each set."""
    ahead = Window.partitionBy("component").orderBy("n", "node")
    bands = groups.withColumn("band", F.floor((F.sum("n").over(ahead) - F.col("n")) / most).cast("int"))
    spans = bands.groupBy("component", "band").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = spans.select(F.col("component").alias("c"), F.col("band").alias("upper"), F.col("low").alias("next"))
    meet = spans.join(other, (F.col("component") == F.col("c")) & (F.col("band") <= F.col("upper")))
    meet = meet.where(DENOMINATOR * F.col("high") >= NUMERATOR * F.col("next"))
    tile = F.xxhash64("component", "band", "upper")
    ends = meet.select(F.col("component").alias("c"), tile.alias("tile"), F.explode(F.array_distinct(F.array("band", "upper"))).alias("at"))
    ends = ends.groupBy("c", "at").agg(F.collect_list("tile").alias("tiles"))
    return bands.join(ends, (bands["component"] == ends["c"]) & (bands["band"] == ends["at"])).drop("c", "at", "component")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in tokens.shingles(_texts(batch["text"]), WIDTH)]
        yield pa.record_batch([batch["tiles"], batch["node"], batch["n"], batch["band"], pa.array(sets, pa.binary())], names=["tiles", "node", "n", "band", "shingles"])


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    A component is named by its smallest ``doc_id``.  Texts without words, and null
    texts, have no shingles and stand alone.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    kinds = "doc_id long, n long, set long, bits binary, part int, piece int, counts binary"
    survey = materialize(docs.mapInArrow(_survey, kinds), fresh_path(spark, "shingle-survey"))
    levels = _levels(survey.where("piece is not null").select("part", "piece", "counts"))
    every = survey.where("piece is null").select("doc_id", "n", "set")
    if levels is None:
        return every.select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))

    classes = every.where("set <> 0").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.min("n").alias("n"))
    bits = survey.where("set <> 0").select(F.col("doc_id").alias("bits_id"), "bits")

    def grouped(links: DataFrame, most: int) -> DataFrame:
        nodes = components(materialize(links, fresh_path(spark, "links")))
        found = nodes.join(classes, nodes["node"] == classes["set"]).select("component", "node", "n", "first_id")
        return materialize(_tiles(found, most), fresh_path(spark, "tiles"))

    def within(tiles: DataFrame, check: Callable[[dict[str, np.ndarray]], list[tuple[int, int]]]) -> DataFrame:
        def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in _by_tile(batches):
                found = np.array(check(tile), np.int64).reshape(-1, 2)
                if len(found):
                    yield pa.record_batch([found[:, 0], found[:, 1]], names=["a", "b"])

        # Most tiles hold a few sets: a task takes its tiles in order, not each as a group of its own.
        rows = tiles.withColumn("tile", F.explode("tiles")).drop("tiles")
        return rows.repartition("tile").sortWithinPartitions("tile", "n", "node").mapInArrow(links, "a long, b long")

    tiles = grouped(_candidates(docs, levels), BIT_BAND)
    mapped = tiles.join(bits, tiles["first_id"] == bits["bits_id"]).select("tiles", "node", "n", "band", "bits")
    tiles = grouped(within(mapped, _bit_links), SET_BAND)
    # The same plan at every size: the tiles grow with the corpus and are never broadcast.
    sets = docs.join(tiles.hint("merge"), docs["doc_id"] == tiles["first_id"]).select("tiles", "node", "n", "band", "text")
    sets = sets.mapInArrow(_sets, "tiles array<long>, node long, n long, band int, shingles binary")
    linked = components(materialize(within(sets, _set_links), fresh_path(spark, "links"))).withColumnRenamed("component", "of")

    member = classes.join(linked, F.col("set") == F.col("node"), "left").withColumn("of", F.coalesce("of", "set"))
    smallest = member.groupBy("of").agg(F.min("first_id").alias("component_id")).withColumnRenamed("of", "named")
    named = member.join(smallest, F.col("of") == F.col("named")).select(F.col("set").alias("class"), "component_id")
    return every.join(named, F.col("set") == F.col("class"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``; columns unchanged.

    A ``doc_id`` names one document: of rows that repeat it one stays.
    """
    found = link_documents(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("copy_id"))
    first = docs.join(found, docs["doc_id"] == found["copy_id"], "left_anti")
    # Only the rows of repeated ids are shuffled to compare them.
    repeated = docs.groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1").select("repeated_id")
    same = first["doc_id"] == repeated["repeated_id"]
    return first.join(repeated, same, "left_anti").unionByName(first.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
