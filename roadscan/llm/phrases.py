"""A distributed positional index of training texts, searched for benchmark passages.

The index is partitioned by document: each row holds the postings of one segment of
documents, so that a phrase is always found within one row and no posting moves over
the network.  A phrase is looked up from its rarest term: that term's positions,
shifted to the start of the phrase, are intersected with the shifted positions of
the next rarest term, and so on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscan.llm import tokens

#: Consecutive words of a benchmark item that count as its passage.
WINDOW = 13

#: A document is contaminated when this share of its words (1 in ...) lies in passages.
ONE_IN = 20

#: Words between the rarest word of a passage and any other for a proximity match.
REACH = 2 * WINDOW

#: Text bytes of one index row, apart from a single longer text.
SEGMENT_BYTES = 1 << 23

#: Benchmark text bytes searched for in one pass; larger benchmarks take more passes.
BLOCK_BYTES = 1 << 24

INDEX = "segment long, doc_ids array<long>, starts array<int>, counts array<int>, terms binary, first binary, positions binary"
FOUND = "segment long, place int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>, near array<string>"


def _segment(ids: list, texts: list[bytes]) -> list:
    """The postings of some documents: distinct terms, and each term's positions in order."""
    hashes, counts = [], []
    for _, part in tokens.chunks(texts):
        h, ends = tokens.words(part, tokens.ALPHANUMERIC)
        hashes.append(h)
        counts.append(np.diff(ends, prepend=0))
    words, sizes = np.concatenate(hashes), np.concatenate(counts)
    # One unused position after each document keeps phrases from crossing.
    starts = np.cumsum(sizes + 1) - sizes - 1
    positions = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, int)
    packed = [ordered[first].tobytes(), first.astype(np.uint32).tobytes(), positions[order].astype(np.uint32).tobytes()]
    return [ids, starts.astype(np.int32), sizes.astype(np.int32), *packed]


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id, text``), one row per segment; null texts have no words."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        # A number for each row, the same if a task runs again.
        numbers = count(TaskContext.get().partitionId() << 32)

        def row() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
            names = ["segment", "doc_ids", "starts", "counts", "terms", "first", "positions"]
            values = [next(numbers), *_segment(ids, texts)]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in batches:
            for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                ids.append(i)
                texts.append(t or b"")
                size += len(texts[-1])
                if size >= SEGMENT_BYTES:
                    yield row()
                    ids, texts, size = [], [], 0
        if ids:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(segments, INDEX)


def _passages(items: list[tuple[str, bytes]], window: int) -> list[tuple[np.ndarray, list[str]]]:
    """The distinct passages of the items and the items that have each."""
    found = defaultdict(set)
    for item, text in items:
        words, _ = tokens.words([text], tokens.ALPHANUMERIC)
        for k in range(max(1, len(words) - window + 1) if len(words) else 0):
            found[words[k : k + window].tobytes()].add(item)
    return [(np.frombuffer(k, np.uint64), sorted(v)) for k, v in found.items()]


class _Segment:
    """One row of the index, ready for lookups."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.first = np.append(np.frombuffer(row["first"], np.uint32), len(self.positions)).astype(np.int64)

    def present(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages whose words all occur, and each word's place among the terms."""
        if not len(self.terms) or not len(words):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.flatnonzero(np.logical_and.reduceat(self.terms[at] == words, begins)), at

    def lists(self, at: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """``(offset, positions)`` of each word of a passage, rarest first."""
        order = np.argsort(self.first[at + 1] - self.first[at], kind="stable").tolist()
        return [(k, self.positions[self.first[at[k]] : self.first[at[k] + 1]]) for k in order]


def _phrase(lists: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Where the words stand one after the other."""
    starts = lists[0][1] - lists[0][0]
    for offset, positions in lists[1:]:
        if not len(starts):
            break
        at = np.minimum(np.searchsorted(positions, starts + offset), len(positions) - 1)
        starts = starts[positions[at] == starts + offset]
    return starts


def _close(lists: list[tuple[int, np.ndarray]], reach: int, starts: np.ndarray) -> np.ndarray:
    """Documents where the rarest word has every other one within ``reach`` words, in any order."""
    centre = lists[0][1]
    place = np.searchsorted(starts, centre, "right")
    low = np.maximum(centre - reach, starts[place - 1])
    high = np.minimum(centre + reach, np.append(starts[1:], np.iinfo(np.int64).max)[place - 1] - 1)
    for _, positions in lists[1:]:
        # Some position lies in [low, high] if the first one from low on does.
        first = positions[np.minimum(np.searchsorted(positions, low), len(positions) - 1)]
        keep = (first >= low) & (first <= high)
        low, high, place = low[keep], high[keep], place[keep]
        if not len(low):
            break
    return np.unique(place - 1)


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, reach: int = 0) -> DataFrame:
    """Passages of ``items`` (``item_id, text``) in every indexed document.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one.
    Returns ``doc_id, n_words``, ``spans`` (merged runs of words inside passages, end
    exclusive), ``items`` (those with such passages) and, if ``reach`` is set, ``near``:
    items with a passage whose words all occur in the document, in any order, within
    ``reach`` words of the one that is rarest in the document's segment.  Every row of the
    indexed table gives one row, repeated ones and those without words included; null
    item texts have no passages.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    keyed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = None
    for k in range(blocks):
        # Each block is bounded by BLOCK_BYTES on average; its passages go to every task.
        block = keyed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = _search_block(index, _passages([(r["item_id"], r["text"].encode()) for r in block], window), reach)
        found = part if found is None else found.unionByName(part)
    return (found if blocks == 1 else _merged(found)).drop("segment", "place")


def _search_block(index: DataFrame, passages: list, reach: int) -> DataFrame:
    lengths = np.array([len(words) for words, _ in passages], np.int64)
    words = np.concatenate([words for words, _ in passages]) if passages else np.zeros(0, np.uint64)
    shared = index.sparkSession.sparkContext.broadcast((words, np.cumsum(lengths) - lengths, [names for _, names in passages]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("segment", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
        ])
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(_found(row, *shared.value, reach), schema=schema)

    return index.mapInArrow(look, FOUND)


def _found(row: dict, words: np.ndarray, begins: np.ndarray, names: list[list[str]], reach: int) -> list[dict]:
    segment, starts = _Segment(row), np.array(row["starts"], np.int64)
    edges, items, near = np.zeros(sum(row["counts"]) + len(starts) + 1, np.int64), defaultdict(set), defaultdict(set)
    present, terms = segment.present(words, begins)
    ends = np.append(begins[1:], len(words))
    for k in present.tolist():
        lists = segment.lists(terms[begins[k] : ends[k]])
        at = _phrase(lists)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + len(lists), -1)
        for d in np.unique(np.searchsorted(starts, at, "right") - 1).tolist():
            items[d].update(names[k])
        if reach:
            for d in _close(lists, reach, starts).tolist():
                near[d].update(names[k])
    inside = np.concatenate(([0], np.cumsum(edges) > 0, [0])).astype(np.int8)
    turn = np.diff(inside)
    begin, end = np.flatnonzero(turn > 0), np.flatnonzero(turn < 0)
    spans = defaultdict(list)
    for d, a, b in zip((np.searchsorted(starts, begin, "right") - 1).tolist(), begin.tolist(), end.tolist(), strict=True):
        spans[d].append({"start": a - starts[d], "end": b - starts[d]})
    return [
        {"segment": row["segment"], "place": d, "doc_id": i, "n_words": n, "spans": spans.get(d, []), "items": sorted(items.get(d, ())), "near": sorted(near.get(d, ()))}
        for d, (i, n) in enumerate(zip(row["doc_ids"], row["counts"], strict=True))
    ]


def _merged(found: DataFrame) -> DataFrame:
    """One row per document from the rows of several passes."""
    runs = F.expr("""aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<start:int,end:int>>),
        (done, s) -> if(size(done) > 0 and s.start <= element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
            concat(done, array(s))))""")
    every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return found.groupBy("segment", "place", "doc_id", "n_words").agg(runs.alias("spans"), every("items"), every("near"))


def summary(found: DataFrame) -> DataFrame:
    """Per document: words inside passages, items found and near, and whether it is contaminated."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    counted = found.withColumn("n_hit", hit)
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.size("near").cast("long").alias("n_near"),
    )
