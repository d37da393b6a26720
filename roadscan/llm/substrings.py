"""Removing long strings that an earlier document already has, byte by byte.

Every byte covered by a ``LENGTH``-byte string that also starts in a document with a
smaller id is removed.  A sparse suffix array finds them: only the suffixes that matter
are sorted.

1. Each string of ``LENGTH`` bytes holds an anchor, the run of ``GRAM`` bytes with the
   smallest hash, at the same place in every copy.  Anchors found in one text only
   cannot lie in a repeated string and are dropped.
2. The suffixes at the other anchors are range-partitioned by their leading bytes,
   with splitters from a sample, and come to each bucket in the order of these bytes.
3. Multikey quicksort puts them in full order, once by the bytes from the anchor on and
   once by those before it, read backwards.  The bytes that neighbours have in common on
   both sides decide which strings around the anchor are copies.
4. The different suffixes that share the last leading bytes of a block are carried over
   its border and compared with those of the next.

Equal texts count once: all but the first are removed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadscan.llm import tokens
from roadscan.plans.workspace import fresh_path, materialize

LENGTH = 50
GRAM = 16
#: Grams in a string of LENGTH bytes, and bytes before the anchor that such a string can hold.
SPAN = LENGTH - GRAM + 1
LEFT = LENGTH - GRAM

#: Bits of an anchor's hash that are compared across the corpus; later steps compare bytes.
KEY_BITS = np.uint64(48)

#: Buckets of suffixes: at least so many, and so many for each shuffle partition.
BUCKETS, BUCKETS_EACH = 1024, 8

#: Texts sampled for each border between buckets.
SAMPLED = 8

#: Suffixes handed on at once, and compared at once.
SLICE, BLOCK = 10_000, 50_000

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    done, out = 1, values
    while done * 2 <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    return pick(out[: len(out) - (width - done)], out[width - done :]) if done < width else out


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(positions, hashes)`` of the anchors of each text."""
    for _, part in tokens.chunks(texts):
        data = np.frombuffer(b"".join(part) + bytes(LENGTH * 2), np.uint8)
        stops = np.cumsum([len(t) for t in part])
        grams = tokens.runs(data, GRAM)
        for k in range(1, GRAM):  # runs that leave their text
            grams[np.maximum(stops - k, 0)] = _LAST
        grams[stops[-1] :] = _LAST
        least = _slide(grams, SPAN, np.minimum)
        # An anchor is the least of some string that holds it.
        padded = np.concatenate((np.zeros(SPAN - 1, np.uint64), least, np.zeros(SPAN - 1, np.uint64)))
        at = np.flatnonzero((_slide(padded, SPAN, np.maximum) == grams) & (grams != _LAST))
        ends = np.searchsorted(at, stops)
        for a, b, start in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist(), (stops - [len(t) for t in part]).tolist(), strict=True):
            yield at[a:b] - start, tokens.mix(grams[at[a:b]]) >> (np.uint64(64) - KEY_BITS)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each text: ``gram, text_key``."""
    for batch in batches:
        found = [tokens.distinct(h) for _, h in anchors(batch["text"].cast(pa.binary()).to_pylist())]
        keys = np.repeat(batch["text_key"].to_numpy(), [len(g) for g in found])
        if len(keys):
            yield pa.record_batch([np.concatenate(found).astype(np.int64), keys], names=["gram", "text_key"])


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as one column, without an object for each."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _suffixes(splitters: np.ndarray):
    """Rows for every repeated anchor: its bucket, leading bytes and surroundings."""

    def row(pieces: list[tuple]) -> pa.RecordBatch:
        doc, at, size, around = map(np.concatenate, zip(*pieces, strict=True))
        lead = np.ascontiguousarray(around[:, LEFT : LEFT + GRAM])
        bucket = np.searchsorted(splitters, lead.view(f"S{GRAM}").ravel(), "right").astype(np.int32)
        columns = [pa.array(bucket), _binary(lead), pa.array(doc), pa.array(at), pa.array(size), _binary(around)]
        return pa.record_batch(columns, names=["bucket", "lead", "doc_id", "at", "size", "around"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for i, text, grams, (at, found) in zip(batch["doc_id"].to_pylist(), texts, batch["grams"], anchors(texts), strict=True):
                at = at[np.isin(found, grams.values.to_numpy().view(np.uint64))].astype(np.int32)
                if not len(at):
                    continue
                padded = np.frombuffer(bytes(LEFT) + text + bytes(LENGTH), np.uint8)
                windows = np.lib.stride_tricks.sliding_window_view(padded, LEFT + LENGTH)
                # A repetitive text can have an anchor at every byte; most have a few.
                for some in np.array_split(at, len(at) // SLICE + 1):
                    n = len(some)
                    pieces.append((np.full(n, i, np.int64), some, np.full(n, len(text), np.int32), windows[some]))
                    held += n
                    if held >= SLICE:
                        yield row(pieces)
                        pieces, held = [], 0
        if pieces:
            yield row(pieces)

    return cut


def suffix_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of bytes, and how many leading bytes each shares with the one before.

    A multikey quicksort that takes eight bytes as one key: rows are sorted by their first
    key, and only those that still tie go on to the next.
    """
    n, width = strings.shape
    keys = np.zeros((n, -(-width // 8) * 8), np.uint8)
    keys[:, :width] = strings
    keys = keys.view(">u8").astype(np.uint64)
    order, fresh = np.arange(n), np.zeros(n, bool)
    fresh[:1] = True
    for key in keys.T:
        tied = ~fresh
        tied[:-1] |= tied[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        rows, group = order[tied], np.cumsum(fresh)[tied]
        order[tied] = rows[np.lexsort((key[rows], group))]
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    common = np.zeros(n, np.int64)
    differ = strings[order[1:]] != strings[order[:-1]]
    common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, common


def _classes(order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """A number for each row that it shares with those of the same ``length`` leading bytes."""
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(common < length)
    return number


def _copied(around: np.ndarray, doc: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which strings around each anchor a smaller id has too; column ``c`` starts there.

    A string that starts ``k`` bytes before its anchor equals another if both suffixes from
    the anchor share ``LENGTH - k`` bytes and both prefixes before it, read backwards, ``k``.
    """
    after, before = suffix_order(around[:, LEFT:]), suffix_order(around[:, LEFT - 1 :: -1])
    copied = np.zeros((len(doc), SPAN), bool)
    for c in range(SPAN):
        k = LEFT - c
        right, left = _classes(*after, LENGTH - k), _classes(*before, k)
        several = valid[:, c] & (np.bincount(right)[right] > 1) & (np.bincount(left)[left] > 1)
        rows = np.flatnonzero(several)
        if len(rows):
            same = right[rows] * (len(doc) + 1) + left[rows]
            by = np.argsort(same)
            first = np.flatnonzero(np.diff(same[by], prepend=-1))
            rows = rows[by]
            least = np.minimum.reduceat(doc[rows], first)
            copied[rows, c] = np.repeat(least, np.diff(np.append(first, len(rows)))) < doc[rows]
    return copied


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to blocks of ``BLOCK`` rows or more."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs ``doc_id, start, end`` that a smaller id has too, from suffixes in order of their leads."""
    kept = np.zeros((0, LEFT + LENGTH), np.uint8), np.zeros(0, np.int64), np.zeros((0, SPAN), bool)
    for block in _blocks(batches):
        doc, at, size = (block[c].to_numpy().astype(np.int64) for c in ("doc_id", "at", "size"))
        around = np.frombuffer(b"".join(block["around"].to_pylist()), np.uint8).reshape(len(doc), -1)
        start = at[:, None] - LEFT + np.arange(SPAN)
        valid = (start >= 0) & (start + LENGTH <= size[:, None])
        every = [np.concatenate(pair) for pair in zip(kept, (around, doc, valid), strict=True)]
        edges = np.zeros((len(doc), SPAN + 2), np.int8)
        edges[:, 1:-1] = _copied(*every)[len(kept[1]) :]
        turn = np.diff(edges, axis=1)
        (r, begin), (_, end) = np.nonzero(turn > 0), np.nonzero(turn < 0)
        base = at[r] - LEFT
        yield pa.record_batch([doc[r], base + begin, base + end - 1 + LENGTH], names=["doc_id", "start", "end"])
        # Suffixes with the last leading bytes may go on in the next block: keep each different one once.
        around, doc, valid = every
        tail = np.flatnonzero((around[:, LEFT : LEFT + GRAM] == around[-1, LEFT : LEFT + GRAM]).all(axis=1))
        tail = tail[np.argsort(doc[tail], kind="stable")]
        order, common = suffix_order(np.hstack((around[tail], valid[tail])))
        first = np.flatnonzero(common < around.shape[1] + SPAN)
        tail = tail[np.minimum.reduceat(order, first)]
        kept = around[tail], doc[tail], valid[tail]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes left of each text, with its removed bytes and maximal removed runs."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, runs in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"], strict=True):
            if runs.is_valid:
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, runs.values.field("start").to_numpy(), 1)
                np.add.at(edges, runs.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edges)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            else:
                removed.append(0)
                spans.append(0)
                kept.append(text)
        columns = [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.record_batch([batch["doc_id"], batch["n_bytes"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _splitters(docs: DataFrame) -> np.ndarray:
    """Leading bytes that cut the suffixes into buckets, from one place in each sampled text."""
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text"), F.lit(1))).cast("int") + 1
    lead = F.encode(F.substring("text", place, F.lit(GRAM)), "UTF-8")
    buckets = max(BUCKETS, BUCKETS_EACH * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Picked by hash, so that the driver gets about as many rows at every size of the corpus.
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1))) < SAMPLED * buckets
    sample = docs.where(picked).select(lead.alias("lead"))
    leads = np.sort(np.array([bytes(r["lead"][:GRAM]) for r in sample.collect()] or [b""], f"S{GRAM}"))
    return leads[:: max(1, len(leads) // buckets)]


def _by_id(docs: DataFrame) -> DataFrame:
    """``docs`` written once in buckets of ``doc_id``, so that no join moves the texts again.

    The catalog entry only serves to read the buckets and goes at once; the files stay in
    the work folder.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "texts")
    name = "texts_" + path.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = docs.write.bucketBy(buckets, "doc_id").sortBy("doc_id").option("path", path).option("compression", "zstd")
    written.saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for ``docs`` (``doc_id, text``).

    ``kept`` holds the remaining bytes.  Null texts are empty; ids must be distinct.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _by_id(docs.select("doc_id", text.alias("text")))
    key = F.xxhash64("text").alias("text_key")
    size = F.octet_length("text").cast("long").alias("n_bytes")
    posted = docs.select("text", key).mapInArrow(_keys, "gram long, text_key long")
    same = Window.partitionBy("gram")
    several = posted.withColumn("low", F.min("text_key").over(same)).withColumn("high", F.max("text_key").over(same)).where("low < high")
    shared = several.groupBy(F.col("text_key").alias("key")).agg(F.collect_set("gram").alias("grams"))
    keyed = materialize(docs.select("doc_id", key, size), fresh_path(spark, "text-keys"))
    firsts = keyed.groupBy(F.col("text_key").alias("first_key")).agg(F.min("doc_id").alias("first_id"))
    wanted = shared.join(firsts, F.col("key") == F.col("first_key")).select("first_id", "grams")
    wanted = materialize(wanted, fresh_path(spark, "anchors"))

    # The same plan at every size: these tables grow with the corpus and are never broadcast.
    joined = docs.join(wanted.hint("merge"), docs["doc_id"] == wanted["first_id"]).select("doc_id", "text", "grams")
    suffixes = joined.mapInArrow(_suffixes(_splitters(docs)), "bucket int, lead binary, doc_id long, at int, size int, around binary")
    ordered = suffixes.repartition("bucket").sortWithinPartitions("bucket", "lead", "doc_id")
    runs = ordered.mapInArrow(_compare, "doc_id long, start long, end long")
    runs = runs.groupBy(F.col("doc_id").alias("run_id")).agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    later = keyed.join(firsts, F.col("text_key") == F.col("first_key")).where((F.col("doc_id") > F.col("first_id")) & (F.col("n_bytes") >= LENGTH))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    runs = materialize(runs.unionByName(later.select(F.col("doc_id").alias("run_id"), whole.alias("runs"))), fresh_path(spark, "runs"))

    texts = docs.join(runs.hint("merge"), docs["doc_id"] == runs["run_id"], "left").select("doc_id", "text", size, "runs")
    return texts.mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
