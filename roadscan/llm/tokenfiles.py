"""Token ids of a corpus in Simple-8b coded files.

A 64-bit word holds a 4-bit selector and as many ids as fit at one width: 60 ids of 1
bit up to 1 id of 60 bits.  An id above 60 bits is kept beside the words, and an
escape word points to it.  Coding starts anew in every block of ``BLOCK`` ids, whose
first words are listed, so that any block can be decoded alone; whole arrays are coded
and decoded at once with numpy.

The files are Parquet tables in ascending order of ``doc_id``; each row holds the ids of
some consecutive documents.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadscan.llm import wordtokens
from roadscan.llm.wordtokens import WordTokens

#: Ids in a word by selector; the width is 60 divided by it.  Selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
BLOCK = 1024

#: The first id too wide for each selector, and the narrowest selector of each short id.
_LIMITS = np.uint64(1) << (60 // COUNTS).astype(np.uint64)
_NARROWEST = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.int8)

#: Ids in one row of a token file, apart from a single longer document.
ROW_IDS = 1 << 19

#: Id written after each document.
END_ID = 2

#: The ids of words by tokenizer, kept while a Python worker lives.
_loaded: dict[int, WordTokens] = {}

FILE = "part int, before long, doc_ids array<long>, counts array<long>, words binary, blocks binary, large binary"


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, first word of each block, ids above 60 bits)`` of unsigned 64-bit ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    # The narrowest selector of each id, and then of each run of ids as it grows.
    need = _NARROWEST[np.minimum(ids, np.uint64(len(_NARROWEST) - 1)).astype(np.intp)]
    wide = np.flatnonzero(ids >= np.uint64(len(_NARROWEST)))
    need[wide] = np.searchsorted(_LIMITS, ids[wide], "right")
    selector = np.full(n, ESCAPE, np.int8)
    block_end = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    left = (block_end - np.arange(n)).astype(np.int16)
    run, length = need.copy(), 1
    # From few wide ids to many narrow ones; the last that fits packs most.
    for s in range(len(COUNTS) - 1, -1, -1):
        for k in range(length, min(n, int(COUNTS[s]))):
            run = np.maximum(run[:-1], need[k:])
        length = int(COUNTS[s])
        if length > n:
            break
        fits = (run <= s) & (left[: len(run)] >= length)
        np.copyto(selector[: len(run)], s, where=fits)
        if length > 1 and not fits.any():
            break  # more and narrower ids fit nowhere either
    step = np.append(COUNTS, [1, 1])[selector]
    # All blocks advance together, one word at a time.
    used, at = np.zeros(n, bool), np.arange(0, n, BLOCK)
    while len(at):
        used[at] = True
        after = at + step[at]
        at = after[after < block_end[at]]
    start = np.flatnonzero(used)
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero(chosen == s)
        for k in range(count):
            words[mine] |= ids[start[mine] + k] << np.uint64(k * (60 // count))
    escaped = chosen == ESCAPE
    words[escaped] |= np.arange(escaped.sum(), dtype=np.uint64)
    return words, np.searchsorted(start, np.arange(0, n, BLOCK)).astype(np.uint32), ids[start[escaped]]


def decode(words: np.ndarray, large: np.ndarray) -> np.ndarray:
    """The ids packed in ``words``, which may be all of a row's or those of some blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = np.append(COUNTS, [0, 1])[selector]
    start = np.cumsum(count) - count
    ids = np.zeros(int(count.sum()), np.uint64)
    for s, per_word in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero(selector == s)
        width = 60 // per_word
        for k in range(per_word):
            ids[start[mine] + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    escaped = selector == ESCAPE
    ids[start[escaped]] = large[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def write(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token ids of ``docs`` (``doc_id, text``) as token files at ``path``.

    ``tokenizer`` is a file of the tokenizers library whose tokens never span white
    space, so each distinct word is encoded once per worker.  Null texts are empty.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks already use all cores; threads of their own would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        name = zlib.crc32(model.value.encode())
        if name not in _loaded:
            _loaded[name] = WordTokens(model.value, lambda ids: array("I", ids).tobytes())
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in wordtokens.chunks(batch["text"]):
                ids, stops = _text_ids(texts, _loaded[name])
                names, doc_ids = doc_ids[: len(texts)], doc_ids[len(texts) :]
                first = 0
                while first < len(texts):
                    at = int(stops[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(stops, at + ROW_IDS, "right")))
                    counts = np.diff(stops[first:last], prepend=at)
                    packed = [pa.array([x.tobytes()], pa.binary()) for x in encode(ids[at : stops[last - 1]])]
                    lists = [pa.array([x], pa.list_(pa.int64())) for x in (names[first:last].to_pylist(), counts)]
                    row = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), *lists, *packed]
                    yield pa.record_batch(row, names=["part", "before", "doc_ids", "counts", "words", "blocks", "large"])
                    before += int(stops[last - 1]) - at
                    first = last

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(tokenize, FILE).write.parquet(path)


def _text_ids(texts: pa.Array, coder: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts``, each with an end id, and where each text's ids stop."""
    words, index, ends = wordtokens.split(texts)
    found = coder.values(words)
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    start = np.cumsum(size) - size
    sizes = size[index]
    upto = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(start[index] - upto[:-1], sizes) + np.arange(upto[-1])
    stops = upto[ends]
    ids = np.insert(np.frombuffer(b"".join(found), np.uint32)[at], stops, END_ID)
    return ids, stops + np.arange(1, len(stops) + 1)


def read(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in token files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    # One number for each task that wrote, so the table is small enough for every executor.
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = files.select("part", total.alias("total")).groupBy("part").agg(F.sum("total").alias("total"))
    ahead = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    placed = files.join(F.broadcast(parts), "part").withColumn("at", F.col("ahead") + F.col("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
        for batch in batches:
            for r in batch.to_pylist():
                ids = decode(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["large"], np.uint64)).astype("<u4")
                stops = np.cumsum(r["counts"])
                parts = [ids[b - n : b].tobytes() for b, n in zip(stops.tolist(), r["counts"], strict=True)]
                columns = [pa.array(r["doc_ids"], pa.int64()), r["at"] + stops - r["counts"], r["counts"], [zlib.crc32(p) for p in parts]]
                yield pa.record_batch([*[pa.array(c, pa.int64()) for c in columns], pa.array(parts, pa.binary())], names=names)

    kinds = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    return placed.select("doc_ids", "counts", "words", "large", "at").mapInArrow(documents, kinds)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
