"""Text quality by the votes of the most similar labelled documents.

Documents are counts of hashed byte trigrams, which show both language and form
(symbols, capitals), and how often a word repeats the one before.  A bounded sample of labelled documents gives the
latent space: the strongest singular directions of their weighted counts.  The
sample's vectors go to every task; each document is compared with all of them in
blocks of exact cosine products, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscan.llm import tokens

#: Labelled documents that are used, at most.  Bounds the driver's and the tasks' memory.
LABELLED = 6000

FEATURES = 2048
DIMENSIONS = 64
NEIGHBOURS = 15

#: One label in ... is held out, by the CRC-32 of the id as text.
HELD_OUT = 5

#: A document counts as good from this score on.
THRESHOLD = 0.3

#: Documents in one block of cosine products.
ROWS = 1024


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, and of repeated words, in the whole text."""
    counts = np.zeros(FEATURES)
    for k in range(0, len(text), 1 << 20):
        b = np.frombuffer(text[k : k + (1 << 20) + 2], np.uint8).astype(np.uint32)
        if len(b) > 2:
            grams = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
            counts += np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=FEATURES)
    shares = np.sqrt(counts / max(1, counts.sum()))
    # The last feature is the share of words that repeat the word before.
    words = np.concatenate([tokens.words([part])[0] for part in _pieces(text)]) if text else np.zeros(0)
    shares[-1] = np.sqrt((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0
    return shares.astype(np.float32)


def _pieces(text: bytes) -> Iterator[bytes]:
    for k in range(0, len(text), tokens.CHUNK_BYTES):
        yield text[k : k + tokens.CHUNK_BYTES]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT == 0


def fit(docs: DataFrame, labels: DataFrame, seed: int = 3) -> dict[str, np.ndarray]:
    """The latent space and the vectors and labels of up to ``LABELLED`` documents.

    Held-out rows and rows without a label or id are left out.  The sample is the same
    in every run.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~_held_out("doc_id"))
    chosen = usable.select(F.col("doc_id").alias("id"), "quality").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality").limit(LABELLED)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t or b"").astype(np.float16).tobytes() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["id"], batch["quality"], pa.array(rows, pa.binary())], names=["id", "quality", "row"])

    # At most LABELLED ids and labels: a proven bound.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", F.col("quality").cast("int").alias("quality"), "text")
    rows = sorted(sample.mapInArrow(counted, "id long, quality int, row binary").collect())
    if not rows:
        return {"weight": np.ones(FEATURES, np.float32), "space": np.zeros((FEATURES, 1), np.float32), "vectors": np.zeros((1, 1), np.float32), "labels": np.full(1, 0.5, np.float32)}
    x = np.stack([np.frombuffer(r["row"], np.float16) for r in rows]).astype(np.float32)
    weight = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 1
    x = x * weight
    # Randomised subspace iteration for the leading right singular vectors.
    q = np.random.default_rng(seed).standard_normal((FEATURES, min(DIMENSIONS, len(x)))).astype(np.float32)
    for _ in range(5):
        q, _ = np.linalg.qr(x.T @ (x @ q))
    return {"weight": weight, "space": q, "vectors": _unit(x @ q), "labels": np.array([r["quality"] for r in rows], np.float32)}


def vote(rows: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Scores of feature rows: the similarity-weighted share of good neighbours."""
    near = _unit((rows * model["weight"]) @ model["space"]) @ model["vectors"].T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
    # Votes of the rarer label count for more, so that both labels weigh the same in all.
    share = np.clip(model["labels"].mean(), 0.01, 0.99)
    rarity = np.where(model["labels"] > 0.5, 1 - share, share)
    weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 4 * rarity[best]
    total = weight.sum(1)
    voted = (weight * model["labels"][best]).sum(1) / np.maximum(total, 1e-12)
    return np.clip(np.where(total > 0, voted, model["labels"].mean()), 0, 1)


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; empty texts get the share of good labels."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                rows = np.stack([features(t or b"") for t in part["text"].cast(pa.binary()).to_pylist()])
                yield pa.record_batch([part["doc_id"], vote(rows, shared.value).astype(np.float64)], names=["doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
    held = F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out")
    return found.select("doc_id", held, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
