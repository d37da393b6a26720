"""A training corpus in stages: quality rules, near-duplicates, benchmark passages, mixing, sharding.

``STAGES`` lists ``(name, function)``; each function takes ``(spark, docs, folder)``
and returns the documents for the next stage.  ``run`` applies them to the
documents of a folder, writing each stage's result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscan.llm import jaccard, mixing, phrases, quality, sharding
from roadscan.plans.workspace import fresh_path, materialize
from roadscan.sources.files import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    measured = materialize(quality.measure(docs), fresh_path(spark, "quality"))
    kept = quality.judge(measured).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    return jaccard.keep_first(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not contaminated with benchmark passages."""
    index = materialize(phrases.build_index(docs), fresh_path(spark, "phrase-index"))
    found = phrases.summary(phrases.search(index, read_table(spark, folder, "benchmark")))
    bad = found.where("contaminated").select(F.col("doc_id").alias("bad_id"))
    return docs.join(bad, docs["doc_id"] == bad["bad_id"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def place(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and slot of every document of the finished corpus."""
    return sharding.shard(docs)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix_sources),
    ("sharding", place),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), fresh_path(spark, "corpus"))
    return docs
