"""Named corpus queries over a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscan.llm import classifier, jaccard, mixing, phrases, quality, secrets, sharding, substrings, tokencounts, tokenfiles
from roadscan.plans.workspace import fresh_path, materialize
from roadscan.sources.files import read_table


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, their spans and a digest of them."""
    docs = read_table(spark, folder, "documents")
    found = secrets.scan(docs.select("doc_id", "text"), fresh_path(spark, "secret-ledger"))
    return secrets.summary(found)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether it is contaminated."""
    index = phrases.build_index(read_table(spark, folder, "documents"))
    index = materialize(index, fresh_path(spark, "phrase-index"))
    return phrases.summary(phrases.search(index, read_table(spark, folder, "benchmark"), reach=phrases.REACH))


def shingle_links(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to."""
    return jaccard.link_documents(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = read_table(spark, folder, "documents")
    measured = materialize(quality.measure(docs), fresh_path(spark, "quality"))
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with target weights takes from every document."""
    sizes = materialize(mixing.sized(read_table(spark, folder, "documents")), fresh_path(spark, "mix-sizes"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.copies(sizes).select("doc_id", "size", "source_size", "target", taken)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; equal texts stay together and shards are even in bytes."""
    placed = sharding.shard(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document from its most similar labelled documents."""
    docs = read_table(spark, folder, "documents")
    return classifier.score(docs, classifier.fit(docs, read_table(spark, folder, "labels")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to coded files, and read back their place and checksum."""
    path = fresh_path(spark, "tokens")
    tokenfiles.write(read_table(spark, folder, "documents"), path, tokenfiles.default_tokenizer())
    return tokenfiles.read(spark.read.parquet(path)).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    return tokencounts.count(read_table(spark, folder, "documents"), tokenfiles.default_tokenizer())


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that earlier documents have."""
    left = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
