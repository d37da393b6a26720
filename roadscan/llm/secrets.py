"""Incremental secret scans over content-addressed text versions.

A version (a document, or one historical state of a file) is addressed by the
SHA-256 of its text, its blob.  A ledger table has a row for each blob and version
of a rule that has run over it, with what was found.  A scan reads only texts whose blob still lacks a
rule, each distinct blob once, adds the findings to the ledger, and joins the
ledger back to every version that holds the blob.  A changed rule gets a new
version and runs again; the others do not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscan.llm.exprs import let


@dataclass(frozen=True)
class Rule:
    """A pattern whose group ``group`` must have ``shortest`` characters or more.

    Matches are taken leftmost and without overlap before short ones are dropped.
    """

    kind: str
    version: int
    pattern: str
    group: int
    shortest: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"(AKIA[A-Z0-9]+)", 1, 16),
    # Shorter runs never count, so they need not be matched at all.
    Rule("hex", 1, r"([0-9a-f]{32,})", 1, 32),
)

#: Name for the blob beside the documents' own columns.
_ADDRESS = "_text_sha256"

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in ``text``, in code points, end exclusive."""

    def located(found: Column, between: Column) -> Column:
        # The pieces between matches give the positions: one piece before each match.
        def step(acc: Column, i: Column) -> Column:
            whole = F.get(found["whole"], i)
            start = acc["at"] + F.char_length(F.get(between, i))
            end = start + F.char_length(whole)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            long = F.char_length(F.get(found["part"], i)) >= rule.shortest
            return F.struct(end.alias("at"), F.when(long, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

        first = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found["whole"]) - 1), first, step, lambda acc: acc["spans"])

    found = F.struct(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"),
    )
    none = F.expr(f"cast(array() as {_SPANS})")
    hits = let(found, lambda f: let(F.split(text, rule.pattern), lambda between: located(f, between)))
    return F.when(text.rlike(rule.pattern), hits).otherwise(none)


def unseen(versions: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Distinct blobs that lack a rule: ``blob, text, seen`` (names of current rules already run)."""
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    none = F.expr("cast(array() as array<string>)")
    if ledger is None:
        return blobs.withColumn("seen", none)
    ran = ledger.where(_current(rules)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    return blobs.join(ran, "blob", "left").withColumn("seen", F.coalesce("seen", none)).where(F.size("seen") < len(rules))


def _current(rules: tuple[Rule, ...]) -> Column:
    return F.col("rule").isin([r.name for r in rules])


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows ``blob, rule, spans``: one for each rule that a blob has not seen."""
    ran = [
        F.when(~F.array_contains("seen", r.name), F.struct(F.lit(r.name).alias("rule"), _spans(F.col("text"), r, k).alias("spans")))
        for k, r in enumerate(rules)
    ]
    return blobs.select("blob", F.explode(F.array_compact(F.array(*ran))).alias("ran")).select("blob", "ran.*")


def scan(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, known: bool = False) -> DataFrame:
    """Bring the ledger up to date and return ``docs`` without text but with ``spans``.

    ``docs`` has ``text`` (null counts as empty) and any other columns, which stay as they
    are; one named ``spans`` is replaced.  Repeated rows each get the findings of their
    text.  ``known`` says that ``ledger_path`` already holds a ledger from an earlier scan;
    what rules have found that are no longer among ``rules`` stays there and is not
    returned.  Spans are in order of start, then of the rules.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    versions = docs.drop("spans").withColumn("text", text).withColumn(_ADDRESS, F.sha2(text, 256))
    ledger = spark.read.parquet(ledger_path) if known else None
    due = unseen(versions.select(F.col(_ADDRESS).alias("blob"), "text"), ledger, rules)
    scan_blobs(due, rules).write.mode("append").parquet(ledger_path)
    found = spark.read.parquet(ledger_path).where(_current(rules)).groupBy(F.col("blob").alias(_ADDRESS))
    # A scan that was cut off may have left a row twice.
    spans = F.sort_array(F.array_distinct(F.flatten(F.collect_list("spans"))))
    return versions.drop("text").join(found.agg(spans.alias("spans")), _ADDRESS).drop(_ADDRESS)


def summary(found: DataFrame) -> DataFrame:
    """Per document: spans by kind, and all of them as ``kind:start:end`` text with its SHA-256."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )
