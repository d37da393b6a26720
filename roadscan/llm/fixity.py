"""Fixity audits of WARC archives with Merkle trees.

Records are hashed, and so are ordered ranges of offsets: a leaf covers
``LEAF_BYTES`` of an archive, a node the ranges of ``FANOUT`` children.  Two replicas
with equal roots are equal.  Where roots differ, only the children of differing nodes
are compared, level by level, down to the leaves that differ.  Below these, records are
matched by archive and page, and their digests tell which are damaged.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadscan.plans.workspace import fresh_path, materialize

#: Pages in one archive, by id.
PER_ARCHIVE = 10_000

LEAF_BYTES = 1 << 16
FANOUT = 16
#: Levels above the leaves: a root covers LEAF_BYTES * FANOUT**LEVELS bytes, 64 GB.
LEVELS = 5


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC records: ``archive, offset, page_id, record``.

    Records of an archive follow each other in order of ``page_id``; null text is empty.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nContent-Type: text/html\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")), F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    archive = F.floor(F.col("page_id") / PER_ARCHIVE)
    return pages.select(archive.alias("archive"), "page_id", record.alias("record"))


def record_digests(records: DataFrame) -> DataFrame:
    """``archive, offset, length, page_id, digest`` of every record, without its bytes."""
    hashed = records.select("archive", "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def tree(digests: DataFrame) -> list[DataFrame]:
    """The levels of all archives' trees, leaves first: ``archive, node, digest``."""
    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    entry = F.struct("offset", "length", "digest")
    levels = []
    rows = digests.select("archive", leaf.alias("node"), entry.alias("entry"))
    for _ in range(LEVELS + 1):
        joined = F.array_join(F.transform(F.sort_array(F.collect_list("entry")), lambda e: F.to_json(e)), "\n")
        level = rows.groupBy("archive", "node").agg(F.sha2(joined, 256).alias("digest"))
        levels.append(materialize(level, fresh_path(digests.sparkSession, "merkle")))
        rows = levels[-1].select("archive", F.floor(F.col("node") / FANOUT).alias("node"), F.struct("node", "digest").alias("entry"))
    return levels


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has, with both sides' rows."""
    a, b = one.alias("a"), other.alias("b")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return a.join(b, same, "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of ``replica``: ``archive, offset, page_id, length, fault``.

    Both sides are record digests.  ``fault`` is ``altered``, ``missing`` (from the
    replica) or ``extra``; ``offset`` and ``length`` are the original's where it has the
    record.  A record lost from the middle, or grown longer, is one fault.  Repeated
    records are compared by number.  Equal replicas, and empty ones, give no rows.
    """
    sides = [materialize(d, fresh_path(d.sparkSession, "digests")) for d in (original, replica)]
    trees = [tree(d) for d in sides]
    suspects = None
    for level in range(LEVELS, -1, -1):
        nodes = [t[level] for t in trees]
        if suspects is not None:
            nodes = [_below(n, F.floor(F.col("node") / FANOUT), suspects) for n in nodes]
        found = _differing(*nodes, ["archive", "node"])
        suspects = found.select(F.coalesce("a.archive", "b.archive").alias("in_archive"), F.coalesce("a.node", "b.node").alias("in_node"))
        suspects = materialize(suspects, fresh_path(original.sparkSession, "suspects"))
    return _faults(*[_below(d, F.floor(F.col("offset") / LEAF_BYTES), suspects) for d in sides])


def _faults(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ, matched by what they are, not where: a lost one shifts all later ones."""
    record, same = ["archive", "page_id"], ["archive", "page_id", "digest"]

    def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("offset")))

    def matched(keys: list[str]) -> Column:
        return reduce(and_, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "copy"]])

    a, b = (numbered(d, same) for d in (original, replica))
    # Intact copies cancel out one by one; what is left of a record pairs up as altered.
    left = a.alias("a").join(b.alias("b"), matched(same), "left_anti")
    right = b.alias("b").join(a.alias("a"), matched(same), "left_anti")
    pairs = numbered(left, record).alias("a").join(numbered(right, record).alias("b"), matched(record), "full")
    fault = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "extra").otherwise("altered")
    either = [F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("archive", "offset", "page_id", "length")]
    return pairs.select(*either, fault.alias("fault"))


def _below(rows: DataFrame, parent: Column, suspects: DataFrame) -> DataFrame:
    inside = F.col("archive").eqNullSafe(F.col("in_archive")) & (parent == F.col("in_node"))
    return rows.join(suspects, inside, "left_semi")
