"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscan.plans.workspace import fresh_path, materialize

#: Edges that a task draws together at once.
CHUNK = 1 << 20


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes as ``a, b``, each leading to the smallest node in reach."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, (a, b) = np.arange(len(ids)), np.split(at, 2)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    leaf = root != np.arange(len(ids))
    return ids[leaf], ids[root[leaf]]


def _drawn_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a task as stars, in both directions."""

    def stars() -> pa.RecordBatch:
        a, b = _stars(*(np.concatenate([x[k].to_numpy() for x in held]) for k in ("a", "b")))
        return pa.record_batch([np.concatenate([a, b]), np.concatenate([b, a])], names=["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= CHUNK:
            yield stars()
            held, n = [], 0
    if held:
        yield stars()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a, b``); a component is its smallest node.

    Each task first draws the chains among its own edges together.  Small graphs are stars
    then and done; others need fewer rounds.  A round is a dozen shuffles and joins, and
    Spark's driver holds plans and threads for each.

    Every round finds the smallest component next to each component and merges the two,
    following a chain of merges one step further.  Each round is a written table.
    Nothing but whether a node changed reaches the driver.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").where("a <> b").mapInArrow(_drawn_together, "a long, b long").distinct()
    both = materialize(both, fresh_path(spark, "edges"))
    near = F.min("b")
    # Where every node with a smaller neighbour has no other one, each component is a star around its smallest node.
    nodes = both.groupBy(F.col("a").alias("node")).agg(F.least(near, F.first("a")).alias("component"), ((near < F.first("a")) & (F.count("*") > 1)).alias("between"))
    nodes = materialize(nodes, fresh_path(spark, "components"))
    stars = nodes.where("between").isEmpty()
    nodes = nodes.select("node", "component")
    if stars:
        return nodes
    while True:
        around = both.join(nodes, both["b"] == nodes["node"]).groupBy("a").agg(F.min("component").alias("near"))
        seen = nodes.join(around, nodes["node"] == around["a"]).select("node", "component", F.least("component", "near").alias("near"))
        merges = seen.groupBy(F.col("component").alias("old")).agg(F.min("near").alias("into"))
        onward = merges.select(F.col("old").alias("via"), F.col("into").alias("end"))
        merges = merges.join(onward, merges["into"] == onward["via"], "left").select("old", F.least("into", "end").alias("into"))
        step = nodes.join(merges, nodes["component"] == merges["old"]).select("node", F.col("into").alias("component"), "old")
        step = materialize(step, fresh_path(spark, "components"))
        changed = step.where("component <> old").limit(1).count()
        nodes = step.select("node", "component")
        if not changed:
            return nodes
