"""Connected components against a plain union of sets; all graphs are made up."""

from __future__ import annotations

import random

import pytest

from roadscan.llm import components as graph


def _smallest(edges: list[tuple]) -> dict[int, int]:
    """Each node's smallest connected node."""
    found = {x: {x} for e in edges if None not in e and e[0] != e[1] for x in e}
    for a, b in edges:
        if a in found and b in found and found[a] is not found[b]:
            found[a] |= found[b]
            for x in found[b]:
                found[x] = found[a]
    return {x: min(s) for x, s in found.items()}


@pytest.fixture()
def written(monkeypatch) -> list[str]:
    """The paths of all tables written on the way."""
    paths, write = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, path: (paths.append(path), write(df, path))[1])
    return paths


@pytest.mark.parametrize("tasks", [1, 7])
def test_components(spark, written, tasks):
    pick = random.Random(3)
    names = pick.sample(range(-(1 << 61), 1 << 61), 900)
    edges = list(zip(names[:300], names[1:301], strict=True))  # a path
    edges += [(names[400], x) for x in names[401:500]]  # a hub
    edges += [tuple(pick.sample(names[500:], 2)) for _ in range(250)]
    edges += [edges[0], edges[0][::-1], (names[350], names[350]), (None, names[351]), (names[352], None)]
    pick.shuffle(edges)
    table = spark.createDataFrame(edges, "a long, b long").repartition(tasks)
    got = [tuple(r) for r in graph.components(table).select("node", "component").collect()]
    assert sorted(got) == sorted(_smallest(edges).items())
    # The edges of one task are connected there: no rounds of joins, each of which costs the driver memory.
    assert tasks > 1 or len(written) == 2


def test_no_edges(spark):
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
