"""Conversation tries against a plain reading of all prefixes; the chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from roadscan.llm import prefixtrie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain(rows: list[tuple], others: list[int] = ()) -> set[tuple]:
    talks = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(talks):
        talks[conv] = [t[2:] for t in sorted(talks[conv])]
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return {
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in convs if len(talks[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def talks(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for conv in range(60):
        length = pick.choice([1, 2, 4, 5, 8, 9, 13])
        for turn in range(length):
            # Few different texts make many shared beginnings.
            text = pick.choice(["hi", "hi", "hi", "höchst", None, ""])
            rows.append((conv * 7, turn if turn or conv % 5 else None, pick.choice(["user", None]) if turn > 3 else "user", text, "own"))
    return rows + rows[:9]


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_nodes_equal_a_plain_reading(spark, block_turns):
    rows = talks(block_turns)
    numbered = prefixtrie.number(spark.createDataFrame(rows, SCHEMA))
    got = prefixtrie.nodes(numbered, spark.createDataFrame([(3,), (0,), (-4,)], "conv_id long"), block_turns)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, [3, 0, -4])


def test_equal_and_turnless_conversations(spark):
    rows = [(c, t, "user", "same", None) for c in range(300) for t in range(5)]
    numbered = prefixtrie.number(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in prefixtrie.nodes(numbered).collect()} == plain(rows)
    nothing = numbered.limit(0)
    ids = spark.createDataFrame([(2,), (1,)], "conv_id long")
    assert {tuple(r) for r in prefixtrie.nodes(nothing, ids).collect()} == plain([], [2, 1])
    assert prefixtrie.nodes(nothing).count() == 0
