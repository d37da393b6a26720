"""Quality votes on made-up good and bad texts."""

from __future__ import annotations

import random
import zlib

from roadscan.llm import classifier


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_votes_tell_held_out_texts_apart(spark):
    pick = random.Random(8)
    good = ["the", "road", "leads", "over", "a", "green", "hill", "and", "down", "again"]
    bad = ["$$$", "WIN", "###", "!!!", "FREE", "&&&", "CLICK"]
    rows = [(i, " ".join(pick.choices(bad if i % 4 == 0 else good, k=60)), None) for i in range(400)]
    odd = [(1000, "", None), (1001, None, None), (1002, "x", "own"), (1002, "x", "own")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    # Held-out labels are all wrong: they must not be learnt.
    labels = [(i, int(i % 4 != 0) ^ held_out(i)) for i, *_ in rows] + [(5000, 1), (5001, None)]
    model = classifier.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = classifier.score(docs, model).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.doc_id < 400:
            assert r.predicted == (r.doc_id % 4 != 0)
    empty = docs.limit(0)
    assert classifier.score(empty, classifier.fit(empty, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
