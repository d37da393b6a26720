"""The stages of the corpus pipeline, each on what the one before kept; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(3, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, copied = text(20), text(90)
    rows = [(i, text(80), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(100, "too short", "en", "a", 0), (101, copied, "en", "a", 0), (102, copied, "en", "b", 0), (103, f"{copied} end", "en", "b", 0)]
    rows += [(104, f"{text(40)} {passage} {text(40)}", "en", "a", 0), (105, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    gone, ids = [{100, 105}, {102, 103}, {104}], {r[0] for r in rows}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch}/stage-{k}"
        stage(spark, docs, scratch).write.parquet(path)
        result = spark.read.parquet(path)
        kept = [r.doc_id for r in result.select("doc_id").collect()]
        if k < 3:
            ids -= gone[k]
            assert sorted(kept) == sorted(ids), name
        if k < 4:
            assert result.columns == docs.columns, name
        else:
            assert len(kept) == docs.count()
            assert all(0 <= r.shard < 24 for r in result.collect())
        assert set(kept) <= ids, name
        docs = result
