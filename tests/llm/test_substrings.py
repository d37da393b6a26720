import numpy as np

from roadscan.llm import substrings


def test_suffix_order_sorts_and_counts_common_bytes():
    rows = np.random.default_rng(3).integers(0, 2, (600, 11), dtype=np.uint8)
    order, common = substrings.suffix_order(rows)
    ordered = [bytes(r) for r in rows[order]]
    assert ordered == sorted(map(bytes, rows)) and sorted(order.tolist()) == list(range(600))
    assert common[0] == 0
    for a, b, n in zip(ordered, ordered[1:], common[1:].tolist()):
        assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1] or a == b and n == 11


def test_long_repetitive_texts_over_many_blocks(spark):
    # Every byte of the long texts starts a suffix, all with the same leading bytes.
    texts = {1: "x" * 70_000 + "tail", 2: "x" * 150_000, 3: "y" * 49, 4: "y" * 60, 5: "ab" * 45_000, 6: "q" + "ab" * 40 + "x" * 50, 7: "x" * 20 + "\0" * 60, 8: "\0" * 50}
    first, expected = {}, {}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first.setdefault(text[k : k + 50], i) < i:
                gone[k : k + 50] = True
        expected[i] = int(gone.sum())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in substrings.remove_repeats(docs).collect()} == expected
    assert expected[2] == 150_000 and expected[8] == 50
