"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

from roadscan.llm import variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_groups_equal_a_comparison_of_all_words(spark):
    pick = random.Random(3)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(6, 8))) for _ in range(250)}
    counts = {w: pick.choice([5, 5, 25, 30, 130, 700]) for w in sorted(words)} | {"o" * 3000: 5, "o" * 3001: 40, "o" * 3003: 9}
    got = variants.group(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and one_apart(w, o)] for w in counts}
    form = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert any(root(w) != form[w] for w in form)
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(got) == len(counts)


def test_words_of_texts(spark):
    rows = [(1, "Große STRASSE, große-straße ÀB"), (2, None), (3, ""), (4, "12 !"), (1, "große")]
    found = variants.runs(spark.createDataFrame(rows, "doc_id long, text string"))
    words = [r.word for r in found.collect()]
    assert sorted(words) == sorted(["große", "strasse", "große", "straße", "Àb", "große"])
    counts = variants.count(found, min_length=5, min_count=2)
    assert [tuple(r) for r in counts.collect()] == [("große", 3)]
    assert variants.group(counts.where("n > 3")).count() == 0
