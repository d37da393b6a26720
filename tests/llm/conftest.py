"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Documents with copies, near copies, shared passages, nulls, empty and very long texts."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdeéñ") for _ in range(pick.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(30)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base.upper(), None, "", " \n\t", "one two", "One  two", text(9000)]
    texts += [f"{text(70)} {passage} {text(70)}" for _ in range(6)]
    texts += ["spam!! " * 80, "token = abcdefgh12 AKIA" + "Z" * 14 + " " + "0f" * 20, "password=token:abcdefghij"]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
