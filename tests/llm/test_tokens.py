"""Token counts and token files against encoding every text as a whole."""

from __future__ import annotations

import os
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from roadscan.llm import tokencounts, tokenfiles
from roadscan.llm.wordtokens import WordTokens

ODD = [
    "a<|endoftext|>b <|startoftext|>", "Café éa naïve ŒUVRE ªº ß İstanbul", "it's they'LL d'accord 'sup", "12½ x²y 3,5€",
    "漢字かな交じり文 the", "a b c\x1cd\x85e", "\U0001f600!? :-)", "ab̸ ≠", "The the THE, the.", "x" * 5000,
]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(rows) -> list[str]:
    return ODD + [r[1] for r in rows]


@pytest.fixture(scope="module")
def table(spark, texts):
    # Columns of the operators' own names must not disturb them.
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, part int").repartition(3)


def encoded(model: str, texts: list[str]) -> list[list[int]]:
    coder = Tokenizer.from_file(model)
    return [coder.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts(table, texts, model):
    want = {(i, len((t or "").encode()), len(ids), len(ids) > 50) for i, (t, ids) in enumerate(zip(texts, encoded(model, texts), strict=True))}
    assert {tuple(r) for r in tokencounts.count(table, model, limit=50).collect()} == want
    assert tokencounts.count(table.limit(0), model).count() == 0


def test_written_files_read_back(spark, table, texts, model, scratch):
    tokenfiles.write(table, f"{scratch}/tokens", model)
    got = tokenfiles.read(spark.read.parquet(f"{scratch}/tokens")).orderBy("doc_id").collect()
    at = 0
    for i, (row, ids) in enumerate(zip(got, encoded(model, texts), strict=True)):
        whole = array("I", [*ids, tokenfiles.END_ID]).tobytes()
        assert (row.doc_id, row.start, row.n_tokens) == (i, at, len(ids) + 1)
        assert bytes(row.ids) == whole and row.ids_crc32 == zlib.crc32(whole)
        at += len(ids) + 1


def test_words_are_learnt_again_after_a_full_cache(model, monkeypatch):
    monkeypatch.setattr("roadscan.llm.wordtokens.CACHED_WORDS", 3)
    with open(model, encoding="utf-8") as f:
        words = WordTokens(f.read(), len)
    first = words.values(["one", "two", "three", ""])
    assert first[3] == 0
    assert words.values(["four", "three", "one"])[1:] == [first[2], first[0]]
    assert words.values(["one", "four", "", "two"])[::3] == first[:2]
