"""Number of tokens of every text, without tokenising most of it.

Each worker keeps the token count of every word it has met (see ``wordtokens``).  A word
whose letters are one vocabulary string that stands as one token counts as one at once;
only the rest is merged, and each such word once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadscan.llm import wordtokens
from roadscan.llm.wordtokens import WordTokens

#: Tokens that fit in one training sequence.
LIMIT = 2048

#: Word counts by tokenizer, kept while a Python worker lives.
_loaded: dict[int, WordTokens] = {}


def count(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is a file of the tokenizers library whose tokens never span white
    space.  Nothing is added to a text and nothing cut off; strings of special tokens
    in it count as the library takes them, as one token.  A null text is empty and has
    no tokens.  Repeated rows are counted each; other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = zlib.crc32(model.value.encode())
        # Tasks already use all cores; threads of their own would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if name not in _loaded:
            _loaded[name] = WordTokens(model.value, len)
        for batch in batches:
            numbers = [np.zeros(0, np.int64)]
            for texts in wordtokens.chunks(batch["text"]):
                words, index, ends = wordtokens.split(texts)
                upto = np.cumsum(np.array(_loaded[name].values(words), np.int64)[index])
                numbers.append(np.diff(np.concatenate(([0], upto))[ends], prepend=0))
            numbers = np.concatenate(numbers)
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            columns = [batch["doc_id"], sizes, pa.array(numbers), pa.array(numbers > limit)]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
