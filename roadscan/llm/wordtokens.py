"""Tokens of single words, for tokenizers whose tokens never span white space.

A tokenizer first splits a word into pre-tokens and then merges each one's letters into
tokens, which is the slow part.  Two facts are established once per tokenizer, by asking
it, and spare most of that work:

* which vocabulary strings, taken alone, come out as one token: such a pre-token needs no
  merging;
* which letters always stay in one pre-token with the letters around them: a run of these
  is a pre-token as it stands, and is looked up without the tokenizer's own splitting.

All other text, such as signs, digits, other scripts and special tokens, is left to the
tokenizer itself.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words kept by a worker.
CACHED_WORDS = 1 << 20

#: Bytes of text taken at once: a word is looked up once in them.
CHUNK_BYTES = 1 << 24


def whole_tokens(coder: Tokenizer) -> dict[str, int]:
    """The pre-tokens, as the model reads them, that are one token each, with its id."""
    end = getattr(coder.model, "end_of_word_suffix", None) or ""
    own = {v.removesuffix(end): i for v, i in coder.get_vocab(with_added_tokens=False).items() if v.endswith(end)}
    return {v: i for v, i in own.items() if [t.id for t in coder.model.tokenize(v)] == [i]}


def joined_letters(coder: Tokenizer) -> dict[str, str]:
    """Latin letters that never end a pre-token beside other letters, with the model's form of each."""
    if coder.pre_tokenizer is None:
        return {}
    tidy = coder.normalizer.normalize_str if coder.normalizer else str
    split = lambda text: [piece for piece, _ in coder.pre_tokenizer.pre_tokenize_str(tidy(text))]
    special = {t.content[0] for t in coder.get_added_tokens_decoder().values()}
    found = {}
    for c in filter(str.isalpha, map(chr, range(0x41, 0x100))):
        pieces = split(f"a{c}a") + split(f"{c}-") + split(f"a{c}'s")
        if len(split(f"a{c}a")) == 1 and pieces[1] == pieces[0][1:-1] and pieces[3] == pieces[0][:-1] and c not in special:
            found[c] = pieces[1]
    return {c: form for c, form in found.items() if found.get(c.lower()) == form}


def split(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(different words, number of each word in it, words up to the end of each text)``.

    Null texts have no words; a text that begins or ends with white space has an empty one.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), ends


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of up to ``CHUNK_BYTES``, or one longer text."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(size, dtype=np.int64), 0
    while at < len(texts):
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
        yield texts[at:stop]
        at = stop


class WordTokens:
    """What ``value`` makes of the token ids of each word, kept while a worker lives.

    ``value`` takes a list of ids; its results are added up over the parts of a word.
    """

    def __init__(self, model: str, value: Callable[[list[int]], Any]):
        self.coder = Tokenizer.from_str(model)
        self.value = value
        self.whole = whole_tokens(self.coder)
        forms = joined_letters(self.coder)
        self.forms = str.maketrans(forms)
        self.plain = all(forms.get(c) == c.lower() for c in string.ascii_letters)
        # A sign or digit must follow: a combining mark would change the last letter.
        self.leading = re.compile(f"[{''.join(forms)}]++(?![^\\x00-\\x7f])" if forms else r"(?!)")
        self.recent: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def values(self, words: list[str]) -> list[Any]:
        """The value of every one of the different ``words``."""
        if len(self.recent) > CACHED_WORDS // 2:
            # Words not met since the last change are forgotten.
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        missing = [i for i, v in enumerate(found) if v is None]
        other = []
        for i in missing:
            word = words[i]
            found[i] = self.recent[word] = self.older.get(word) or self._leading(word)
            if found[i] is None:
                other.append(i)
        coded = self.coder.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
        for i, c in zip(other, coded, strict=True):
            found[i] = self.recent[words[i]] = self.value(c.ids)
        return found

    def _leading(self, word: str) -> Any:
        """The value of a word that begins with a run of letters; None for others."""
        if self.plain and word.isascii() and word.isalpha():
            run = word.lower()
        elif letters := self.leading.match(word):
            run = letters[0].lower()
        else:
            return None
        first = self.recent.get(run)
        if first is None:
            piece = run if self.plain and run.isascii() else run.translate(self.forms)
            one = self.whole.get(piece)
            first = self.value([one] if one is not None else [t.id for t in self.coder.model.tokenize(piece)])
            self.recent[run] = first
        if len(run) == len(word):
            return first
        rest = word[len(run) :]
        after = self.recent.get(rest)
        if after is None:
            after = self.recent[rest] = self.value(self.coder.encode(rest, add_special_tokens=False).ids)
        return first + after
