"""Hashes of words and word windows for whole batches of texts, in numpy.

Used inside Arrow tasks.  Texts are taken in chunks of a few megabytes, so memory
follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words between white space, and of words of ASCII letters, digits and all beyond ASCII.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for i below ``n`` or more, kept for the next chunk; grows with the longest one."""
    if (known := len(_powers.get(kind, ()))) < n:
        steps = np.full(max(n, 2 * known), base)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """``(index of the first text, texts)`` of up to ``CHUNK_BYTES``, or one longer text."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, texts[first:]


def words(texts: list[bytes], alphabet: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, ASCII letters in lower case, and where each text ends.

    Text ``i`` has the words ``ends[i - 1]:ends[i]``.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    inside = alphabet[data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE[_LOWER[data]] * _power("up", _BASE, len(data))[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * _power("down", _INVERSE, len(data))[start])
    stops = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(start, stops, "right")


def runs(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", _BASE, len(data))[: len(data)], out=total[1:])
    n = max(0, len(data) - width + 1)
    return mix((total[width : width + n] - total[:n]) * _power("down", _INVERSE, n)[:n])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values of ``hashes``."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def shingles(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted set of ``width``-word shingles of each text.

    A text of fewer words has its whole word sequence as the only shingle; one without
    words has none.
    """
    for _, part in chunks(texts):
        hashes, ends = words(part)
        grams, start = windows(hashes, width), 0
        for end in ends.tolist():
            if end - start >= width:
                yield distinct(grams[start : end - width + 1])
            elif end > start:
                yield windows(hashes[start:end], end - start) ^ np.uint64(end - start)
            else:
                yield grams[:0]
            start = end
