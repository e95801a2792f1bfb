"""Word shingles of texts as 64-bit hashes, for whole Arrow batches at once.

Words are runs of anything but blank, tab and line breaks, with A-Z in lower case. A shingle is
a run of consecutive words; a text with fewer words is one shingle.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = 0x9E3779B97F4A7C15  # any odd number: its powers and their inverses exist modulo 2^64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letters() -> np.ndarray:
    """A value for each byte; A-Z have those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    values[65:91] = values[97:123]
    return values


_LETTERS = _letters()


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base % (1 << 64), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each text, with the
    number of all words at the end."""
    texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if ends[0] == ends[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    ends -= ends[0]
    inside = ~_BLANK[data]
    after = np.append(False, inside[:-1])
    after[ends[:-1][ends[:-1] < len(data)]] = False  # a word ends with its text
    starts = np.flatnonzero(inside & ~after)
    before = np.append(inside[1:], False)
    before[ends[1:][ends[1:] > 0] - 1] = False
    stops = np.flatnonzero(inside & ~before) + 1
    bits = max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_ODD, bits)[:len(data)], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(pow(_ODD, -1, 1 << 64), bits)[starts]
    return mixed(hashes), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `size` words, ascending; none for a text without words."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    shingles = np.zeros(len(words), np.uint64)
    last = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    for step in range(size):
        there = at + step < last
        part = mixed(words[np.minimum(at + step, max(0, len(words) - 1))] + np.uint64(step + 1))
        shingles = shingles * np.uint64(_ODD) + np.where(there, part, np.uint64(0))
    shingles = mixed(shingles)
    return [np.unique(shingles[a:a + (max(1, n - size + 1) if n else 0)])
            for a, n in zip(first[:-1].tolist(), counts.tolist(), strict=True)]
