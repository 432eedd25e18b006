"""Splitting whole texts into words and hashing word windows, in bulk.

The functions work on the bytes of many texts at once with numpy, inside
Spark's Arrow tasks. A word is a longest run of bytes other than space and
the control characters 9 to 13; all of these are single bytes in UTF-8, so a
word is the same whether it is cut from bytes or from characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time: the hashing needs about 50 bytes of memory
# for each. A longer text is still handled whole, alone.
CHUNK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_U = np.uint64
_GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + _U(1)) * _U(_GOLDEN))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            both = []
            for base in (self.base, self.inverse):
                a = np.full(size, base, dtype=np.uint64)
                a[0] = 1
                both.append(np.cumprod(a, dtype=np.uint64))
            if size > 8 * CHUNK_BYTES:  # one giant text; don't hold on to its tables
                return both[0], both[1]
            self.up, self.down = both
        return self.up, self.down


_BY_BYTE = _Powers(0xD1342543DE82EF95)
_BY_WORD = (_Powers(0xA0761D6478BD642F), _Powers(0xE7037ED1A0B428DB))


def _span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-weighted sums of values[start:end], equal for equal contents."""
    up, down = powers.get(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[end] - total[start]) * down[start]


@dataclass
class Words:
    """The words of some texts. ``data`` holds the bytes; word i is
    data[start[i]:end[i]]; text t has the words first[t] to first[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return mix(_span_sums(_BYTE_VALUES[self.data], self.start, self.end, _BY_BYTE)
                   + (self.end - self.start).astype(np.uint64))

    def window_starts(self, size: int) -> np.ndarray:
        """Indices of the words that begin ``size`` words of one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        return np.flatnonzero(left >= size)


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """64-bit hashes of ``size`` consecutive word hashes from each start. The
    two seeds give independent hashes."""
    return mix(_span_sums(words, starts, starts + size, _BY_WORD[seed]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and their n + 1 offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    a = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(a):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = a.buffers()
    at = np.frombuffer(offsets, np.int64)[a.offset: a.offset + len(a) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes, or of one text."""
    _, at = text_bytes(texts)
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
        yield i, j
        i = j


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` turns A-Z into a-z first."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    before = np.zeros(len(data), dtype=bool)  # the byte before belongs to the same text and to a word
    before[1:] = inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:] & before[1:]
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, at))
