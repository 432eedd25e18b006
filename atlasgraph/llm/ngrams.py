"""Hashed byte n-grams of many texts at once, the features of the text models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from atlasgraph.llm.words import _LOWER, chunks, text_bytes


def text_ngrams(texts: pa.Array, size: int, bits: int, lower: bool = False
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All n-grams of ``size`` bytes of each whole text.

    Yields, for runs of consecutive texts, their number and for each n-gram
    the text it is of (from 0 within the run) and its hash of ``bits`` bits.
    No n-gram spans two texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for i, j in chunks(texts):
        data, at = text_bytes(texts.slice(i, j - i))
        if lower:
            data = _LOWER[data]
        n = max(0, len(data) - size + 1)
        value = np.zeros(n, np.uint32)
        for k in range(size):
            value = value * np.uint32(257) + data[k: k + n]
        value = (value * np.uint32(2654435769)) >> np.uint32(32 - bits)
        owner = np.repeat(np.arange(j - i, dtype=np.int64), np.diff(at))[:n]
        whole = np.arange(n) + size <= at[1:][owner]
        yield j - i, owner[whole], value[whole]
