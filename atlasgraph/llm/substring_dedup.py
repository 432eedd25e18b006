"""Removing long passages that occur more than once in a corpus.

A passage is repeated when ``window`` consecutive words of it also start at
another place, in the same document or another one. Every word that such a
window covers is removed, at all places: a repeated passage is boilerplate,
so none of its places is the original.

How repeats are found:

1. Each document is cut into non-overlapping reference blocks of
   ``(window + 1) // 2`` words; any window holds at least one whole block of
   its own document. The index holds the hash of every block.
2. Every rolling window of one block's length probes that index. A hit is a
   block's text that occurs at a second place.
3. Hits are extended: each full window around a hit is compared by an 80-bit
   or longer fingerprint of all its words, and windows that lie next to each
   other join into maximal exact repeats.

The probes are what moves most, so they move as sorted arrays of 32-bit
fingerprints, once per group of documents: a passage that a third of all
documents share is sent once per group, not once per document. Wrong hits of
short fingerprints only cost time, as step 3 compares anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.llm.tables import shuffle_partitions, text_size
from atlasgraph.llm.words import Words, chunks, split_words, window_hashes

# Bytes of text in one group of documents, which one task holds at a time.
GROUP_BYTES = 8 << 20

_SENT = "bucket int, grp int, once binary, more binary, blocks binary"
_FOUND = "grp int, found binary"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Each document without the passages that repeat.

    Returns one row per input row: ``id_col``, ``text`` (the kept words joined
    by single spaces), ``n_words`` and ``n_removed``. A null text counts as
    one without words and gives an empty text. Equal rows and repeated ids
    stay separate documents, so two equal long rows lose all their words.
    Other columns of ``docs`` are ignored.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    spark = docs.sparkSession
    block = (window + 1) // 2
    parts = shuffle_partitions(spark)
    groups = max(parts, text_size(docs, text_col) // GROUP_BYTES)
    buckets = 2 * parts
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        F.pmod(F.xxhash64("id", "text"), F.lit(groups)).cast("int").alias("grp"), "id", "text"
    ).repartition(parts, "grp")
    id_type = texts.schema["id"].dataType.simpleString()

    def probes(table: pa.Table) -> pa.Table:
        rolled, blocks = [], []
        for words in _pieces(table):
            starts, found = _rolled(words, block)
            rolled.append(found)
            place = starts - np.repeat(words.first[:-1], words.counts)[starts]
            blocks.append(found[place % block == 0])
        return _send(table["grp"][0].as_py(), buckets, np.concatenate(rolled), np.uint32,
                     np.concatenate(blocks))

    def repeated_blocks(table: pa.Table) -> pa.Table:
        index = np.unique(np.concatenate(_arrays(table["blocks"], np.uint32)))
        return _answer(table, np.uint32, index)

    def full_windows(docs_: pa.Table, hits: pa.Table) -> pa.Table:
        if not docs_.num_rows or not hits.num_rows:
            return _send(0, buckets, np.zeros(0, np.uint64), np.uint64)
        known, where, what = _Set(_arrays(hits["found"], np.uint32)), [], []
        for words in _pieces(docs_):
            starts, found = _rolled(words, block)
            hit = np.zeros(len(words.start) + 1, np.int32)
            hit[starts + 1] = known.has(found.astype(np.uint32))
            hit = np.cumsum(hit)
            at = words.window_starts(window)
            at = at[hit[at + window - block + 1] > hit[at]]
            hashes = words.hashes()
            where.append(window_hashes(hashes, at, window, 0))
            what.append(window_hashes(hashes, at, window, 1))
        return _send(docs_["grp"][0].as_py(), buckets, np.concatenate(what), np.uint64,
                     where=np.concatenate(where))

    def repeated_windows(table: pa.Table) -> pa.Table:
        return _answer(table, np.uint64)

    def cut(docs_: pa.Table, repeats: pa.Table) -> pa.Table:
        known = _Set(_arrays(repeats["found"], np.uint64)) if repeats.num_rows else None
        texts_, n_words, n_removed = [], [], []
        for words in _pieces(docs_):
            covered = np.zeros(len(words.start) + 1, np.int64)
            if known is not None:
                at = words.window_starts(window)
                at = at[known.has(window_hashes(words.hashes(), at, window, 1))]
                covered[at] += 1
                covered[at + window] -= 1
            keep = np.cumsum(covered)[:-1] == 0
            texts_.append(join_words(words, keep))
            n_words.append(words.counts)
            kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
            n_removed.append(words.counts - np.diff(kept))
        if not texts_:
            return pa.table({"id": docs_["id"], "text": pa.array([], pa.string()),
                             "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        return pa.table({"id": docs_["id"], "text": pa.chunked_array(texts_),
                         "n_words": np.concatenate(n_words).astype(np.int64),
                         "n_removed": np.concatenate(n_removed).astype(np.int64)})

    def answered(sent: DataFrame, fn) -> DataFrame:
        return (sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(fn, _FOUND)
                .repartition(parts, "grp").groupBy("grp"))

    by_group = texts.groupBy("grp")
    hits = answered(by_group.applyInArrow(probes, _SENT), repeated_blocks)
    repeats = answered(by_group.cogroup(hits).applyInArrow(full_windows, _SENT), repeated_windows)
    out = by_group.cogroup(repeats).applyInArrow(
        cut, f"id {id_type}, text string, n_words long, n_removed long")
    return out.withColumnRenamed("id", id_col)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, size = words.start[keep], (words.end - words.start)[keep]
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]  # kept words before each text
    gap = np.ones(len(start), np.int64)
    gap[kept[:-1][kept[:-1] < kept[1:]]] = 0
    ends = np.cumsum(size + gap)
    before = np.cumsum(size) - size
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    each = np.arange(int(size.sum()))
    out[each + np.repeat(ends - size - before, size)] = words.data[each + np.repeat(start - before, size)]
    offsets = np.concatenate([[0], ends])[kept].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(kept) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)])


class _Set:
    """A set of integers that answers for many values at once."""

    def __init__(self, arrays: list[np.ndarray]):
        self.values = np.unique(np.concatenate(arrays))
        bits = max(16, min(24, int(len(self.values)).bit_length() + 4))
        self.mask = self.values.dtype.type((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.values & self.mask] = True

    def has(self, x: np.ndarray) -> np.ndarray:
        out = self.seen[x & self.mask]  # most values end here
        maybe = np.flatnonzero(out)
        at = np.searchsorted(self.values, x[maybe])
        at[at == len(self.values)] = 0
        out[maybe] = self.values[at] == x[maybe] if len(self.values) else False
        return out


def _pieces(table: pa.Table):
    texts = table["text"].combine_chunks()
    for i, j in chunks(texts):
        yield split_words(texts.slice(i, j - i))


def _rolled(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = words.window_starts(size)
    return starts, window_hashes(words.hashes(), starts, size)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]


def _send(group: int, buckets: int, values: np.ndarray, kind: type,
          blocks: np.ndarray | None = None, where: np.ndarray | None = None) -> pa.Table:
    """One row per bucket with the group's distinct fingerprints of that
    bucket: those seen once, those seen more often, and those of blocks.
    ``where`` gives the bucket; without it the upper half of the value does."""
    def dealt(x: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = ((by >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint64)
        if kind is np.uint32:
            both = np.sort(bucket << np.uint64(32) | x & np.uint64(0xFFFFFFFF))
            return both >> np.uint64(32), both
        order = np.lexsort((x, bucket))
        return bucket[order], x[order]

    def columns(bucket: np.ndarray, x: np.ndarray) -> pa.Array:
        ends = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64)) * np.dtype(kind).itemsize
        return pa.Array.from_buffers(pa.binary(), buckets, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(x.astype(kind))])

    bucket, x = dealt(values, values if where is None else where)
    first = np.ones(len(x), bool)
    first[1:] = (x[1:] != x[:-1]) | (bucket[1:] != bucket[:-1])
    size = np.diff(np.append(np.flatnonzero(first), len(x)))
    bucket, x = bucket[first], x[first]
    once = size == 1
    own = dealt(np.unique(blocks), np.unique(blocks)) if blocks is not None else (bucket[:0], x[:0])
    out = pa.table({
        "bucket": pa.array(np.arange(buckets, dtype=np.int32)), "grp": pa.array(np.full(buckets, group, np.int32)),
        "once": columns(bucket[once], x[once]), "more": columns(bucket[~once], x[~once]), "blocks": columns(*own)})
    return out.filter(pa.array(np.isin(np.arange(buckets), bucket)))


def _answer(table: pa.Table, kind: type, index: np.ndarray | None = None) -> pa.Table:
    """To each group, which of its fingerprints occur at two places or more."""
    once, more = _arrays(table["once"], kind), _arrays(table["more"], kind)
    everything = np.sort(np.concatenate(once + more + more))
    repeated = np.unique(everything[1:][everything[1:] == everything[:-1]])
    if index is not None:
        repeated = np.intersect1d(repeated, index, assume_unique=True)
    groups, found = [], []
    if len(repeated):
        known = _Set([repeated])
        for group, a, b in zip(table["grp"].to_pylist(), once, more, strict=True):
            own = np.concatenate([a[known.has(a)], b[known.has(b)]])
            if len(own):
                groups.append(group)
                found.append(own.tobytes())
    return pa.table({"grp": pa.array(groups, pa.int32()), "found": pa.array(found, pa.binary())})
