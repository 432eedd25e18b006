"""Packing documents as they come, with a fixed number of open windows.

Each task holds at most ``open_windows`` windows of ``capacity`` tokens. A
document goes whole into the open window with the least room that still takes
it. When none does, the fullest window is emitted, topped up with the first
tokens of that document; what is left of it opens a new window. So a task needs
the same memory for any number of documents, and every emitted window is full.

The windows still open when the tasks end are merged: laid end to end and cut
every ``capacity`` tokens. Where their last tokens don't fill a window, they are
cut into lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.llm.tokens import encoder, read_vocabulary
from atlasgraph.operators.stages import materialize

_TASK_BITS = 33  # a window's number within its task lies below these bits
BATCH_PIECES = 4096  # pieces a task hands on at a time


class OpenWindows:
    """The open windows of one task. A window is a list of pieces; a piece is
    ``(row, start, ids)``, some consecutive ids of a document."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.windows: list[list[tuple]] = []
        self.room: list[int] = []

    def add(self, row, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take in a document; yields the windows that this fills."""
        start = 0
        while len(ids) - start >= self.capacity:
            yield [(row, start, ids[start: start + self.capacity])]
            start += self.capacity
        while start < len(ids):
            left = len(ids) - start
            best = min((i for i, room in enumerate(self.room) if room >= left), key=self.room.__getitem__, default=None)
            if best is None and len(self.windows) < self.most:
                self.windows.append([])
                self.room.append(self.capacity)
                best = len(self.windows) - 1
            elif best is None:
                best = self.room.index(min(self.room))
            now = min(left, self.room[best])
            # A view would keep the whole document's ids in memory.
            self.windows[best].append((row, start, ids[start: start + now].copy()))
            self.room[best] -= now
            start += now
            if not self.room[best]:
                del self.room[best]
                yield self.windows.pop(best)


def pack_in_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                    open_windows: int = 64, ranks_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """The place of every token in sequences of at most ``capacity`` tokens.

    A document is its text's tokens and an end token; a null text counts as
    empty. Returns one row per piece: ``id_col``, ``start`` (tokens of its
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens`` (of its whole document), ``sequence_id``,
    ``offset`` (its place there, without gaps) and, on request, ``ids``. Every
    sequence is full but for a few at the end, whose lengths are powers of two.
    Documents are packed in the order in which tasks read them. Rows that repeat
    an id are documents of their own. Other columns of ``docs`` are ignored.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = (f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, "
               "doc_tokens long, sequence_id long, offset long, ids binary")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def pack(batches):
        encode, task = encoder(vocabulary.value), TaskContext.get().partitionId()
        packer, number, out = OpenWindows(capacity, open_windows), task << _TASK_BITS, _Pieces(with_ids)
        for batch in batches:
            for id_, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py())
                for window in packer.add((id_, len(ids)), ids):
                    out.add(window, number)
                    number += 1
                    if len(out) >= BATCH_PIECES:
                        yield out.take(batch.schema.field("id").type)
            yield out.take(batch.schema.field("id").type)
        if packer.windows:
            for window in packer.windows:
                out.add(window, None)
            yield out.take(batch.schema.field("id").type)

    packed = materialize(texts.mapInArrow(pack, columns + ", place long, task int"), "windows")
    full = packed.where("sequence_id is not null")
    merged = _merge_open(packed.where("sequence_id is null"), capacity, columns, with_ids)
    out = full.select(merged.columns).unionByName(merged)
    ids = [F.col("ids")] if with_ids else []
    return out.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                      *ids)


class _Pieces:
    """Rows of pieces to hand on. Pieces of open windows have no sequence yet;
    they keep their ids and their ``place`` among all tokens the task leaves."""

    def __init__(self, with_ids: bool):
        self.with_ids, self.rows, self.place = with_ids, [], 0

    def __len__(self) -> int:
        return len(self.rows)

    def add(self, window: list[tuple], number: int | None) -> None:
        offset = 0
        for (id_, tokens), start, ids in window:
            keep = ids.tobytes() if self.with_ids or number is None else None
            self.rows.append((id_, start, len(ids), zlib.crc32(ids), tokens, number, offset, keep,
                              self.place if number is None else None))
            offset += len(ids)
            self.place += len(ids) if number is None else 0

    def take(self, id_type: pa.DataType) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "place"]
        types = [id_type, *[pa.int64()] * 6, pa.binary(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 9, types, strict=True)]
        task = pa.array(np.full(len(rows), TaskContext.get().partitionId(), np.int32))
        return pa.record_batch([*columns, task], names=[*names, "task"])


def _merge_open(left: DataFrame, capacity: int, columns: str, with_ids: bool) -> DataFrame:
    """Sequences of the pieces that were left in open windows, cut where one ends."""
    spark, first, total = left.sparkSession, {}, 0
    for row in left.groupBy("task").agg(F.sum("length").alias("n")).orderBy("task").collect():  # one row a task
        first[row["task"]] = total
        total += row["n"]
    before = spark.createDataFrame(list(first.items()), "task int, before long")
    # Where the last sequences begin and end: the largest power of two first.
    rest = total % capacity
    edges = np.cumsum([total - rest] + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1])

    def cut(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                ids, done = np.frombuffer(r["ids"], "<u4"), 0
                while done < len(ids):
                    here = r["before"] + r["place"] + done
                    if here < edges[0]:
                        opening = here - here % capacity
                        end = opening + capacity
                    else:
                        k = int(np.searchsorted(edges, here, side="right"))
                        opening, end = int(edges[k - 1]), int(edges[k])
                    part = ids[done: done + end - here]
                    rows.append((r["id"], r["start"] + done, len(part), zlib.crc32(part), r["doc_tokens"],
                                 -1 - opening, here - opening, part.tobytes() if with_ids else None))
                    done += len(part)
            names = [c.split()[0] for c in columns.split(", ")]
            types = [batch.schema.field("id").type, *[pa.int64()] * 6, pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 8, types,
                                                                  strict=True)], names=names)

    return left.join(F.broadcast(before), "task").select(
        "id", "start", "doc_tokens", "ids", "place", "before").mapInArrow(cut, columns)
