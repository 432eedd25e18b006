"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of lengths matters for how well documents fit, and it has
no more entries than a sequence has tokens, so the plan is made on the driver
from that histogram alone:

1. **Patterns.** Pairs and triples of lengths that fill a sequence exactly.
2. **Fit.** Non-negative least squares finds how often to repeat each pattern
   so that together they use up the histogram; counts are rounded down.
3. **Residuals.** Lengths left over are packed by best fit, longest first,
   many equal sequences at a time.

Each document then finds its place by its length and its number among the
documents of that length. Texts are read once and never shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasgraph.llm.tokens import encoder, read_vocabulary
from atlasgraph.operators.stages import materialize


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   ranks_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """The place of every document in sequences of ``capacity`` tokens.

    A document is its text's tokens and an end token; a null text counts as
    empty. One longer than a sequence is cut into full pieces, the first of
    which takes what is over. Returns one row per piece: ``id_col``, ``piece``
    (from 0), ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id``, ``offset`` (its place there, without gaps) and, on
    request, ``ids``. Rows that repeat an id are packed as documents of their
    own. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def cut(batches):
        encode, seen, task = encoder(model.value), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = defaultdict(list)
            for row, text in enumerate(batch["text"]):
                ids = encode(text.as_py())
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    part = ids[a:b]
                    for name, value in (("row", row), ("piece", piece), ("start", a), ("length", b - a),
                                        ("ids_crc32", zlib.crc32(part)), ("nth", seen[b - a])):
                        rows[name].append(int(value))
                    if with_ids:
                        rows["ids"].append(part.astype(np.int32))
                    seen[b - a] += 1
            if rows:
                out = {"id": batch["id"].take(pa.array(rows["row"])), "piece": pa.array(rows["piece"], pa.int32()),
                       **{c: pa.array(rows[c], pa.int64()) for c in ("start", "length", "ids_crc32", "nth")},
                       "task": pa.array(np.full(len(rows["row"]), task, np.int32))}
                if with_ids:
                    out["ids"] = pa.array(rows["ids"], pa.list_(pa.int32()))
                yield pa.record_batch(out)

    ids = ", ids array<int>" if with_ids else ""
    pieces = materialize(texts.mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, nth long, task int{ids}"), "pieces")
    # Number the pieces of each length through: what earlier tasks have comes first.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))).select(
        "length", "task", F.coalesce("before", F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    def place(batches):
        keys, first, sequence, offset = places.value
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, _place_key(batch["length"].to_numpy(), rank), side="right") - 1
            columns = {c: batch[c] for c in batch.schema.names if c != "rank"}
            yield pa.record_batch(columns | {"sequence_id": sequence[at] + rank - first[at], "offset": offset[at]})

    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before")).drop(
        "nth", "task", "before").select("id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []),
                                        "rank")
    return ranked.mapInArrow(
        place, f"id {id_type}, piece int, start long, length long, ids_crc32 long{ids}, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)


def _place_key(length, rank):
    return np.asarray(length, np.int64) << 44 | rank


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: the key and number of the first, the
    sequence it goes to (the next ones to the next) and the offset there."""
    used, rows, sequence = defaultdict(int), [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((int(_place_key(length, used[length])), used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(np.ascontiguousarray(table[:, i]) for i in range(4))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with how many sequences follow it, that use up
    exactly ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = _patterns(left, capacity)
    if len(patterns):
        times = _least_squares(patterns, left.astype(float))
        for i in np.argsort(-times, kind="stable"):
            lengths = [int(x) for x in patterns[i] if x]
            n = min([int(times[i]), *(int(left[x]) // lengths.count(x) for x in lengths)])
            if n:
                np.subtract.at(left, lengths, n)
                plan.append((tuple(lengths), n))
    return plan + _best_fit(left, capacity)


def _patterns(left: np.ndarray, capacity: int, partners: int = 12) -> np.ndarray:
    """Two or three lengths that fill a sequence; 0 stands for none. For three,
    each length is tried with evenly spread ones and with the most frequent."""
    own = np.flatnonzero(left)
    found = [(a, capacity - a, 0) for a in own if a >= capacity - a > 0 and left[capacity - a]]
    often = own[np.argsort(-left[own], kind="stable")][:partners]
    for a in own[own * 3 >= capacity]:
        fitting = own[own < capacity - a]
        if len(fitting):
            spread = fitting[np.linspace(0, len(fitting) - 1, partners).astype(int)]
            for b in {int(x) for x in (*spread, *often) if x < capacity - a}:
                c = capacity - a - b
                if left[c]:
                    found.append(tuple(sorted((int(a), b, int(c)), reverse=True)))
    return np.array(sorted(set(found)), np.int64).reshape(-1, 3)


def _least_squares(patterns: np.ndarray, target: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeat counts, none negative, whose use of lengths comes closest to
    ``target``. All terms are positive, so multiplicative steps converge."""
    real = (patterns > 0).astype(float)
    wanted = (target[patterns] * real).sum(1)
    times = wanted / np.maximum(1, np.bincount(patterns.ravel(), minlength=len(target))[patterns].max(1)) / 3
    for _ in range(rounds):
        use = np.bincount(patterns.ravel(), (real * times[:, None]).ravel(), len(target))
        times *= wanted / np.maximum((use[patterns] * real).sum(1), 1e-12)
    return times


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence that has room."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # free tokens: patterns, times
    for length in np.flatnonzero(left)[::-1]:
        length, n = int(length), int(left[length])
        while n:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = min(capacity // length, n)
                pattern, times = (length,) * each, n // each
                room[capacity - each * length].append((pattern, times))
                n -= times * each
                continue
            pattern, times = room[free].pop()
            now = min(times, n)
            if times > now:
                room[free].append((pattern, times - now))
            if not room[free]:
                del room[free]
            room[free - length].append(((*pattern, length), now))
            n -= now
    return [x for found in room.values() for x in found]
