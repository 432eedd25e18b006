"""Mining hard negatives: for an anchor vector and one of its positives, the
most similar vectors of other labels that are still clearly less similar.

The anchors are a stated query set; every one is compared with all vectors. They
are sent to the tasks in blocks of bounded size, and the vectors stay where they
are stored. A task keeps the best few vectors of each anchor only.

Most pairs are settled without their product. A vector is cut into segments,
and each segment's mean and deviation are stored. The part that a segment of two
vectors adds to their product lies within the product of the means, plus or
minus the product of the deviations, times its length. The sums of these bounds
rule pairs out, first with one segment, then with four and with sixteen; only
what is left is multiplied. The bounds decide the speed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasgraph.operators.stages import materialize

SEGMENTS = (1, 4, 16)
BLOCK_BYTES, BLOCK_ANCHORS = 64 << 20, 16_384  # limits of one block of anchors
TILE_ANCHORS, TILE_VECTORS = 256, 4096  # compared at a time
FEW = 0.1  # share of a tile's pairs from which they are handled one by one
ROUNDING = 1e-5  # of the vectors' lengths, as summaries are stored in single precision


@dataclass
class Vectors:
    """Vectors of one length with their segments' means and deviations, each
    times the root of the segment's length, by number of segments."""

    id: np.ndarray
    label: np.ndarray
    x: np.ndarray
    norm: np.ndarray
    mean: list[np.ndarray]
    deviation: list[np.ndarray]

    def take(self, at) -> Vectors:
        return Vectors(self.id[at], self.label[at], self.x[at], self.norm[at], [m[at] for m in self.mean],
                       [d[at] for d in self.deviation])


def _edges(size: int) -> np.ndarray:
    """Where the smallest segments begin and end; shorter vectors have fewer."""
    most = max((n for n in SEGMENTS if n <= size), default=0)
    return np.linspace(0, size, most + 1).astype(int)


def summarise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the deviation of the smallest segments of each row."""
    edges = _edges(x.shape[1])
    parts = [x[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    shape = (len(x), len(parts))
    return (np.array([p.mean(1) for p in parts]).T.reshape(shape), np.array([p.std(1) for p in parts]).T.reshape(shape))


def read_vectors(table: pa.Table | pa.RecordBatch) -> Iterator[Vectors]:
    """The vectors of stored rows, by length."""
    sizes = np.diff(_list(table["v"]).offsets.to_numpy())
    for size in np.unique(sizes):
        own = table.filter(pa.array(sizes == size)) if (sizes != size).any() else table
        x, mean, deviation = (_list(own[c]).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(own[c]), -1)
                              if size else np.zeros((len(own[c]), 0)) for c in ("v", "mean", "deviation"))
        length = np.diff(_edges(size)).astype(float)
        levels = [_merged(mean, deviation, length, n) for n in SEGMENTS if n <= size]
        yield Vectors(own["id"].to_numpy(), own["label"].to_numpy(), x, np.sqrt((x ** 2).sum(1)),
                      [m for m, _ in levels], [d for _, d in levels])


def _merged(mean: np.ndarray, deviation: np.ndarray, length: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The summaries of ``n`` segments, from those of the smallest ones."""
    def total(values: np.ndarray) -> np.ndarray:
        return values.reshape(len(values), n, -1).sum(2)

    whole, sums = total(length[None]), total(length * mean)
    squares = total(length * (mean ** 2 + deviation ** 2))
    return sums / np.sqrt(whole), np.sqrt(np.maximum(squares - sums ** 2 / whole, 0))


def _list(column: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def close_pairs(a: Vectors, b: Vectors, low: np.ndarray, high: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs (a[i], b[j]) with a product from low[i] to high[i], and it."""
    few = False
    for x_mean, x_off, y_mean, y_off in zip(a.mean, a.deviation, b.mean, b.deviation, strict=True):
        if few:
            mid = (x_mean[i] * y_mean[j]).sum(1)
            off = (x_off[i] * y_off[j]).sum(1) + ROUNDING * a.norm[i] * b.norm[j]
            near = (mid + off >= low[i]) & (mid - off <= high[i])
            i, j = i[near], j[near]
        else:
            mid = x_mean @ y_mean.T
            off = x_off @ y_off.T + ROUNDING * a.norm[:, None] * b.norm
            near = (mid + off >= low[:, None]) & (mid - off <= high[:, None])
            few = near.mean() <= FEW
            if few:
                i, j = np.nonzero(near)
    if few:
        score = (a.x[i] * b.x[j]).sum(1)
        near = (score >= low[i]) & (score <= high[i])
        return i[near], j[near], score[near]
    score = a.x @ b.x.T
    i, j = np.nonzero((score >= low[:, None]) & (score <= high[:, None]))
    return i, j, score[i, j]


class Search:
    """The best partners of some anchors among the vectors shown so far.

    Without ``positive`` these are vectors of the anchor's label. Otherwise each
    anchor has some positives' scores there (NaN: none), and for each of them the
    best vectors of other labels are kept whose score lies in ``percent`` of it.
    """

    def __init__(self, anchors: Vectors, most: int, positive: np.ndarray | None = None,
                 percent: tuple[float, float] = (0, 0)):
        self.anchors, self.most, self.positive = anchors, most, positive
        shape = (len(anchors.id), 1) if positive is None else positive.shape
        self.low, self.high = np.full(shape, -np.inf), np.full(shape, np.inf)
        if positive is not None:
            none = ~(positive >= 0)  # nothing is both above and below parts of a negative score
            self.low = np.where(none, np.inf, percent[0] * positive)
            self.high = np.where(none, -np.inf, percent[1] * positive)
        self.least = np.full(shape, -np.inf)  # what a score must reach to be among the best
        self.slot, self.score, self.id = np.zeros(0, int), np.zeros(0), anchors.id[:0]

    def show(self, vectors: Vectors) -> None:
        if self.positive is None:
            for label in np.intersect1d(self.anchors.label, vectors.label):
                self._compare(np.flatnonzero(self.anchors.label == label), vectors.take(vectors.label == label))
        else:
            self._compare(np.arange(len(self.anchors.id)), vectors)

    def _compare(self, own: np.ndarray, vectors: Vectors) -> None:
        low = np.maximum(self.low[own] / 100, self.least[own]).min(1)
        high = (self.high[own] / 100).max(1)
        i, j, score = close_pairs(self.anchors.take(own), vectors, low - 1e-9 * np.abs(low), high + 1e-9 * np.abs(high))
        i = own[i]
        other = (self.anchors.id[i] != vectors.id[j]) if self.positive is None else (
            self.anchors.label[i] != vectors.label[j])
        i, j, score = i[other], j[other], score[other]
        width = self.low.shape[1]
        slots, scores, ids = [self.slot], [self.score], [self.id]
        for k in range(width):
            fits = (100 * score >= self.low[i, k]) & (100 * score <= self.high[i, k]) & (score >= self.least[i, k])
            slots.append(i[fits] * width + k)
            scores.append(score[fits])
            ids.append(vectors.id[j[fits]])
        if sum(map(len, slots[1:])):
            self._keep(np.concatenate(slots), np.concatenate(scores), np.concatenate(ids))

    def _keep(self, slot: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        order = np.lexsort((id_, -score, slot))
        slot, score, id_ = slot[order], score[order], id_[order]
        new = np.append(True, (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1]))
        slot, score, id_ = slot[new], score[new], id_[new]  # a repeated row counts once
        first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        place = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
        best = place < self.most
        self.slot, self.score, self.id = slot[best], score[best], id_[best]
        last = place == self.most - 1
        self.least.flat[slot[last]] = score[last]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        percent: tuple[float, float] = (30, 90)) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    A vector's score is its inner product with the anchor; higher scores come
    first, then smaller ids. An anchor's positives are its first ``positives``
    other vectors of the same label. Returns, for each of them, the first
    ``negatives`` vectors of other labels with a score of ``percent[0]`` to
    ``percent[1]`` per cent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. So a positive with a negative score has none.

    Ids are whole numbers. Rows with a null id, label or vector, or with a null
    or non-finite component, take no part. Vectors of different length aren't
    compared. Repeated rows count once; an anchor id that repeats with another
    label or vector is searched once, for the smallest of them. Scores of whole
    numbers are exact up to 2**53 / 100. Other columns are ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & v.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), v.alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))

    def store(batches):
        for batch in batches:
            sizes = np.diff(batch["v"].offsets.to_numpy())
            for size in np.unique(sizes):
                own = pa.array(np.flatnonzero(sizes == size))
                part = batch.take(own)
                x = part["v"].flatten().to_numpy().reshape(len(own), size)
                summaries = [pa.array(list(a.astype(np.float32)), pa.list_(pa.float32())) for a in summarise(x)]
                yield pa.record_batch([*part.columns, *summaries], names=[*part.schema.names, "mean", "deviation"])

    stored = materialize(rows.mapInArrow(
        store, "id long, label long, v array<double>, anchor boolean, mean array<float>, deviation array<float>"),
        "summaries")
    anchors = materialize(stored.where("anchor").drop("anchor").groupBy("id").agg(
        F.min(F.struct("label", "v", "mean", "deviation")).alias("a")).select("id", "a.*"), "anchors")
    n, size = anchors.agg(F.count("*"), F.max(F.size("v"))).head()
    blocks = 1 + n // max(1, min(BLOCK_ANCHORS, BLOCK_BYTES // (8 * (size or 1))))
    found = [_mine(stored, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), positives, negatives, percent)
             for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _mine(stored: DataFrame, anchors: DataFrame, positives: int, negatives: int, percent: tuple[float, float]
          ) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark = stored.sparkSession
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = materialize(
        stored.mapInArrow(_searcher(spark.sparkContext.broadcast(anchors.toArrow()), positives),
                          "anchor_id long, id long, score double").distinct()
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives), "positives")
    asked = anchors.join(chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("positives")), "id")
    asked = asked.withColumn("positive", F.col("positives.positive")).withColumn("score", F.col("positives.score"))
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return materialize(
        stored.mapInArrow(_searcher(spark.sparkContext.broadcast(asked.drop("positives").toArrow()), negatives, percent),
                          "anchor_id long, positive_id long, positive_score double, negative_id long, "
                          "negative_score double").distinct()
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard_negatives")


def _searcher(block, most: int, percent: tuple[float, float] | None = None):
    """A function that finds the best partners of a block of anchors among a
    task's vectors: positives, or negatives if ``percent`` is given."""
    def run(batches):
        table, searches, asked = block.value, {}, {}
        if percent:
            asked = {r["id"]: r for r in table.select(["id", "positive", "score"]).to_pylist()}
        for at in range(0, len(table), TILE_ANCHORS):
            for anchors in read_vectors(table.slice(at, TILE_ANCHORS)):
                scores = None
                if percent:
                    own = [asked[i]["score"] for i in anchors.id.tolist()]
                    width = max(map(len, own))
                    scores = np.array([r + [np.nan] * (width - len(r)) for r in own])
                searches.setdefault(anchors.x.shape[1], []).append(Search(anchors, most, scores, percent or (0, 0)))
        for batch in batches:
            for vectors in read_vectors(batch):
                for at in range(0, len(vectors.id), TILE_VECTORS):
                    tile = vectors.take(slice(at, at + TILE_VECTORS))
                    for search in searches.get(vectors.x.shape[1], []):
                        search.show(tile)
        for search in (s for group in searches.values() for s in group):
            i, k = np.divmod(search.slot, search.low.shape[1])
            anchor = search.anchors.id[i]
            if percent:
                positive = np.array([asked[a]["positive"][b] for a, b in zip(anchor.tolist(), k, strict=True)], np.int64)
                yield pa.record_batch({"anchor_id": anchor, "positive_id": positive,
                                       "positive_score": search.positive[i, k], "negative_id": search.id,
                                       "negative_score": search.score})
            else:
                yield pa.record_batch({"anchor_id": anchor, "id": search.id, "score": search.score})

    return run
