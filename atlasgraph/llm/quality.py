"""A quality classifier for documents: a linear support vector machine over
n-grams that are scaled by naive Bayes.

Each text becomes the set of its byte n-grams (hashed). An n-gram's indicator
is scaled by the log ratio of its rates in good and in bad examples, so the
linear model starts from naive Bayes' evidence; the model is then fitted with
hinge loss by dual coordinate descent. A logistic curve fitted to its margins
turns a margin into a score between 0 and 1.

Fitting uses a sample of labelled texts of bounded size; scoring is one pass
over all texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasgraph.llm.ngrams import text_ngrams
from atlasgraph.llm.words import Words, chunks, split_words


@dataclass
class QualityModel:
    """``weights`` holds one number per hashed n-gram, the bias last."""

    weights: np.ndarray
    slope: float
    offset: float
    size: int
    bits: int


def _indicators(texts: pa.Array, size: int, bits: int):
    """For runs of texts: their number, and each text's distinct n-grams.

    Besides the n-grams of bytes these are n-grams of a phrase said over and
    over, whatever its words: one for each doubling of the run's length. They
    take the first places of the hashed range."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for i, j in chunks(texts):
        part = texts.slice(i, j - i)
        both = [owner.astype(np.uint64) << np.uint64(bits) | value for _, owner, value in text_ngrams(part, size, bits)]
        both.append(_repeats(split_words(part), bits))
        both = np.unique(np.concatenate(both))
        yield j - i, (both >> np.uint64(bits)).astype(np.int64), (both & np.uint64((1 << bits) - 1)).astype(np.int64)


def _repeats(words: Words, bits: int) -> np.ndarray:
    hashes, out = words.hashes(), []
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    for lag in (1, 2, 3):  # one word again and again, or phrases of two or three words
        again = np.zeros(len(hashes) + 1, bool)
        again[lag:-1] = (hashes[lag:] == hashes[:-lag]) & (place[lag:] >= lag)
        turn = np.flatnonzero(again[1:] != again[:-1]) + 1  # no text's first word is a repeat
        start, end = turn[::2], turn[1::2]
        owner = np.searchsorted(words.first, start, side="right") - 1
        kind = 16 * lag + np.minimum(np.log2(end - start).astype(np.int64), 15)
        out.append(owner.astype(np.uint64) << np.uint64(bits) | kind.astype(np.uint64))
    return np.concatenate(out)


def fit_quality(examples: DataFrame, text_col: str = "text", label_col: str = "label", sample_size: int = 6000,
                order_col: str = "doc_id", size: int = 3, bits: int = 17, smoothing: float = 1.0,
                cost: float = 0.1, epochs: int = 12) -> QualityModel:
    """Fit the model to labelled texts (label 1: good, 0: bad).

    At most ``sample_size`` examples are used, those with the smallest hash of
    ``order_col``, so the same rows give the same model. Rows with a null
    label are ignored; a null text counts as an empty one. Without examples,
    or with one class only, the score is that class's share (0.5 for none).
    """
    rows = (examples.where(F.col(label_col).isin(0, 1))
            .select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"),
                    F.xxhash64(order_col).alias("at"))
            .orderBy("at", "label").limit(sample_size))

    def features(batches):
        for batch in batches:
            kept = []
            for n, owner, value in _indicators(batch["text"], size, bits):
                cut = np.searchsorted(owner, np.arange(n + 1))
                kept += [value[a:b].astype(np.int32).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.record_batch({"label": batch["label"], "at": batch["at"], "grams": pa.array(kept, pa.binary())})

    found = sorted(rows.mapInArrow(features, "label int, at long, grams binary").collect(),
                   key=lambda r: (r["at"], r["label"], r["grams"]))
    y = np.array([1.0 if r["label"] else -1.0 for r in found])
    x = [np.append(np.frombuffer(r["grams"], np.int32), 1 << bits) for r in found]  # the bias is always on
    good = float((y > 0).sum())
    if good in (0.0, float(len(y))):
        share = 0.5 if not len(y) else good / len(y)
        offset = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return QualityModel(np.zeros((1 << bits) + 1), 0.0, offset, size, bits)

    counts = np.full((2, (1 << bits) + 1), smoothing)
    for grams, label in zip(x, y, strict=True):
        counts[int(label > 0), grams] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[-1] = 1.0
    weights = _dual_descent(x, y, ratio, cost, epochs) * ratio
    margins = np.array([_margin(weights[g].sum(), len(g)) for g in x])
    slope, offset = _logistic(margins, y > 0)
    return QualityModel(weights, slope, offset, size, bits)


def _margin(total, grams):
    """Texts differ in length a thousandfold; the sum is taken per root of n-grams."""
    return total / np.sqrt(grams)


def _dual_descent(x: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Hinge loss: each step solves for one example's multiplier exactly,
    within its box from 0 to the cost. Classes weigh the same in total."""
    box = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum())) * cost
    scale = [ratio[g] / np.sqrt(len(g)) for g in x]
    square = np.array([s @ s for s in scale])
    w, alpha, rng = np.zeros(len(ratio)), np.zeros(len(y)), np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            gradient = y[i] * (w[x[i]] @ scale[i]) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), box[i])
            if new != alpha[i]:
                w[x[i]] += (new - alpha[i]) * y[i] * scale[i]
                alpha[i] = new
    return w


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margins to the share of good ones."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def quality_scorer(spark: SparkSession, model: QualityModel):
    """A function of a text column that gives its score, 0 to 1, higher: better.

    Whole texts are scored. Null and empty texts have no n-grams and get the
    score of the model's bias. Equal texts get equal scores.
    """
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m, out = QualityModel(**shared.value), [np.zeros(0)]
        for n, owner, value in _indicators(texts, m.size, m.bits):
            total = np.bincount(owner, m.weights[value], n) + m.weights[-1]
            margin = _margin(total, np.bincount(owner, minlength=n) + 1)
            out.append(1 / (1 + np.exp(-np.clip(m.slope * margin + m.offset, -500, 500))))
        return pa.array(np.concatenate(out))

    return score
