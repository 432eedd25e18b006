"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, linear
in the rates of a text's hashed byte n-grams, predicts that bit. Decoding
weighs each bit by its classifier's loss: the language whose codeword costs
least wins, so a few wrong bits don't change the answer. A text whose two best
codewords cost nearly the same is flagged as ambiguous.

Fitting uses a sample of bounded size, spread evenly over the languages;
predicting is one pass over all whole texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.llm.ngrams import text_ngrams

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``codes``: a row of -1 and 1 per language; ``weights``: a column per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    size: int
    bits: int


def codewords(n: int) -> np.ndarray:
    """Codewords of -1 and 1 for n languages. Up to seven languages get every
    way to part them in two; more get 15 random bits per doubling."""
    if n <= 1:
        return np.ones((n, 1))
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng, length = np.random.default_rng(11), 15 * int(np.ceil(np.log2(n)))
    best, apart = None, -1
    for _ in range(50):
        codes = rng.choice([-1.0, 1.0], (n, length))
        closeness = codes @ codes.T - 2 * length * np.eye(n)
        distance = (length - closeness.max()) / 2
        if distance > apart and (np.abs(codes.sum(0)) < n).all():
            best, apart = codes, distance
    return best


def _rates(texts: pa.Array, size: int, bits: int):
    """For runs of texts, a matrix of the roots of their n-grams' shares."""
    step = max(1, (1 << 22) >> bits)
    for n, owner, value in text_ngrams(texts, size, bits, lower=True):
        cut = np.searchsorted(owner, np.arange(0, n + step, step))
        for k, a in enumerate(cut[:-1]):
            rows, b = min(step, n - k * step), cut[k + 1]
            if rows <= 0:
                break
            x = np.bincount((owner[a:b] - k * step) << bits | value[a:b], minlength=rows << bits)
            x = x.reshape(rows, 1 << bits).astype(np.float32)
            x = np.sqrt(x / np.maximum(x.sum(1, keepdims=True), 1))
            yield np.concatenate([x, np.ones((rows, 1), np.float32)], 1)


def fit_language(examples: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
                 sample_size: int = 6000, size: int = 3, bits: int = 11, ridge: float = 1.0) -> LanguageModel:
    """Fit the model to texts of known language.

    Each language gives about its equal part of ``sample_size`` examples,
    chosen by a hash of ``order_col``, or all it has. Rows with a null
    language or text are ignored.
    """
    known = examples.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                            F.pmod(F.xxhash64(order_col), F.lit(1 << 30)).alias("at")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros(((1 << bits) + 1, 1)), size, bits)
    each = sample_size / len(languages)
    share = known.sparkSession.createDataFrame(
        [(k, int(min(1.0, each / counts[k]) * (1 << 30))) for k in languages], "lang string, below long")
    sample = known.join(F.broadcast(share), "lang").where(F.col("at") < F.col("below")).select("lang", "text")

    def features(batches):
        for batch in batches:
            x = [row.astype(np.float16).tobytes() for m in _rates(batch["text"], size, bits) for row in m]
            yield pa.record_batch({"lang": batch["lang"], "x": pa.array(x, pa.binary())})

    rows = sorted(sample.mapInArrow(features, "lang string, x binary").collect())
    codes = codewords(len(languages))
    square, target = ridge * np.eye((1 << bits) + 1), np.zeros(((1 << bits) + 1, codes.shape[1]))
    for i in range(0, len(rows), 500):
        part = rows[i: i + 500]
        x = np.stack([np.frombuffer(r["x"], np.float16) for r in part]).astype(np.float64)
        square += x.T @ x
        target += x.T @ codes[[languages.index(r["lang"]) for r in part]]
    return LanguageModel(languages, codes, np.linalg.solve(square, target), size, bits)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                      unsure_below: float = 0.6) -> DataFrame:
    """The language of each text.

    Returns ``id_col``, ``lang_pred``, ``score`` (0 to 1, the winner's share of
    the weight of all codewords) and ``ambiguous`` (score under
    ``unsure_below``). Null texts and texts without a letter get "und" with
    score 0, as does every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def predict(batches):
        m = LanguageModel(**shared.value)
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for x in _rates(batch["text"], m.size, m.bits):
                if not m.languages:
                    best.append(np.zeros(len(x), np.int64))
                    score.append(np.zeros(len(x)))
                    continue
                bit = x @ m.weights
                loss = np.log1p(np.exp(-4 * np.clip(bit, -5, 5)[:, None, :] * m.codes[None])).sum(2)
                weight = np.exp(loss.min(1, keepdims=True) - loss)
                best.append(loss.argmin(1))
                score.append(weight.max(1) / weight.sum(1))
            letters = np.asarray(batch["letters"].to_numpy(zero_copy_only=False), bool) & bool(m.languages)
            names = np.array([*m.languages, UNDETERMINED], dtype=object)
            best = np.where(letters, np.concatenate(best), len(m.languages))
            score = np.where(letters, np.concatenate(score), 0.0)
            yield pa.record_batch({"id": batch["id"], "lang_pred": pa.array(names[best], pa.string()),
                                   "score": score, "ambiguous": score < unsure_below})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double, ambiguous boolean"
                            ).withColumnRenamed("id", id_col)
