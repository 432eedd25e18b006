"""Groups of documents whose word shingles are nearly the same.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least a threshold. The result names each document's connected group.

1. **Classes.** Documents with equal sets form one class, so copies are
   compared once, however many there are.
2. **Signatures and bands.** A class has 256 min-hashes, of which 8 bits each
   are kept. Runs of them ("bands") are keys: classes that share a key are
   candidates. Band length follows from the threshold so that a pair right at
   it shares no key with a probability of at most ``miss``.
3. **Hubs first.** Each bucket's first class is compared with its others,
   which links most copies of one original with as many pairs as copies.
4. **The rest.** Where classes of a bucket are still in different groups, tasks
   first find out by signature which of them have a possible partner there, and
   then compare the full sets of those. Both steps write at most one row for each
   class of a bucket, never the pairs. Buckets are dealt in blocks of bounded size.

Every comparison is sequential and Bayesian: signatures are read in batches,
and a pair goes as soon as the posterior probability of reaching the threshold
falls below a bound, so low that all looks and the bands together lose a pair at
the threshold with a probability of at most ``miss``. Whatever is left is decided on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from atlasgraph.llm.tables import shuffle_partitions, smallest_ids
from atlasgraph.llm.words import chunks, mix, split_words, window_hashes
from atlasgraph.operators.graph import connected_components
from atlasgraph.operators.stages import materialize

HASHES = 256
BATCH = 32  # min-hashes read before the posterior is looked at again
BLOCK = 1024  # classes of one bucket that are compared with as many others at a time
BLOCK_BYTES = 8 << 20  # the most that the signatures and sets of such a block take
TASK_BYTES = 32 << 20  # what one task holds of them, on average

_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``percent`` of the union of ``shingle``-word shingles."""

    shingle: int = 5
    percent: int = 80
    miss: float = 1e-3

    def band_rows(self) -> int:
        """The longest band that loses a pair at the threshold rarely enough."""
        t = self.percent / 100
        return max((r for r in range(1, 9) if (1 - t ** r) ** (HASHES // r) <= self.miss), default=1)

    def least_matches(self) -> np.ndarray:
        """After each batch, how many equal min-hashes a pair needs to stay.
        With a flat prior, P(similarity >= t | m of n) is that of at most m
        successes in n + 1 trials of t. The looks share what the bands
        leave of ``miss``, as each can lose a pair; at a posterior of p, a look
        loses one at the threshold with a probability of at most p / (1 - t)."""
        t = self.percent / 100
        looks = range(BATCH, HASHES + 1, BATCH)
        rows = self.band_rows()
        left = max(self.miss - (1 - t ** rows) ** (HASHES // rows), 0) / len(looks)
        t += (1 - t) / 256  # 8 bits agree by chance
        out = []
        for n in looks:
            below = np.cumsum([comb(n + 1, k) * t ** k * (1 - t) ** (n + 1 - k) for k in range(n + 1)])
            out.append(int(np.searchsorted(below, (1 - t) * left, "right")))
        return np.array(out)


def shingle_sets(texts: pa.Array, size: int):
    """Each text's distinct shingles of ``size`` lower-cased words as sorted
    hashes. A text with fewer words has one shingle, one without words none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for i, j in chunks(texts):
        words = split_words(texts.slice(i, j - i), lower=True)
        counts = words.counts
        long = words.window_starts(size)
        short = np.flatnonzero((counts > 0) & (counts < size))
        starts = np.concatenate([long, words.first[short]])
        found = window_hashes(words.hashes(), starts, np.concatenate([np.full(len(long), size), counts[short]]))
        order = np.argsort(starts, kind="stable")
        starts, found = starts[order], found[order]
        cut = np.searchsorted(starts, words.first)
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            yield np.unique(found[a:b])


def _set_key(values: np.ndarray) -> int:
    return int(mix(mix(values + np.uint64(77)).sum(keepdims=True)).astype(np.int64)[0])


def _signatures(sets: list[np.ndarray]) -> list[bytes]:
    """The low bytes of each non-empty set's min-hashes."""
    out = np.zeros((len(sets), HASHES), np.uint8)
    i = 0
    while i < len(sets):
        j, n = i + 1, len(sets[i])
        while j < len(sets) and n < 1 << 17:
            n += len(sets[j])
            j += 1
        x = (np.concatenate(sets[i:j]) >> np.uint64(32)).astype(np.uint32)
        at = np.cumsum([0, *map(len, sets[i:j - 1])])
        for k in range(HASHES):
            out[i:j, k] = np.minimum.reduceat(x * _FACTOR[k] + _SHIFT[k], at)
        i = j
    return [row.tobytes() for row in out]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          near: Similarity = Similarity()) -> DataFrame:
    """Each document's group of near duplicates.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id that can be reached over links, its own included) and
    ``kept`` (whether that is its own). Null texts and texts without words
    have no shingles and link with nothing. Rows with a null id link with
    nothing either; their component is null and they are kept. Rows that
    repeat an id belong to the group of their own text. Other columns of
    ``docs`` are ignored.
    """
    return _grouped(docs, id_col, text_col, near).drop("_text_hash")


def _grouped(docs: DataFrame, id_col: str, text_col: str, near: Similarity) -> DataFrame:
    """The groups with ``_text_hash``, which tells rows that repeat an id apart."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            sets = list(shingle_sets(batch["text"], near.shingle))
            full = [s for s in sets if len(s)]
            signed = iter(_signatures(full))
            yield pa.record_batch({
                "id": batch["id"], "copy": batch["copy"], "n": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                "sig": pa.array([next(signed) if len(s) else None for s in sets], pa.binary())})

    sketches = materialize(texts.withColumn("copy", F.xxhash64("text")).mapInArrow(
        sketch, f"id {id_type}, copy long, n long, node long, sig binary"), "sketches")
    classes = materialize(
        sketches.where("id is not null and node is not null").groupBy("node")
        .agg(F.min("id").alias("first_id"), F.first("sig").alias("sig")), "classes")
    groups = _linked_classes(classes, texts, near)
    of_class = smallest_ids(classes, groups)
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (sketches.select("id", "copy", "n", "node").join(of_class, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), own).alias("component_id"),
                    F.col("copy").alias("_text_hash"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         near: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.
    Rows that repeat that id and text all stay."""
    gone = _grouped(docs, id_col, text_col, near).where(~F.col("kept")).select(
        F.col(id_col).alias("_dropped_id"), "_text_hash")
    return docs.join(gone, (F.col(id_col) == F.col("_dropped_id")) & (F.xxhash64(text_col) == F.col("_text_hash")),
                     "left_anti")


def _linked_classes(classes: DataFrame, texts: DataFrame, near: Similarity) -> DataFrame:
    """``node`` and ``component`` of every class that is linked with another."""
    rows = near.band_rows()

    def bands(batches):
        for batch in batches:
            keys = _band_keys(_matrix(batch["sig"]), rows)
            width = keys.shape[1]
            yield pa.record_batch({
                "band": keys.ravel(),
                "node": np.repeat(batch["node"].to_numpy(), width),
                "first_id": batch["first_id"].take(pa.array(np.repeat(np.arange(len(keys)), width)))})

    id_type = classes.schema["first_id"].dataType.simpleString()
    members = classes.mapInArrow(bands, f"band long, node long, first_id {id_type}")
    hubs = members.groupBy("band").agg(F.min(F.struct("first_id", "node")).alias("hub"),
                                       F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(hubs, "band").select("band", "node", F.col("hub.node").alias("hub"), "size"),
                         "bands")
    pairs = shared.where("node != hub").select(F.greatest("node", "hub").alias("a"),
                                               F.least("node", "hub").alias("b")).distinct()
    links = materialize(_verify(_promising(pairs, classes, near), classes, texts, near), "links").where("linked").select(
        "a", "b")
    groups = materialize(connected_components(links).select(F.col("vertex").alias("node"), "component"), "groups")
    more = materialize(_links_between_groups(shared.where("size > 2"), groups, classes, texts, near), "more_links")
    if more.isEmpty():
        return groups
    return connected_components(links.unionByName(more)).select(F.col("vertex").alias("node"), "component")


def _band_keys(sig: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` min-hashes."""
    width = HASHES // rows
    cut = np.zeros((len(sig), width, 8), np.uint8)
    cut[:, :, :rows] = sig[:, : width * rows].reshape(len(sig), width, rows)
    place = np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(cut.view(np.uint64)[:, :, 0] + place).view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def _survivors(x: np.ndarray, y: np.ndarray, least: np.ndarray, i: np.ndarray, j: np.ndarray,
               matches: np.ndarray, done: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the pairs (x[i], y[j]), those that no batch of min-hashes rules out."""
    for k in range(done, len(least)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (x[i, part] == y[j, part]).sum(1)
        stay = matches >= least[k]
        i, j, matches = i[stay], j[stay], matches[stay]
    return i, j, matches


def _promising(pairs: DataFrame, classes: DataFrame, near: Similarity) -> DataFrame:
    """The pairs whose signatures leave the threshold in reach."""
    least = near.least_matches()
    sig = classes.select("node", "sig")
    both = pairs.join(sig.toDF("a", "sig_a"), "a").join(sig.toDF("b", "sig_b"), "b")

    def compare(batches):
        for batch in batches:
            i = np.arange(batch.num_rows)
            i, _, _ = _survivors(_matrix(batch["sig_a"]), _matrix(batch["sig_b"]), least, i, i, np.zeros(len(i), int), 0)
            yield pa.record_batch({"a": batch["a"].take(pa.array(i)), "b": batch["b"].take(pa.array(i))})

    return both.mapInArrow(compare, "a long, b long")


def _full_sets(nodes: DataFrame, classes: DataFrame, texts: DataFrame, near: Similarity) -> DataFrame:
    """``node`` and ``shingles``, the whole set of each of the given classes."""
    wanted = classes.select("node", F.col("first_id").alias("id")).join(nodes, "node")

    def sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch["text"], near.shingle))
            own = [k for k, (s, node) in enumerate(zip(found, batch["node"].to_pylist(), strict=True))
                   if len(s) and _set_key(s) == node]  # an id may be repeated with another text
            yield pa.record_batch({"node": batch["node"].take(pa.array(own, pa.int64())),
                                   "shingles": pa.array([found[k].tobytes() for k in own], pa.binary())})

    return materialize(texts.join(wanted, "id").select("node", "text").mapInArrow(sets, "node long, shingles binary")
                       .dropDuplicates(["node"]), "sets")


def _common(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values each of ``others`` shares with ``one``; all are sorted sets."""
    values = np.concatenate(others)
    same = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    return np.add.reduceat(same.astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def _linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` are similar enough to ``one``."""
    common = _common(one, others)
    return 100 * common >= percent * (len(one) + np.array([len(s) for s in others]) - common)


def _sets_of(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), np.uint64) for s in column]


def _verify(pairs: DataFrame, classes: DataFrame, texts: DataFrame, near: Similarity) -> DataFrame:
    """Adds ``linked``: whether the full sets are similar enough."""
    pairs = materialize(pairs, "pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    full = _full_sets(nodes, classes, texts, near)
    both = pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")

    def decide(batches):
        for batch in batches:
            linked = [bool(_linked(x, [y], near.percent)[0])
                      for x, y in zip(_sets_of(batch["set_a"]), _sets_of(batch["set_b"]), strict=True)]
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "linked": pa.array(linked, pa.bool_())})

    return both.mapInArrow(decide, "a long, b long, linked boolean")


def _links_between_groups(shared: DataFrame, groups: DataFrame, classes: DataFrame, texts: DataFrame,
                          near: Similarity) -> DataFrame:
    """Links (``a``, ``b``) that join groups whose classes meet in a bucket. Of
    several links between the same groups a task returns one."""
    now = shared.select("band", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    open_ = now.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where(
        "lo != hi").select("band")
    signed = materialize(now.join(open_, "band").join(classes.select("node", "sig"), "node"), "open_buckets")

    def with_partner(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        has = np.zeros(len(table), bool)
        for x, y in _close_pairs(table, table["component"].to_numpy(), near):
            has[x] = has[y] = True
        return table.select(["band", "node", "component"]).filter(pa.array(has))

    def links(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        sets, node = _sets_of(table["shingles"].combine_chunks()), table["node"].to_numpy()
        group = table["component"].to_numpy().copy()
        found = [np.zeros((0, 2), np.int64)]
        for xs, ys in _close_pairs(table, group, near):
            for x in np.unique(xs):
                y = ys[xs == x]
                y = y[group[y] != group[x]]  # links found before may have joined them
                if len(y):
                    y = y[_linked(sets[x], [sets[k] for k in y], near.percent)]
                    joined, first = np.unique(group[y], return_index=True)
                    found.append(np.stack([np.full(len(first), node[x]), node[y[first]]], 1))
                    group[np.isin(group, joined)] = group[x]
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    close = materialize(_dealt(signed, F.octet_length("sig")).applyInArrow(
        with_partner, "band long, node long, component long").distinct(), "close_classes")
    full = _full_sets(close.select("node").distinct(), classes, texts, near)
    whole = materialize(close.join(classes.select("node", "sig"), "node").join(full, "node"), "close_sets")
    return _dealt(whole, F.octet_length("sig") + F.octet_length("shingles")).applyInArrow(links, "a long, b long")


def _dealt(members: DataFrame, size: Column) -> GroupedData:
    """The members of all buckets, grouped for tasks that compare them.

    A bucket is cut into blocks, and each pair of blocks goes to one task. The
    number of tasks follows from the bytes that all of them take together.
    """
    sized = members.groupBy("band").agg(F.count("*").alias("n"), F.sum(size.cast("long")).alias("bytes")).withColumn(
        "blocks", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int"))
    total = sized.agg(F.sum(F.col("bytes") * F.col("blocks"))).head()[0] or 0
    tasks = max(8 * shuffle_partitions(members.sparkSession), total // TASK_BYTES)
    return (members.join(sized.select("band", "blocks"), "band")
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "other").groupBy(F.pmod(F.xxhash64("band", "i", "j"), F.lit(tasks)).alias("task")))


def _in_order(table: pa.Table) -> pa.Table:
    """The rows of one task, each pair of blocks together."""
    return table.sort_by([("band", "ascending"), ("i", "ascending"), ("j", "ascending")])


def _close_pairs(table: pa.Table, group: np.ndarray, near: Similarity):
    """Pairs of rows that share a bucket but not a ``group`` and whose signatures
    leave the threshold in reach, in portions of two arrays. ``group`` may
    change between portions."""
    least, rows = near.least_matches(), near.band_rows()
    sig = _matrix(table["sig"].combine_chunks())
    keys = _band_keys(sig, rows)
    band, i, j, own = (table[c].to_numpy() for c in ("band", "i", "j", "own"))
    new = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])))
    for a, b in zip(new, np.append(new[1:], len(band)), strict=True):
        both = np.arange(a, b)
        left, right = (both, both) if i[a] == j[a] else (both[own[a:b] == i[a]], both[own[a:b] == j[a]])
        place = np.flatnonzero(keys[a] == band[a])[0]
        for part in np.array_split(left, len(left) // 64 + 1):
            x, y = np.nonzero(group[part][:, None] != group[right][None, :])
            if not len(x):
                continue
            first = (sig[part, None, :BATCH] == sig[None, right, :BATCH]).sum(2)[x, y]
            stay = first >= least[0]
            x, y, _ = _survivors(sig, sig, least, part[x[stay]], right[y[stay]], first[stay], 1)
            # Classes meet in many buckets; the first of them speaks for the pair.
            alone = (keys[x] == keys[y]).argmax(1) == place
            if alone.any():
                yield x[alone], y[alone]
