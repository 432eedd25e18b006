"""Joins where a few key values of the large side carry a large share of it.

A shuffle join sends every row of one key to one task, so a key holding a
third of the rows makes one task do a third of the work. ``split_hot_join``
finds such keys from a sample, joins their rows against a broadcast of only
the matching rows of the other side, and shuffle-joins the rest. The hot
key list is bounded (at most ``2 / share`` keys can reach half the share in
the sample), and so is the broadcast side when the other side's keys are
unique, as lookup tables' keys are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from atlasgraph.sources.tables import bounded_broadcast


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001, min_rows: int = 10_000,
             sample_rows: int = 200_000, seed: int = 17, n: int | None = None) -> DataFrame | None:
    """Key values holding about ``share`` of ``df``'s rows and at least about
    ``min_rows`` rows, as a small DataFrame (None when there are none): keys
    big enough to overload one task. Found from a Bernoulli sample of about
    ``sample_rows`` rows; with fewer rows than that, counted exactly. ``n``
    is ``df``'s row count when already known."""
    n = df.count() if n is None else n
    if n == 0:
        return None
    fraction = min(1.0, sample_rows / n)
    sampled = df.sample(False, fraction, seed) if fraction < 1.0 else df
    floor = max(2.0, max(share * n, min_rows) / 2 * fraction)
    limit = int(2 / share) + 1
    found = (sampled.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
             .where(F.col("_c") >= floor).orderBy(F.col("_c").desc()).limit(limit)
             .select(*keys).collect())
    if not found:
        return None
    schema = df.select(*keys).schema
    return df.sparkSession.createDataFrame([tuple(r) for r in found], schema)


def flag_hot(df: DataFrame, hot: DataFrame | None, cols: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``cols`` are one of the hot
    keys (a broadcast join against the short key list, no shuffle)."""
    if hot is None:
        return df.withColumn(flag, F.lit(False))
    names = [f"_{flag}{i}" for i in range(len(cols))]
    marks = F.broadcast(hot.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])
                        .withColumn(f"_{flag}", F.lit(True)))
    cond = None
    for c, n in zip(cols, names):
        eq = df[c] == marks[n]
        cond = eq if cond is None else cond & eq
    return df.join(marks, cond, "left").select(
        *df.columns, F.coalesce(F.col(f"_{flag}"), F.lit(False)).alias(flag))


def same_keys(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition for a shuffle join on ``pairs`` of columns.

    Rows are dealt out and sorted by one hash of their keys, which is several times
    faster than by feed ids, as these are decimals too long for an integer. The
    keys themselves are only compared where the hashes are equal. Keys that are
    integers already are compared as they are.
    """
    types = [(left.schema[a].dataType, right.schema[b].dataType) for a, b in pairs]
    if all(isinstance(t, IntegralType) for both in types for t in both):
        return reduce(Column.__and__, [left[a] == right[b] for a, b in pairs])
    alike = [right[b] if own.simpleString() == other.simpleString() else right[b].cast(own)
             for (_, b), (own, other) in zip(pairs, types)]
    hashes = [F.xxhash64(*[left[a] for a, _ in pairs]), F.xxhash64(*alike)]
    cond = hashes[0] == hashes[1]
    for a, b in pairs:
        # Plain equality would make Spark sort by the keys as well.
        cond &= left[a].between(right[b], right[b])
    return cond


def split_lookup_join(df: DataFrame, lookup: DataFrame, pairs: Sequence[tuple[str, str]],
                      hot: DataFrame | None, flag: str, how: str = "left") -> DataFrame:
    """``df`` joined to ``lookup`` on ``pairs`` (``how`` inner or left), where
    rows flagged hot meet a broadcast of only the lookup rows of hot keys and
    the others a shuffle join. Filters on the flag push below earlier joins,
    so each subset is computed once. Lookup keys should be unique, which
    bounds the broadcast side by the number of hot keys."""
    if how not in ("inner", "left"):
        raise ValueError("split_lookup_join supports inner and left joins")

    def cond(left, right, right_names):
        c = None
        for (a, _), b in zip(pairs, right_names):
            eq = left[a] == right[b]
            c = eq if c is None else c & eq
        return c

    lookup_names = [b for _, b in pairs]
    if hot is None:
        return df.join(lookup, same_keys(df, lookup, pairs), how)
    hot_names = [f"_k{i}" for i in range(len(pairs))]
    hk = F.broadcast(hot.select(*[F.col(a).alias(n) for (a, _), n in zip(pairs, hot_names)]))
    hot_lookup = lookup.join(hk, [lookup[b] == hk[n] for b, n in zip(lookup_names, hot_names)], "left_semi")
    hot_lookup = bounded_broadcast(hot_lookup)
    hot_part = df.where(F.col(flag))
    cold_part = df.where(~F.col(flag))
    return (hot_part.join(hot_lookup, cond(hot_part, hot_lookup, lookup_names), how)
            .unionByName(cold_part.join(lookup, same_keys(cold_part, lookup, pairs), how)))


def skew_safe_join(df: DataFrame, other: DataFrame, pairs: Sequence[tuple[str, str]],
                   how: str = "inner", share: float = 0.001, min_rows: int = 10_000,
                   links: DataFrame | None = None) -> DataFrame:
    """``df`` joined to ``other`` on ``pairs``, with any key of ``df`` that
    holds about ``share`` of its rows or more joined by broadcast (see
    ``split_lookup_join``); a plain join when no key is that hot. Where ``df``
    is a join itself, ``links`` names the table its keys come from, which is
    then searched for hot keys instead."""
    keys = [a for a, _ in pairs]
    hot = hot_keys(df if links is None else links, keys, share, min_rows)
    if hot is None:
        return df.join(other, same_keys(df, other, pairs), how)
    flagged = flag_hot(df, hot, keys, "_hot_key")
    return split_lookup_join(flagged, other, pairs, hot, "_hot_key", how).drop("_hot_key")
