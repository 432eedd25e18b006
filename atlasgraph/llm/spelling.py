"""Grouping spelling variants: words that one inserted, deleted or replaced
character turns into a more frequent word.

Words one edit apart are found with an index of grams of variable length:

1. **Dictionary.** A gram that many words hold tells little, so it is extended
   by the characters that follow, up to five. The dictionary keeps the grams
   that must be extended; their number is bounded by ``DICTIONARY``.
2. **Decomposition.** From each of its characters a word has one gram, the
   shortest that isn't in the dictionary. Which one follows from the gram's own
   characters only, so an edit changes just the grams that it touches.
3. **Lists.** A word knows how many grams one edit can touch at most. Of one
   more than that, its rarest, at least one survives any edit, at its distance
   from the word's begin or end. So only the lists of these few are merged.
4. **Check.** Words that meet in a list are compared character by character.

Each word then points to its most frequent neighbour; the pointers are followed
by doubling their length, as counts at least double from step to step.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.stages import materialize

SHORTEST, LONGEST = 2, 5  # characters of a gram; a word's begin and end count as one each
# A gram is extended if over one in so many words holds it, which bounds the
# dictionary by this number times the grams of a word.
DICTIONARY = 20_000
LEAST_LIST = 50  # shorter lists aren't worth extending a gram for
LONG_WORD = 200
BLOCK = 1000  # words of one list that a task compares with as many others

BEGIN, END = "\x02", "\x03"


def word_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for each word of each whole text, as often as it
    occurs. A word is a longest run of Latin letters, accented ones up to U+00FF
    included; only A-Z are made small. Null texts have none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text_col, capitals, capitals.lower()), F.lit("([a-z\u00C0-\u00FF]+)"))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def decompose(word: str, common: set[str], longest: int = LONGEST) -> tuple[list[tuple[str, int]], int]:
    """The grams of a word with their places, and how many of them one edit can touch."""
    marked = BEGIN + word + END
    grams, touched = [], [0] * (len(marked) + 1)
    for at in range(len(marked) - 1):
        end = min(at + SHORTEST, len(marked))
        while end < len(marked) and end - at < longest and marked[at:end] in common:
            end += 1
        grams.append((marked[at:end], at))
        touched[at] += 1
        touched[end] -= 1
    most = now = 0
    for change in touched:
        now += change
        most = max(most, now)
    return grams, most


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Each word's more frequent neighbour and the root of its variants.

    ``occurrences`` has one row for each time a word occurs. Words have at least
    ``min_length`` characters, two or more, and ``min_count`` occurrences. Two
    words are near if they differ by exactly one inserted, deleted or replaced
    character. Returns for each word: ``word``, ``n`` (its occurrences),
    ``n_near`` (its near words), ``form`` (the near word with the most
    occurrences, the first in binary order of several, provided that it has at
    least ``ratio`` times the word's own; else null), ``form_n`` (those of the
    form) and ``root`` (the last word on the way from form to form; the word
    itself if it has none). Null words and other columns are ignored.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be at least 2")
    counted = materialize(
        occurrences.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word"))
        .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = materialize(near_words(counted.select("word"), min_length), "near_words")
    ends = near.join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = ends.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    chosen = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.other")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")), "forms")
    roots = _follow(formed.where("form is not null").select("word", "form")).select("word", F.col("form").alias("root"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word`` and ``other`` for all pairs of distinct words one edit apart, both
    ways round. ``words`` have ``min_length`` characters or more, at least two."""
    longest = min(LONGEST, min_length)  # or one edit could touch all grams of a word
    common = _common_grams(words, longest)
    shared = words.sparkSession.sparkContext.broadcast(common)

    def keys(batches):
        order = shared.value
        known = set(order)
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                grams, touched = decompose(word, known, longest)
                # The rarest first. Grams outside the dictionary are rarer than those
                # at full length that are in it; both words sort a gram they share alike.
                grams.sort(key=lambda g: (order.get(g[0], 0), -len(g[0]), g))
                letters = _letters(word)
                for gram, at in grams[:touched + 1]:
                    rows.append((f"{at}{gram}", True, word, letters))
                    rows.append((f"{len(word) - at}{gram}", False, word, letters))
            types = (pa.string(), pa.bool_(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                  names=["key", "from_begin", "word", "letters"])

    listed = words.mapInArrow(keys, "key string, from_begin boolean, word string, letters long").withColumn(
        "size", F.length("word"))
    listed = materialize(listed.withColumn("key", F.xxhash64("key", "from_begin")), "gram_lists")
    lists = materialize(listed.groupBy("key").agg(F.count("*").alias("words")).where("words > 1"), "list_sizes")
    dealt = listed.join(lists, "key").withColumn("blocks", F.ceil(F.col("words") / BLOCK).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    # A long list is compared block by block: i with j for i <= j.
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "from_begin", "word", "letters", "size", "own", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))
    a, b = dealt.where("own = i").alias("a"), dealt.where("own = j").alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.i") == F.col("b.i")) & (F.col("a.j") == F.col("b.j"))
                   # Words of one size share the gram's distance from both ends; once is enough.
                   & F.when(F.col("a.from_begin"), F.abs(F.col("a.size") - F.col("b.size")) <= 1).otherwise(
                       F.abs(F.col("a.size") - F.col("b.size")) == 1)
                   & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
                   & ((F.col("a.i") < F.col("a.j")) | (F.col("a.word") < F.col("b.word")))
                   & _one_edit(F.col("a.word"), F.col("b.word"), F.col("a.size"), F.col("b.size"))).select(
        F.col("a.word").alias("word"), F.col("b.word").alias("other"))
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def _letters(word: str) -> int:
    """The letters that a word has, as bits; one edit changes two of them at most."""
    out = 0
    for letter in set(word):
        out |= 1 << ord(letter) % 63
    return out


def _one_edit(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Whether two different words, whose sizes differ by one at most, are one edit apart."""
    def same_start(n: Column, step: Column) -> Column:
        more = n + step
        return F.when((more <= F.least(size_a, size_b)) & (F.substring(a, 1, more) == F.substring(b, 1, more)),
                      more).otherwise(n)

    # The edit distance of very long words takes the square of their length. So find
    # where they part, by steps that halve, and compare what follows the edit there.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(30))])
    same = F.aggregate(steps, F.lit(0), same_start)
    rest_a = F.substring(a, same + F.when(size_a >= size_b, 2).otherwise(1), size_a)
    rest_b = F.substring(b, same + F.when(size_b >= size_a, 2).otherwise(1), size_b)
    return F.when(size_a > LONG_WORD, rest_a == rest_b).otherwise(F.levenshtein(a, b, 1) == 1)


def _common_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that are extended, or would be if they weren't at full length, with
    the number of words that hold them."""
    least = max(LEAST_LIST, words.count() // DICTIONARY)
    found: dict[str, int] = {}
    for size in range(SHORTEST, longest + 1):
        known = words.sparkSession.sparkContext.broadcast(set(found))
        found |= {r["gram"]: r["count"] for r in words.mapInArrow(_grams_of_size(size, known), "gram string")
                  .groupBy("gram").count().where(F.col("count") > least).collect()}
    return found


def _grams_of_size(size: int, known):
    """A function that lists the grams of each word that extend a known one."""
    def grams(batches):
        for batch in batches:
            out = []
            for word in batch["word"].to_pylist():
                marked = BEGIN + word + END
                out += {marked[i: i + size] for i in range(len(marked) - size + 1)
                        if size == SHORTEST or marked[i: i + size - 1] in known.value}
            yield pa.record_batch([pa.array(out, pa.string())], names=["gram"])

    return grams


def _follow(steps: DataFrame) -> DataFrame:
    """``steps`` with each form replaced by the last one on the way."""
    while True:
        onward = steps.select(F.col("word").alias("form"), F.col("form").alias("next"))
        longer = materialize(steps.join(onward, "form", "left").select(
            "word", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "form")
        if longer.where("moved").isEmpty():
            return steps
