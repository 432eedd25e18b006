"""Spelling variants against a brute-force search."""

import random
from collections import Counter

import pytest

from atlasgraph.llm import spelling
from atlasgraph.llm.spelling import decompose, near_words, spelling_variants, word_occurrences


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words: list[str], min_length: int, min_count: int) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n[w], len(near[w]), form[w], n.get(form[w]), root)
    return out


def made_up_words(rng: random.Random, size: int, letters: str) -> list[str]:
    """Invented words with invented slips, some of them far more frequent than others."""
    roots = ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 11))) for _ in range(size)]
    out = []
    for w in roots:
        out += [w] * rng.choice([1, 3, 10, 60])
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(w))
            out += [rng.choice([w[:i] + w[i + 1:], w[:i] + "é" + w[i:], w[:i] + rng.choice(letters) + w[i + 1:]])] * 3
    return [w for w in out if w]


@pytest.mark.parametrize("min_length,letters", [(5, "ab"), (5, "abcdefghij"), (2, "abcde")])
def test_equals_brute_force(spark, monkeypatch, min_length, letters):
    # Low limits, so that the small table has common grams and long lists.
    monkeypatch.setattr(spelling, "LEAST_LIST", 5)
    monkeypatch.setattr(spelling, "BLOCK", 7)
    words = made_up_words(random.Random(min_length), 120, letters)
    rows = spark.createDataFrame([(w, 9) for w in words] + [(None, 1)], "word string, n int")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"])
             for r in spelling_variants(rows, min_length=min_length).collect()}
    assert found == brute_force(words, min_length, 3)


def test_an_edit_leaves_one_of_the_grams_looked_up():
    rng = random.Random(4)
    common = {a + b for a in "abc" for b in "abc"} | {"aba", "\x02a", "abab"}
    for _ in range(3000):
        w = "".join(rng.choice("abcd") for _ in range(rng.randrange(5, 12)))
        i = rng.randrange(len(w))
        v = rng.choice([w[:i] + w[i + 1:], w[:i] + "x" + w[i:], w[:i] + "x" + w[i + 1:]])
        grams, touched = decompose(w, common)
        other = decompose(v, common)[0]
        shared = {(g, at) for g, at in grams} & set(other)
        shared |= {(g, at) for g, at in grams if (g, at + len(v) - len(w)) in other}
        assert len(shared) >= len(grams) - touched > 0


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "ÄPFEL Äpfel äpfel", "it's x2y", "z" * 200_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = Counter((r["doc_id"], r["word"]) for r in word_occurrences(docs).collect())
    assert found == {(3, "Äpfel"): 2, (3, "äpfel"): 1, (4, "it"): 1, (4, "s"): 1, (4, "x"): 1, (4, "y"): 1,
                     (5, "z" * 200_000): 1}
    assert spelling_variants(word_occurrences(docs).limit(0)).count() == 0


def test_long_words(spark, monkeypatch):
    long = spark.createDataFrame([("q" * n,) for n in (500_000, 500_001)] * 3, "word string")
    assert {r["n_near"] for r in spelling_variants(long).collect()} == {1}
    monkeypatch.setattr(spelling, "LONG_WORD", 4)
    words = made_up_words(random.Random(8), 80, "ab")
    found = {r["word"]: r["n_near"] for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")
                                                              ).collect()}
    assert found == {w: v[1] for w, v in brute_force(words, 5, 3).items()}


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, word string")
    assert near_words(docs.select("word").where("word is null"), 5).count() == 0
