"""The text operators against brute force, on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasgraph.llm.decontamination import drop_contaminated, find_contamination
from atlasgraph.llm.html_text import extract_text, html_to_text
from atlasgraph.llm.language import UNDETERMINED, codewords, fit_language, identify_language
from atlasgraph.llm.line_dedup import remove_boilerplate_lines
from atlasgraph.llm.near_duplicates import BATCH, HASHES, Similarity, drop_near_duplicates, near_duplicate_groups
from atlasgraph.llm.quality import fit_quality, quality_scorer
from atlasgraph.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")
# Columns named like the ones that operators use within.
SCHEMA = "doc_id long, text string, source string, grp int, node long, hash string"


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    shared, base = _words(rng, 50), _words(rng, 120)
    texts = [" ".join(_words(rng, rng.randrange(0, 90))) for _ in range(40)]
    texts += [" ".join(_words(rng, 9) + shared + _words(rng, k)) for k in range(6)]
    for k in range(12):  # near copies, some close to the threshold
        copy = list(base)
        for i in rng.sample(range(120), k):
            copy[i] = "new" + str(k)
        texts.append("\n".join([" ".join(copy[:60]), " ".join(copy[60:])]))
    texts += [texts[-1], texts[-1].upper(), None, "", " \t\n", "one", "one two", "ONE  two", "é" * 3000, " ".join(["la"] * 90)]
    out = [(i, t, f"s{i % 7}", 1, 2, "x") for i, t in enumerate(texts)]
    return out + out[45:47]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_passages(docs, rows):
    size, places = 35, {}
    texts = [WORD.findall(r[1] or "") for r in rows]
    for w in texts:
        for k in range(len(w) - size + 1):
            places[tuple(w[k:k + size])] = places.get(tuple(w[k:k + size]), 0) + 1
    want = []
    for r, w in zip(rows, texts):
        gone = {i for k in range(len(w) - size + 1) if places[tuple(w[k:k + size])] > 1 for i in range(k, k + size)}
        want.append((r[0], " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    got = [tuple(r) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)
    assert sum(x[3] for x in want) > 300


@pytest.mark.parametrize("near", [Similarity(3, 85), Similarity(5, 80)])
def test_near_duplicates(docs, rows, near):
    sets, n = {}, near.shingle
    for r in rows:
        w = WORD.findall((r[1] or "").lower() if (r[1] or "").isascii() else r[1])
        sets[r[0]] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in range(len(sets)):
        old = dict(least)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= near.percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if old == least:
            break
    got = near_duplicate_groups(docs, near=near).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        (i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    kept = drop_near_duplicates(docs, near=near)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if least[i] == i}


@pytest.mark.parametrize("near", [Similarity(3, 85), Similarity(5, 80), Similarity(5, 50), Similarity(5, 95)])
def test_pairs_at_the_threshold_are_rarely_lost(near):
    t = near.percent / 100
    same = t + (1 - t) / 256
    one = np.array([1.0])
    for _ in range(BATCH):
        one = np.convolve(one, [1 - same, same])
    left = np.array([1.0])  # by number of equal min-hashes, the chance to be there still
    for least in near.least_matches():
        left = np.convolve(left, one)
        left[:least] = 0
    bands = (1 - t ** near.band_rows()) ** (HASHES // near.band_rows())
    assert 1 - left.sum() + bands <= near.miss


def test_boilerplate_lines(spark):
    line = "Accept all cookies"
    rows = [(i, f"own text number {i} of this site\n {line}\n\nmore {i}", f"s{i % 6}") for i in range(12)]
    rows += [(20, line, "s1"), (21, None, "s2"), (22, "", None), (23, "refrain\nrefrain and a longer own line", "s1"),
             (None, f"a text without an id\n{line}", "s2")]
    out = {r["doc_id"]: r["text"] for r in remove_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=5).collect()}
    assert len(out) == len(rows)
    for i, text, _ in rows:
        assert out[i] == ("" if i == 20 else text.replace(f" {line}\n", "") if i is not None and i < 12 else text)


def test_boilerplate_lines_of_short_pages_copies_and_unknown_sites(spark):
    line = "Accept all cookies and the terms of use of this site"
    rows = [(i, f"{line}\nown {i}", f"s{i}" if i < 5 else None) for i in range(7)]
    rows += [(10 + i, "a poem\nthat many sites\nhold as a whole", f"s{i}") for i in range(6)]
    out = {r["doc_id"]: r["text"] for r in remove_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=5).collect()}
    assert out == {i: f"own {i}" if i < 10 else text for i, text, _ in rows}


def test_contamination_by_template(spark):
    item = "Tom has 3 apples and buys 4 more from the old market, so how many apples does Tom have now in total?"
    again = item.replace("Tom", "Ann").replace("3", "17").replace("4", "5")
    mixed = again.replace("does Ann", "does Bob")  # one name stands for two
    filler = "the quick fox ran over a field and then it slept under trees for a while"
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"{filler} {item} {filler}"), (2, f"{filler}. {again} {filler}"), (3, f"{filler} {mixed}"), (4, filler),
         (5, None), (6, ""), (7, item), (7, item), (8, "NO WAY! " * 40)], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in find_contamination(docs, bench).collect()}
    assert got == {(1, 1): 0, (2, 1): 3, (7, 1): 0}


def _found(spark, items, texts, **options):
    """(document, item) -> row, both numbered from 0; questions and texts are made up for the tests."""
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in find_contamination(docs, bench, **options).collect()}


def test_contamination_full_of_quantities(spark):
    item = ("A train travels 60 km in 2 hours and then another 90 km in 3 hours before it stops for 20 minutes, "
            "so what is its mean speed in\n5 hours?")
    again = item
    for old, new in (("60", "45"), ("90", "75"), ("km", "miles"), ("20", "35")):
        again = again.replace(old, new)
    texts = [" ".join(["so"] * k + [x]) for x in (item, again) for k in range(4)]
    got = _found(spark, [item], texts)
    assert {k[0]: (r["matched_share"], r["n_changed"]) for k, r in got.items()} == {
        k: (1.0, 0 if k < 4 else 4) for k in range(8)}


def test_contamination_verbatim_at_any_offset(spark):
    items = ["which small river runs past the old mill", "which small river runs under the new stone bridge",
             "Add 12 34 56 78 90 21 43 65 87", "Did Ann Bell Meet Carl Dorn In Rome Or In Oslo"]
    texts = [" ".join(["so"] * k + [x, "and"]) for x in items for k in range(3)]
    got = _found(spark, items, texts)
    assert {k: (r["matched_share"], r["n_changed"]) for k, r in got.items()} == {
        (k, k // 3): (1.0, 0) for k in range(12)}


def test_contamination_in_any_letter_case(spark):
    items = ["What is the longest river in the world?", "How many moons does Jupiter have in all?",
             "Which old town on the river Elbe did Carl leave first?",
             "If a small boat needs two days to Rome, how long does it need back?"]
    renamed = {1: ("Jupiter", "Saturn"), 2: ("Carl", "Ann"), 3: ("Rome", "Oslo")}
    texts, want = [], {}
    for k, item in enumerate(items):
        forms = [(item, 0), (item.lower(), 0), (item.upper(), 0)]
        if k in renamed:
            new = item.replace(*renamed[k])
            forms += [(new, 1), (new[0].lower() + new[1:], 1)]
        for form, changed in forms:
            for before in ("", "so tell me, ", "now then: please say "):
                want[len(texts), k] = changed
                texts.append(f"{before}{form} thanks")
    texts += ["which is the longest road in the whole world", "how many moons are there, does anybody know at all?"]
    got = _found(spark, items, texts)
    assert {k: r["n_changed"] for k, r in got.items()} == want


def test_contamination_with_words_put_in_or_left_out(spark):
    item = ("Tom has 3 apples and buys 4 more from the old market near the river, then he walks back home and "
            "eats one of them, so how many apples does Tom have now in total?")
    longer = item.replace("back home", "slowly back home").replace("river", "wide river")
    shorter = item.replace("old ", "").replace("home ", "")
    renamed = item.replace("Tom", "Mary Ann").replace("3", "8")
    mixed = item.replace("Tom has", "Mary Ann has").replace("does Tom", "does Bob")  # one name stands for two
    got = _found(spark, [item], [longer, shorter, renamed, mixed, f"{item} {renamed}"], min_share=0.4)
    assert {k[0]: r["n_changed"] for k, r in got.items()} == {0: 0, 1: 0, 2: 2, 4: 0}
    words = item.split()
    halves = " ".join(words[:17] + ["very"] + words[17:])
    got = _found(spark, [item], [halves], min_share=0.7)
    assert got[0, 0]["matched_share"] == 1 - 7 / (len(words) - 7)


def test_rows_that_repeat_an_id_are_dropped_by_their_own_text(spark):
    item = "which small river runs under the new stone bridge by the old mill"
    rows = [(1, item), (2, item), (2, "a text of its own that nothing else is like")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == [rows[0], rows[2]]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in drop_contaminated(docs, bench).collect()] == [rows[2]]


def test_language(spark):
    rng = random.Random(2)
    parts = {"xa": ["ka", "ro", "mi"], "xb": ["zu", "el", "th"], "xc": ["ong", "ie", "sk"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(20)), k)
            for i, k in enumerate(list(parts) * 40)] + [(900, None, "xa"), (901, "12 %", None), (902, "", "xb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language(docs.where("doc_id % 2 = 0"))
    got = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 <= got[i]["score"] <= 1 for i, _, lang in rows[:120])
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {UNDETERMINED}
    for n in (2, 5, 7, 30):
        codes = codewords(n)
        assert len({tuple(c) for c in codes}) == n
    nothing = fit_language(docs.limit(0))
    assert {r["lang_pred"] for r in identify_language(docs, nothing).collect()} == {UNDETERMINED}


def test_quality(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        w = _words(rng, 30)
        bad = i % 3 == 0
        rows.append((i, " ".join(x + "!!" for x in w) if bad else " ".join(w), int(not bad)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, label int")
    score = quality_scorer(spark, fit_quality(docs.where("doc_id < 200")))
    got = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert all(0 <= x <= 1 for x in got.values())
    assert sum((got[i] >= 0.5) == bool(y) for i, _, y in rows[200:]) >= 98
    one_class = quality_scorer(spark, fit_quality(docs.where("label = 1")))
    assert docs.select(F.min(one_class("text"))).head()[0] > 0.9


def test_page_layout(spark):
    page = """<!DOCTYPE html><head><title>t</title><body><h1>A &amp; B</h1><p>one <b>two</b>three<p>four<br>five
      <ul><li>x<li>y<ul><li>z</ul></ul><ol><li>p<li>q</ol><table><tr><th>Name<th>N<tr><td>Longer<td>2</table>
      <div hidden>no</div><div style="display: none">no</div><script>var s = "</p>";</script><pre>  a
   b</pre>end"""
    assert html_to_text(page) == ("A & B\n\none twothree\n\nfour\nfive\n\n- x\n- y\n  - z\n\n1. p\n2. q\n\n"
                                  "Name    N\nLonger  2\n\n  a\n   b\n\nend")
    odd = [(1, None), (2, ""), (3, "<"), (4, "a < b <"), (5, "<div>" * 5000 + "deep"), (6, "</p></x>text<!-- open"),
           (6, "<table><td>cell")]
    out = extract_text(spark.createDataFrame(odd, "page_id long, html string")).collect()
    assert [r["text"] for r in out] == ["", "", "<", "a < b <", "deep", "text", "cell"]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for out in (remove_repeated_passages(none), near_duplicate_groups(none), remove_boilerplate_lines(none),
                find_contamination(none, bench), find_contamination(docs, bench)):
        assert out.count() == 0


def test_broken_pages_take_linear_time():
    from time import process_time

    from atlasgraph.llm.html_text import html_to_text
    start = process_time()
    assert html_to_text("seen " + "<a " * 350_000) == "seen"
    assert html_to_text("seen " + "<a b='" * 160_001) == "seen"
    assert html_to_text("<p title='x>no</p>y'>yes</p> <b>too") == "yes\n\ntoo"
    assert html_to_text("<a " + "b" * 1_000_000 + ">t") == "t"
    assert process_time() - start < 20
