"""The blocked substring join against the naive theta join."""

import pytest
from pyspark.sql import functions as F

from atlasgraph.operators import matching
from atlasgraph.operators.matching import attach_row, best_match, contains_join, contains_join_naive

# Made-up texts and names, with wildcards, escapes, an empty name, NULLs,
# repeats, non-Latin script and names longer than the texts.
TEXTS = [(1, "1 York Road, London", "GB"), (2, "Nor-quholm Bay", "GB"), (3, "xParis", "FR"),
         (4, None, "GB"), (5, "Αθήνα Port", "GR"), (6, "ab", "GB"), (6, "ab", "GB"),
         (7, "50% off", None), (8, "trackside", "GB"), (9, "Norquholm", "GB"),
         (10, "back\\slash", "GB")]
NAMES = [(10, "York", "GB"), (11, "London", "GB"), (12, "Nor_quholm", "GB"), (13, "Paris", "FR"),
         (14, "", "GB"), (15, None, "GB"), (16, "Αθήνα", "GR"), (17, "ab", "GB"), (17, "ab", "GB"),
         (18, "50\\%", None), (19, "a", "GB"), (20, "k\\s", "GB"), (21, "%holm", "GB"),
         (22, "Much Longer Than Any Text", "GB")]


@pytest.fixture(scope="module")
def sides(spark):
    texts = spark.createDataFrame(TEXTS, "tid int, text string, tkey string")
    names = spark.createDataFrame(NAMES, "nid int, name string, nkey string")
    return texts, names


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("pair_limit", [0, 10 ** 9])
@pytest.mark.parametrize("keyed", [False, True])
def test_blocked_equals_naive(sides, pair_limit, keyed):
    texts, names = sides
    on = [("tkey", "nkey")] if keyed else []
    want = _rows(contains_join_naive(texts, names, "text", "name", on))
    got = _rows(contains_join(texts, names, "text", "name", on, name_limit=pair_limit))
    assert got == want
    assert len(want) > 10


def test_like_rules(sides):
    texts, names = sides
    pairs = {(r["tid"], r["nid"]) for r in contains_join(texts, names, "text", "name", name_limit=0).collect()}
    assert (2, 12) in pairs and (9, 12) not in pairs      # '_' is one character
    assert (9, 21) in pairs and (2, 21) in pairs and (3, 21) not in pairs  # '%holm' needs 'holm'
    assert (8, 20) in pairs and (10, 20) not in pairs     # 'k\\s' means a literal 'ks'
    assert (7, 18) in pairs                               # '\\%' is a literal '%'
    assert all((4, n) not in pairs for n in range(30))    # NULL text matches nothing
    assert all((t, 15) not in pairs for t in range(11))   # NULL name matches nothing
    assert {t for t, n in pairs if n == 14} == {1, 2, 3, 5, 6, 7, 8, 9, 10}


def test_best_match_prefers_lowest_city_then_longest_name(spark):
    df = spark.createDataFrame(
        [(1, 20, "Ab", "x"), (1, 10, "A", "y"), (1, 10, "Abc", "z"), (1, 10, "Abd", "w"),
         (2, 5, "Q", "p")], "rid int, city_id int, alt_city_name string, payload string")
    order = [F.col("city_id"), -F.length("alt_city_name"), F.col("alt_city_name")]
    got = sorted(tuple(r) for r in best_match(df, ["rid"], order, ["city_id", "alt_city_name", "payload"]).collect())
    assert got == [(1, 10, "Abc", "z"), (2, 5, "Q", "p")]


def test_one_row_is_attached_to_all(spark):
    rows, one = spark.range(3), spark.createDataFrame([("CY",)], "code string")
    assert [tuple(r) for r in attach_row(rows, one).collect()] == [(0, "CY"), (1, "CY"), (2, "CY")]
    none = attach_row(rows, one.limit(0))
    assert (none.columns, none.count()) == (["id", "code"], 0)
    with pytest.raises(ValueError, match="one row"):
        attach_row(rows, one.unionAll(one))


def test_names_are_looked_up_at_capitals_where_they_are_rare(spark, monkeypatch):
    names = spark.createDataFrame([("Alburg an der Au",), ("am Übersee",), ("kleinburg",), ("Au",), ("bei dem Au",)], "name string")

    def keys():
        return {r.name: (r._key, r._capital) for r in matching._listed(names, "name", []).collect()}

    found = keys()
    assert found["Alburg an der Au"] == ("Alburg a", True) and found["am Übersee"] == ("Übersee"[:3], True)
    assert not found["kleinburg"][1] and found["Au"] == ("Au", True) and not found["bei dem Au"][1]
    monkeypatch.setattr(matching, "CAPITAL_LIMIT", -1)
    assert not any(capital for _, capital in keys().values())
