import pytest

from atlasgraph.functions.text import (
    address_parts, compose_address, first_word, like_pattern, normalize_rel_type, ownership_label,
)

TOKEN_CASES = [
    ("a, b,c", ["a", "b", "c"]),
    ("Paris", ["Paris", "aris"]),
    ("X", ["X"]),
    ("a,b,", ["a", "b"]),
    ("a,,", ["a", ""]),
    (",a", ["", "a"]),
    (",", [""]),
    ("", [""]),
    (None, [None]),
    ("\tTab ,x", ["\tTab", "x"]),
    ("Αθήνα", ["Αθήνα", "θήνα"]),
]


@pytest.mark.parametrize("text,parts", TOKEN_CASES)
def test_address_parts_reproduce_the_load_tokenizer(spark, text, parts):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(address_parts("s").alias("p")).first()["p"] == parts


def test_plain_split_is_only_comma_pieces(spark):
    df = spark.createDataFrame([("Paris",), ("a,b,",), (None,)], "s string")
    got = [r["p"] for r in df.select(address_parts("s", plain=True).alias("p")).collect()]
    assert got == [["Paris"], ["a", "b", ""], [None]]


def test_first_word_and_compose(spark):
    df = spark.createDataFrame([("Milton Keynes", "a", "b", "c"), (" Lead", None, "b", None),
                                ("Pa,ris", None, None, None), (None, "x", None, "y")],
                               "n string, t string, s string, b string")
    rows = df.select(first_word("n").alias("w"), compose_address("t", "s", "b").alias("strict"),
                     compose_address("t", "s", "b", skip_nulls=True).alias("loose")).collect()
    assert [r["w"] for r in rows] == ["Milton", "", "Pa", None]
    assert [r["strict"] for r in rows] == ["a, b, c", None, None, None]
    assert [r["loose"] for r in rows] == ["a, b, c", "b", None, "x, y"]


def test_label_rules(spark):
    df = spark.createDataFrame([("officer_of",), ("head_office_of",), ("similar_name",),
                                ("probably_same_officer_as",), ("SAME_AS",), (None,)], "r string")
    got = [r[0] for r in df.select(normalize_rel_type("r")).collect()]
    assert got == ["officer", "headfice", "same", "same", "SAME_AS", None]
    df2 = spark.createDataFrame([("entity", "officer"), ("entity", "entity"), (None, "x")], "a string, b string")
    assert [r[0] for r in df2.select(ownership_label("a", "b")).collect()] == ["own/control", "other", "other"]


def test_like_pattern_keeps_wildcards_and_drops_needless_escapes(spark):
    df = spark.createDataFrame([("Nor_quholm",), ("a\\bc",), ("50\\%",), ("x\\\\y",)], "n string")
    got = [r[0] for r in df.select(like_pattern("n")).collect()]
    assert got == ["%Nor_quholm%", "%abc%", "%50\\%%", "%x\\\\y%"]
