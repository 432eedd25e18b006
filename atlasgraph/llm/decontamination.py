"""Finding benchmark questions in a corpus, also with other names and numbers.

A question that was copied with new values ("Tom has 3 apples" for "Ann has 5
apples") shares no long run of words with the original. So both sides are
turned into templates: numbers, units and names become typed placeholders.
Windows of template words are hash-joined, and then the slots are checked: in
a re-parameterised copy, each value of the question stands for one and the
same value throughout.

A window that is mostly placeholders fits too many texts and is left out. All
windows are compared by their exact words in lower case as well, so verbatim
copies are found whatever their template and letter case.

Documents are searched in two steps. Each window of a document is looked up
among all windows of the benchmark, which needs no shuffle of texts. Only
documents with a hit are then aligned with the question word by word. All steps
are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.stages import materialize
from atlasgraph.sources.tables import bounded_broadcast

WINDOW = 8  # template words in one window, a power of two

# Units of measure and currency that stand as a word of their own.
UNITS = ("mm cm dm km kg mg ml l g m s h min ms hz khz mhz ghz w kw mw kwh v kv a ma j kj mj pa kpa bar "
         "km/h m/s mph ft in mi yd lb lbs oz gal "
         "seconds minutes hours days weeks months years metres meters kilometres kilometers centimetres centimeters "
         "miles feet inches yards grams kilograms pounds ounces tons tonnes litres liters gallons "
         "dollars cents euros pounds yen percent degrees").split()

_NUMBER, _NAME, _UNIT = "0", "N", "U"
_BLANKS = r"[ \t-\r]+"


def _template(unmarked: Column) -> Column:
    """The words of a text without marks with placeholders, word for word: a word
    with a digit first is a number, one with a capital first a name, and a unit
    counts as one after a number."""
    out = F.regexp_replace(F.concat(F.lit(" "), unmarked), r"[ \t-\r][^ \t-\r\p{L}\p{N}]*+\p{N}[^ \t-\r]*+", f" {_NUMBER}")
    out = F.regexp_replace(out, r"[ \t-\r][^ \t-\r\p{L}\p{N}]*+\p{Lu}[^ \t-\r]*+", f" {_NAME}")
    units = "|".join(u.replace("/", "") for u in sorted(set(UNITS)))
    return F.regexp_replace(out, rf"[ \t-\r]0[ \t-\r]++(?:{units})(?![^ \t-\r])", f" {_NUMBER} {_UNIT}")


def _unmarked(text: Column) -> Column:
    return F.translate(text, ".,;:!?\"'()[]{}<>/\\*#&%$€£|_-–—…“”‘’«»¿¡=+~^`@", "")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _BLANKS), lambda x: x != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _windows(words: Column) -> Column:
    """The hash of each window, in order. Each word is hashed once; then hashes of
    runs of one, two and four words are combined to those of runs twice as long."""
    def joined(runs: Column, length: int) -> Column:
        return _once(runs, lambda r: F.zip_with(
            r, F.slice(r, F.lit(length + 1), F.size(r)), lambda x, y: F.xxhash64(x, y)))

    runs, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < WINDOW:
        runs, length = joined(runs, length), 2 * length
    # The last runs reach beyond the text.
    return _once(runs, lambda r: F.slice(r, F.lit(1), F.greatest(F.size(r) - (WINDOW - 1), F.lit(0))))


def _aligned(text: Column) -> Column:
    """Each word with its template word and itself in lower case without marks,
    for those that leave one. The template is made of the whole text, as a unit
    is told by the word before it."""
    words = F.filter(F.split(text, _BLANKS), lambda x: _unmarked(x) != "")
    return F.arrays_zip(words.alias("word"), _words(_template(_unmarked(text))).alias("slot"),
                        _words(F.lower(_unmarked(text))).alias("exact"))


def _openings_as_words(words: Column) -> Column:
    """The template words of an item, but with words that begin a sentence as such:
    their capital may come from their place, and a copy may have them elsewhere."""
    def slot(w: Column, i: Column) -> Column:
        opens = (i == 0) | F.element_at(words, F.greatest(i, F.lit(1)))["word"].rlike(r"[.:!?][^\p{L}\p{N}]*$")
        return F.when(opens & (w["slot"] == _NAME), w["exact"]).otherwise(w["slot"])

    return F.transform(words, slot)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair.

    Returns ``id_col``, ``item_col``, ``matched_share`` (of the item's windows,
    or of those that aren't mostly placeholders if that is more, the share that
    the document has in the same order), ``n_slots`` (distinct values in
    the matched part of the item) and ``n_changed`` (those with another value
    in the document; 0 for a verbatim copy in any letter case). A pair is reported when at least
    ``min_share`` matches and each value of the item has one counterpart only,
    which may be a name of up to three words. Up to half as many words as the
    item has may be inserted or removed.
    Items of fewer than eight words are too short to tell and match nothing,
    as do null texts. Repeated rows are reported once.
    """
    return (_copies(docs, benchmark, id_col, text_col, item_col, item_text_col, min_share)
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max("matched_share").alias("matched_share"), F.max("n_slots").alias("n_slots"),
                 F.min("n_changed").alias("n_changed")))


def _copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.5) -> DataFrame:
    """Each copy of an item, with ``id`` and text hash (``copy``) of its document."""
    items = materialize(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                        .where("text is not null").withColumn("words", _aligned(F.col("text"))), "items")
    slots, exact = F.col("words.slot"), F.col("words.exact")


    def telling(template: str) -> Column:
        """A window of placeholders says nothing; half of it must be words."""
        return F.size(F.filter(F.slice(template, F.col("pos") + 1, WINDOW),
                               lambda x: ~x.isin(_NUMBER, _NAME, _UNIT))) >= WINDOW // 2

    def hashes_of(words: Column, verbatim: bool = False) -> DataFrame:
        return items.select("item", slots.alias("slots"), words.alias("own"),
                            F.posexplode(_windows(words)).alias("pos", "hash")).where(F.lit(verbatim) | telling("own")).select(
            "item", (F.col("pos") + 1).alias("item_at"), telling("slots").alias("telling"), "hash")

    item_windows = materialize(
        hashes_of(exact, verbatim=True).unionByName(hashes_of(slots)).unionByName(hashes_of(_openings_as_words(F.col("words"))))
        .distinct(), "item_windows")
    known = item_windows.select("item", "hash").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    hashes = _once(_unmarked(F.col("text")), lambda t: F.concat(
        _windows(_words(_template(t))), _windows(_words(F.lower(t)))))
    looked_up = texts.select("id", F.explode(hashes).alias("hash"))
    candidates = materialize(looked_up.join(bounded_broadcast(known, 500_000), "hash").select("id", "item").distinct(),
                             "candidates")

    # Documents with a hit, window by window, against the items they hit.
    hit = texts.join(candidates.select("id").distinct(), "id", "left_semi").select(
        "id", F.xxhash64("text").alias("copy"), _aligned(F.col("text")).alias("words"))
    hit = materialize(hit, "hit_documents")
    doc_windows = hit.select("id", "copy", F.posexplode(F.arrays_zip(
        _windows(slots).alias("template"), _windows(exact).alias("exact")))).select(
        "id", "copy", (F.col("pos") + 1).alias("doc_at"), F.explode(F.array("col.template", "col.exact")).alias("hash"))
    matches = materialize(
        doc_windows.join(bounded_broadcast(item_windows, 500_000), "hash")
        .select("id", "copy", "item", "item_at", "telling", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct(), "matches")
    sizes = item_windows.groupBy("item").agg(
        F.count_distinct("item_at").alias("n"),
        F.count_distinct(F.when(F.col("telling"), F.col("item_at"))).alias("n_telling"),
        F.ceil((F.max("item_at") + WINDOW - 1) / 2).cast("int").alias("reach"))
    # Inserted and removed words shift the rest of a copy. So windows count
    # together if their shifts differ by less than half the item, which lies
    # within one of two overlapping ranges; and those of one shift by themselves.
    near = F.floor(F.col("shift") / F.col("reach"))
    part = F.explode(F.array(F.struct(F.lit(True).alias("single"), F.col("shift").cast("long").alias("at")),
                             F.struct(F.lit(False).alias("single"), near.alias("at")),
                             F.struct(F.lit(False).alias("single"), (near + 1).alias("at"))))
    runs = (matches.join(bounded_broadcast(sizes, 500_000), "item").withColumn("part", part)
            .groupBy("id", "copy", "item", "part", "n", "n_telling")
            .agg(F.collect_list(F.struct("item_at", (-F.col("shift")).alias("back"), "telling")).alias("found"))
            .select("id", "copy", "item", "n", "n_telling", _longest_run(F.array_sort("found")).alias("run")).distinct()
            .withColumn("matched_share", F.greatest(
                F.size("run") / F.col("n"),
                F.try_divide(F.size(F.filter("run", lambda m: m["telling"])), "n_telling")))
            .where(F.col("matched_share") >= min_share))

    covered = F.array_distinct(F.flatten(F.transform("run", lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(WINDOW - 1)),
        lambda k: F.struct((m["item_at"] + k).alias("item"), (m["item_at"] - m["back"] + k).alias("doc"))))))
    pairs = F.transform(covered, lambda c: F.struct(
        F.element_at("item_words", c["item"]).alias("item"), F.element_at("doc_words", c["doc"]).alias("doc"),
        _name_around(F.col("doc_words"), c["doc"]).alias("name")))
    values = F.array_distinct(F.transform(
        F.filter(pairs, lambda p: p["item"]["slot"].isin(_NUMBER, _NAME, _UNIT)),
        lambda p: F.struct(_bare(p["item"]["word"]).alias("item"), _bare(p["doc"]["word"]).alias("doc"), p["name"])))
    checked = (runs.join(items.select("item", F.col("words").alias("item_words")).dropDuplicates(["item"]), "item")
               .join(hit.select("id", "copy", F.col("words").alias("doc_words")).dropDuplicates(["id", "copy"]),
                     ["id", "copy"])
               .select("id", "copy", "item", "matched_share", values.alias("values"))
               .select("id", "copy", "item", "matched_share", _counterparts(F.col("values")).alias("slots")))
    return (checked.where(F.forall("slots", lambda v: v["one"]))
            .select("id", "copy", "item", "matched_share", F.size("slots").alias("n_slots"),
                    F.size(F.filter("slots", lambda v: v["changed"])).alias("n_changed")))


def _longest_run(found: Column) -> Column:
    """The most matches that are in order in both texts, from matches sorted by
    their place in the item and then from the last place in the document."""
    def place(m: Column) -> Column:
        return m["item_at"] - m["back"]

    def add(best: Column, m: Column) -> Column:
        # Of the runs of each length, the one that ends first in the document.
        n = F.size(F.filter(best, lambda run: place(F.element_at(run, -1)) < place(m)))
        longer = F.concat(F.coalesce(F.get(best, n - 1), F.slice(found, 1, 0)), F.array(m))
        return F.concat(F.slice(best, F.lit(1), n), F.array(longer), F.slice(best, n + 2, F.size(best)))

    return F.aggregate(found, F.slice(F.array(found), 1, 0), add, lambda best: F.element_at(best, -1))


def _name_around(words: Column, at: Column) -> Column:
    """The name that a word of a document belongs to: itself and the names next
    to it. Empty for other words."""
    near = F.filter(F.slice(words, F.greatest(at - 1, F.lit(1)), F.when(at > 1, 3).otherwise(2)),
                    lambda w: w["slot"] == _NAME)
    return F.when(F.element_at(words, at)["slot"] == _NAME, F.transform(near, lambda w: _bare(w["word"]))).otherwise(
        F.array().cast("array<string>"))


def _counterparts(values: Column) -> Column:
    """For each value of an item, whether it has ``one`` counterpart and whether
    that is ``changed``. Several words are one counterpart if they are parts of
    one name: a copy may say "Mary Ann" for "Tom"."""
    def judge(item: Column) -> Column:
        own = F.filter(values, lambda v: v["item"] == item)
        words = F.array_distinct(F.transform(own, lambda v: v["doc"]))
        shared = F.aggregate(own, F.element_at(own, 1)["name"], lambda a, v: F.array_intersect(a, v["name"]))
        return F.struct(((F.size(words) == 1) | (F.size(shared) > 0)).alias("one"),
                        (words != F.array(item)).alias("changed"))

    return F.transform(F.array_distinct(F.transform(values, lambda v: v["item"])), judge)


def _bare(word: Column) -> Column:
    """A value in lower case without the marks around it."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = _copies(docs, benchmark, id_col, text_col, **options).select(
        F.col("id").alias("_found_id"), F.col("copy").alias("_text_hash")).distinct()
    return docs.join(found, (F.col(id_col) == F.col("_found_id")) & (F.xxhash64(text_col) == F.col("_text_hash")),
                     "left_anti")
