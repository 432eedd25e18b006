"""Gazetteer matching operators.

``contains_join`` is the expensive one: pairing every text with every
gazetteer name it contains is a theta join whose naive cost is texts x
names. It is made an equi-join by blocking: each name is listed under the one
of its short substrings that the fewest other names hold, and meets the texts
that hold this substring. Candidates are then confirmed with the exact
containment test, so the result equals the naive join while the work grows
with the texts and the matches, not with the product.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.functions.text import has_wildcard, like_pattern, literal_prefix
from atlasgraph.operators.stages import materialize
from atlasgraph.sources.tables import BROADCAST_MAX_ROWS, bounded_broadcast

# Names of at least 8 literal characters are listed under 8 of them in a row if
# possible, others of at least 3 under 3, and the rest as a whole.
KEY_CHARS = (8, 3)
# Substrings that begin with a capital are looked up at a text's capitals only,
# which are few. A name is listed under one unless more names than this hold it.
CAPITAL_LIMIT = 256


def _all_not_null(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# Texts are matched directly against the names sharing their key when no key
# has more than this many (the cost is one substring test per name).
NAME_LIMIT = 512


def _check_columns(texts: DataFrame, names: DataFrame, on) -> list[str]:
    nkeys = [b for _, b in on]
    clash = [c for c in names.columns if c in texts.columns and c not in nkeys]
    for a, b in on:
        if b in texts.columns and a != b:
            clash.append(b)
    if clash:
        raise ValueError(f"name columns also on the text side: {clash}")
    return [c for c in names.columns if c not in texts.columns]


def contains_join(texts: DataFrame, names: DataFrame, text_col: str, name_col: str,
                  on: Sequence[tuple[str, str]] = (),
                  name_limit: int = NAME_LIMIT, broadcast_names: bool | None = None) -> DataFrame:
    """Every pair of a text row and a name row whose text contains the name.

    Containment follows SQL ``text LIKE '%' || name || '%'``: case-sensitive,
    no word boundaries, ``%``/``_`` in a name are wildcards, a backslash makes
    the next character literal, and an empty name is in every text. ``on``
    lists ``(text_column, name_column)`` pairs that must also be equal. NULL
    texts, names and keys match nothing. Repeated rows on either side give
    repeated pairs.

    The result has the text columns followed by the name columns that the
    text side does not already have (equal key columns appear once).

    If each key (or, with no key, the whole name side) has at most
    ``name_limit`` names, they are tested one by one; otherwise texts and names
    meet on short substrings, however many names or texts one key holds.
    ``broadcast_names``: None broadcasts the name side after checking its
    size; True asserts it is small; False never broadcasts it (for name sides
    that grow with the data).
    """
    extra = _check_columns(texts, names, on)
    tkeys = [a for a, _ in on]
    nkeys = [b for _, b in on]
    t = texts.where(F.col(text_col).isNotNull() & _all_not_null(tkeys))
    n = (names.where(F.col(name_col).isNotNull() & _all_not_null(nkeys))
         .withColumn("_wild", has_wildcard(F.col(name_col)))
         .withColumn("_pat", F.when(F.col("_wild"), like_pattern(F.col(name_col)))))
    small = broadcast_names
    if small is None:
        small = n.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    per_key = n.groupBy(*nkeys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > name_limit)
    join = _direct if per_key.isEmpty() else _blocked
    return join(t, n, text_col, name_col, on, extra, small).select(*texts.columns, *extra)


def _matches(text, name, wild, pattern):
    """Containment by LIKE rules with the name's wildcard flag and pattern
    computed once per name rather than once per pair."""
    return F.when(wild, F.call_function("like", text, pattern)).otherwise(text.contains(name))


def _direct(t: DataFrame, n: DataFrame, text_col, name_col, on, extra, small_names) -> DataFrame:
    """Keyed join (or, with no key, a nested loop against a small side) with
    the containment test as the join condition."""
    side = F.broadcast(n) if small_names else n
    cond = _matches(t[text_col], side[name_col], side["_wild"], side["_pat"])
    for a, b in on:
        cond = (t[a] == side[b]) & cond
    return t.join(side, cond).select(*[t[c] for c in t.columns], *[side[c] for c in extra])


def _capital_at(text: str, at: Column) -> Column:
    """Whether the character of ``text`` at that place is a capital letter of
    ASCII or any other character beyond it (telling those apart takes too long)."""
    char = F.substr(text, at, F.lit(1))
    return char.between("A", "Z") | (char > "~")


def _listed(n: DataFrame, name_col: str, nkeys: Sequence[str]) -> DataFrame:
    """``n`` with the substring ``_key``, of ``_size`` characters, that a text
    must hold to contain the name: of all in the name, the one that the fewest
    names with the same ``nkeys`` hold. Those that begin with a capital and are
    rare enough (``_capital``) go first."""
    n = n.withColumn("_literal", literal_prefix(name_col))
    length = F.length("_literal")
    sizes = F.filter(F.array(*map(F.lit, KEY_CHARS)), lambda chars: chars <= length)
    each = (n.select(*nkeys, "_literal").distinct()
            .withColumn("_size", F.explode(F.when(F.size(sizes) > 0, sizes).otherwise(F.array(length))))
            .withColumn("_at", F.explode(F.sequence(F.lit(1), F.greatest(length - F.col("_size") + 1, F.lit(1)))))
            .withColumn("_key", F.substr("_literal", F.col("_at"), F.col("_size"))))
    # Few long names have to be listed under a short substring, so they don't count there.
    own_size = F.col("_size") == F.coalesce(F.get(sizes, F.lit(0)), length)
    holders = each.groupBy(*nkeys, "_size", "_key").agg(F.count_if(own_size).alias("_holders"))
    capital = _capital_at("_key", F.lit(1)) & (F.col("_holders") <= CAPITAL_LIMIT)
    best = each.join(holders, [*nkeys, "_size", "_key"]).groupBy(*nkeys, "_literal").agg(
        F.min(F.struct((~capital).alias("_anywhere"), (-F.col("_size")).alias("_shorter"), "_holders", "_key")).alias("_best"))
    return n.join(best, [*nkeys, "_literal"]).select(
        *n.columns, F.col("_best._key").alias("_key"), (-F.col("_best._shorter")).alias("_size"),
        (~F.col("_best._anywhere")).alias("_capital")).drop("_literal")


def _blocked(t: DataFrame, n: DataFrame, text_col, name_col, on, extra, small_names) -> DataFrame:
    """Let names meet the texts that hold their rarest substring, then confirm."""
    tkeys, nkeys = [a for a, _ in on], [b for _, b in on]
    same_type = [F.col(b).cast(t.schema[a].dataType) for a, b in on]
    n = _listed(n, name_col, nkeys).withColumn("_hash", F.xxhash64(*same_type, "_size", "_key"))
    n = n.select(*[F.col(c).alias(f"_n{c}") for c in dict.fromkeys([
        *nkeys, *extra, name_col, "_wild", "_pat", "_key", "_size", "_capital", "_hash"])])
    n = materialize(n, "listed_names")
    kinds = n.select("_n_size", "_n_capital").distinct().collect()
    everywhere = F.array(*[F.lit(size) for size, capital in kinds if not capital]).cast("array<int>")
    at_capitals = F.array(*map(F.lit, {size for size, _ in kinds})).cast("array<int>")
    grams = (t.withColumn("_at", F.explode(F.sequence(F.lit(1), F.greatest(F.length(text_col), F.lit(1)))))
             .withColumn("_size", F.explode(F.when(_capital_at(text_col, F.col("_at")), at_capitals).otherwise(everywhere)))
             .withColumn("_hash", F.xxhash64(*tkeys, "_size", F.substr(text_col, F.col("_at"), F.col("_size")))))
    # Few of a text's substrings are any name's; a list of hashes is enough to drop the others.
    hashes = n.select(F.col("_n_hash").alias("_hash")).distinct()
    grams = grams.join(bounded_broadcast(hashes, 10 * BROADCAST_MAX_ROWS), "_hash", "left_semi")
    if small_names:
        n = F.broadcast(n)
    # A name has one substring, which counts where the text holds it first: each pair comes once.
    met = ((F.col("_hash") == F.col("_n_hash")) & (F.col("_size") == F.col("_n_size"))
           & (F.instr(F.col(text_col), F.col("_n_key")) == F.col("_at")))
    for a, b in on:
        met &= F.col(a) == F.col(f"_n{b}")
    met &= _matches(F.col(text_col), F.col(f"_n{name_col}"), F.col("_n_wild"), F.col("_n_pat"))
    return grams.join(n, met).select(*t.columns, *[F.col(f"_n{c}").alias(c) for c in extra])


def contains_join_naive(texts: DataFrame, names: DataFrame, text_col: str, name_col: str,
                        on: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """The same pairs as ``contains_join`` by a direct theta join.

    Only for checking ``contains_join`` on small inputs: its cost is the
    product of the two sides.
    """
    extra = _check_columns(texts, names, on)
    n = names.withColumn("_wild", has_wildcard(F.col(name_col))).withColumn(
        "_pat", like_pattern(F.col(name_col)))
    return _direct(texts, n, text_col, name_col, on, extra, False).select(*texts.columns, *extra)


def best_match(df: DataFrame, by: Sequence[str], order: Sequence[Column],
               carry: Sequence[str]) -> DataFrame:
    """One row per ``by`` group: the row that sorts first by ``order``.

    Written as ``min`` over a struct rather than a ``row_number`` window, so
    it aggregates partially before the shuffle: a group holding a third of
    all candidates still costs one row per map task, not one task's memory.
    ``carry`` columns are returned from the chosen row and also break ties
    after ``order`` (NULLs first), which makes the choice deterministic.
    """
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in carry])
    return (df.groupBy(*by).agg(F.min(ranked).alias("_best"))
            .select(*by, *[F.col(f"_best.{c}").alias(c) for c in carry]))


def city_order(alias_col: str = "alt_city_name") -> list[Column]:
    """Preference among candidate names: lowest city id, then the longest
    name (in characters), then the name in binary order."""
    return [F.col("city_id"), -F.length(alias_col), F.col(alias_col)]


def exclude_loaded(records: DataFrame, loaded: DataFrame, id_col: str,
                   source: Column | str | None = None) -> DataFrame:
    """Records whose id is not yet a ``source_address_id`` of ``loaded``.

    Without ``source`` any loaded row excludes the id, whatever its source;
    with it (a record column or a constant), only loaded rows of that source.
    """
    done = loaded.select(F.col("source_address_id").alias("_done_id"),
                         F.col("source").alias("_done_source"))
    cond = records[id_col] == done["_done_id"]
    if source is not None:
        src = records[source] if isinstance(source, str) else source
        cond = cond & (done["_done_source"] == src)
    return records.join(done, cond, "left_anti")


def enrich_geo(best: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the city name and country columns of each chosen match.

    Both joins are inner: a match whose city or country is missing from the
    dimensions is dropped (the next-best candidate is not used).
    """
    c = cities.select("city_id", F.col("city_name").alias("city"))
    k = countries.select("country_id", "country_code", "country_code3", "country_name")
    return best.join(c, "city_id").join(k, "country_code")


def lookup_country(df: DataFrame, countries: DataFrame, left_col: str, country_col: str,
                   how: str = "left") -> DataFrame:
    """Attach the country columns of the country whose ``country_col``
    equals ``left_col`` exactly (left join keeps rows that find none)."""
    k = countries.select(F.col(country_col).alias("_ck"), "country_id", "country_code",
                         "country_code3", "country_name")
    return df.join(k, df[left_col] == k["_ck"], how).drop("_ck")


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``row``, a table of one row (for instance the
    home country), added as constants.

    No row of ``df`` is left when that table is empty; two rows are an error.
    """
    found = row.take(2)
    if len(found) > 1:
        raise ValueError(f"expected one row to attach, not several such as {found}")
    values = found[0] if found else dict.fromkeys(row.columns)
    out = df.select(*df.columns, *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in row.schema.fields])
    return out if found else out.where(F.lit(False))


def one_edit_join(texts: DataFrame, names: DataFrame, text_col: str, name_col: str, on: Sequence[str] = (),
                  fixed_below: int = 5) -> DataFrame:
    """Pairs of a text and a name that are equal or differ by one inserted,
    removed or replaced character, with that number as ``distance``.

    Two strings are at most one edit apart only if they, or what is left of one
    or both without one character, are the same. So both sides are listed under
    these shorter forms too and meet in an equi-join; the pairs are then checked.
    Names of fewer than ``fixed_below`` characters must be equal to the text.
    ``on`` names columns that both sides have and that must be equal as well.
    Texts much longer than any name are left out before they are listed.
    """
    longest = names.agg(F.max(F.length(name_col))).head()[0] or 0
    texts = texts.where(F.length(text_col) <= longest + 1)

    def listed(df: DataFrame, col: str, whole_only: Column) -> DataFrame:
        without_one = F.transform(F.sequence(F.lit(1), F.length(col)), lambda i: F.concat(
            F.substring(col, F.lit(1), i - 1), F.substring(col, i + 1, F.length(col))))
        forms = F.when(whole_only, F.array(col)).otherwise(F.array_distinct(F.concat(F.array(col), without_one)))
        return df.withColumn("_form", F.explode(F.transform(forms, lambda x: F.xxhash64(x, *on))))

    short = F.length(name_col) < fixed_below
    left = listed(texts, text_col, F.length(text_col) < fixed_below - 1)
    right = bounded_broadcast(listed(names, name_col, short))
    edits = F.when(short, F.when(F.col(text_col) == F.col(name_col), 0).otherwise(-1)).otherwise(
        F.levenshtein(text_col, name_col, 1))
    return (left.join(right, [*on, "_form"]).withColumn("distance", edits).where("distance >= 0")
            .drop("_form").distinct())
