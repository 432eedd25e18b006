"""Resolving raw addresses of the three feeds to a city and country.

Each feed runs a cascade of tiers: each tier sees only the records that
earlier tiers left, matches them against the gazetteer (``cities_alt_names``)
and keeps the best candidate per record, and the last tier keeps every
remaining record with no city. The best candidate is the lowest city id,
then the longest name, then the name in binary order; the chosen name's own
city and country are then looked up, and a record whose winner lacks either
is left for the next tier.

Per feed:

* leaked records: name inside the address within the coded country, then a
  comma part equal to a name of any country, then the coded country alone;
* register: a comma part equal to a name of the row's country, optionally a
  part containing such a name, then a first-word match confirmed by the
  whole name occurring in the statement's address, then the country alone;
* registry: a territory part equal to a name, then a name inside the
  territory, then the home country.

``AddressOptions`` switches between the load's exact behaviour (the default)
and corrected forms.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.functions.text import address_parts, compose_address, first_word, words_to_commas
from atlasgraph.operators.ids import assign_ids
from atlasgraph.operators.matching import (
    best_match,
    attach_row,
    city_order,
    contains_join,
    enrich_geo,
    exclude_loaded,
    lookup_country,
)
from atlasgraph.operators.stages import materialize
from atlasgraph.schemas import REGISTER_SOURCE, REGISTRY_COUNTRY, REGISTRY_SOURCE, TIER_COLUMNS
from atlasgraph.sources.tables import Feeds


@dataclass(frozen=True)
class AddressOptions:
    """Switches of the address build; all off reproduces the load exactly.

    scope_by_source: identify records by (source, id), so exclusions and the
        per-record choice never mix feeds or leaks that share an id.
    plain_split: parts are only the pieces between commas.
    keep_original_text: register fallback rows keep the original text
        instead of the comma-filled working text.
    skip_null_parts: registry addresses join their non-NULL parts.
    register_substring_tier: run the register's part-contains-name tier
        between its token and first-word tiers.
    """

    scope_by_source: bool = False
    plain_split: bool = False
    keep_original_text: bool = False
    skip_null_parts: bool = False
    register_substring_tier: bool = False


EXACT = AddressOptions()
SCOPED = AddressOptions(scope_by_source=True)
INTENDED = AddressOptions(scope_by_source=True, plain_split=True, keep_original_text=True,
                          skip_null_parts=True)
WITH_SUBSTRING_TIER = AddressOptions(register_substring_tier=True)

Stage = Callable[[DataFrame, str], DataFrame]


def _gazetteer(feeds: Feeds) -> DataFrame:
    return feeds.small("cities_alt_names").select(
        "city_id", "alt_city_name", "country_code", "country_code3")


def alias_index(aliases: DataFrame) -> DataFrame:
    """Each gazetteer name with its length and first word (the blocking key
    of the first-word tier)."""
    return aliases.select(
        "city_id", "country_code", "alt_city_name",
        F.length("alt_city_name").cast("int").alias("name_len"),
        first_word("alt_city_name").alias("short_name"))


def _finish(best: DataFrame, feeds: Feeds, address, source, source_id) -> DataFrame:
    """Look up the winner's city and country and shape the tier's columns."""
    geo = enrich_geo(best, feeds.small("cities"), feeds.small("countries"))
    return geo.select(
        address.alias("address"), source.alias("source"),
        source_id.cast("decimal(20,0)").alias("source_address_id"),
        F.col("city_id").cast("long").alias("city_id"), "city",
        "country_id", "country_code", "country_code3", "country_name")


def _unresolved(df: DataFrame, address, source, source_id) -> DataFrame:
    return df.select(
        address.alias("address"), source.alias("source"),
        source_id.cast("decimal(20,0)").alias("source_address_id"),
        F.lit(None).cast("long").alias("city_id"), F.lit(None).cast("string").alias("city"),
        "country_id", "country_code", "country_code3", "country_name")


# --- leaked records ---------------------------------------------------------

def _leak_raw(feeds: Feeds) -> DataFrame:
    return feeds.icij_nodes_addresses.select("node_id", "sourceid", "address", "country_codes")


def _leak_key(opts: AddressOptions) -> list[str]:
    return ["sourceid", "node_id"] if opts.scope_by_source else ["node_id"]


def _leak_pending(feeds: Feeds, loaded: DataFrame, opts: AddressOptions) -> DataFrame:
    raw = _leak_raw(feeds)
    return exclude_loaded(raw, loaded, "node_id", "sourceid" if opts.scope_by_source else None)


def _leak_best(candidates: DataFrame, feeds: Feeds, opts: AddressOptions) -> DataFrame:
    key = _leak_key(opts)
    carry = ["country_code", "address", "sourceid", "city_id", "alt_city_name"]
    best = best_match(candidates, key, city_order(), [c for c in carry if c not in key])
    return _finish(best, feeds, F.col("address"), F.col("sourceid"), F.col("node_id"))


def icij_substring_pairs(feeds: Feeds) -> DataFrame:
    """The candidates of ``icij_substring``: each leaked address with each name it may be resolved by."""
    return contains_join(_leak_raw(feeds), _gazetteer(feeds), "address", "alt_city_name",
                         on=[("country_codes", "country_code3")],
                         broadcast_names=feeds.is_small("cities_alt_names"))


def icij_substring(feeds: Feeds, opts: AddressOptions = EXACT) -> DataFrame:
    """Leaked addresses containing a gazetteer name of the country their
    three-letter code names; best city per node id."""
    return _leak_best(icij_substring_pairs(feeds), feeds, opts)


def icij_token_pairs(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """The candidates of ``icij_token``."""
    pending = _leak_pending(feeds, loaded, opts)
    parts = pending.select("node_id", "sourceid", "address",
                           F.explode(address_parts("address", opts.plain_split)).alias("part"))
    names = _gazetteer(feeds)
    return parts.join(names, parts["part"] == names["alt_city_name"])


def icij_token(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Leaked addresses not yet loaded whose trimmed comma part equals a
    gazetteer name of any country."""
    return _leak_best(icij_token_pairs(feeds, loaded, opts), feeds, opts)


def icij_fallback(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Every leaked record left, with the country its code names (if any)."""
    pending = _leak_pending(feeds, loaded, opts)
    found = lookup_country(pending, feeds.small("countries"), "country_codes", "country_code3")
    return _unresolved(found, F.col("address"), F.col("sourceid"), F.col("node_id"))


# --- register ---------------------------------------------------------------

def _register_raw(feeds: Feeds) -> DataFrame:
    return feeds.openownership_addresses.select("address_id", "statementid", "address", "country")


def _register_best(candidates: DataFrame, feeds: Feeds) -> DataFrame:
    carry = ["country_code", "address", "city_id", "alt_city_name"]
    best = best_match(candidates, ["statementid"], city_order(), carry)
    return _finish(best, feeds, F.col("address"), F.lit(REGISTER_SOURCE), F.col("statementid"))


def oo_token_pairs(feeds: Feeds, opts: AddressOptions = EXACT) -> DataFrame:
    """The candidates of ``oo_token``."""
    parts = _register_raw(feeds).select(
        "statementid", "address", "country",
        F.explode(address_parts("address", opts.plain_split)).alias("part"))
    names = _gazetteer(feeds)
    return parts.join(names, (parts["part"] == names["alt_city_name"])
                      & (parts["country"] == names["country_code"]))


def oo_token(feeds: Feeds, opts: AddressOptions = EXACT) -> DataFrame:
    """Register addresses whose trimmed comma part equals a gazetteer name of
    the row's own country; one row per statement, nothing excluded."""
    return _register_best(oo_token_pairs(feeds, opts), feeds)


def oo_token_substring(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Optional register tier: a trimmed comma part contains a gazetteer name
    of the row's country, for statements the register has not loaded yet."""
    pending = exclude_loaded(_register_raw(feeds), loaded, "statementid", F.lit(REGISTER_SOURCE))
    parts = pending.select("statementid", "address", "country",
                           F.explode(address_parts("address", opts.plain_split)).alias("part"))
    pairs = contains_join(parts, _gazetteer(feeds), "part", "alt_city_name",
                          on=[("country", "country_code")],
                          broadcast_names=feeds.is_small("cities_alt_names"))
    return _register_best(pairs, feeds)


def register_leftovers(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Register rows whose statement is not loaded yet, with the working text
    (every space turned into a comma). Unscoped, a loaded id of any source
    excludes the statement."""
    source = F.lit(REGISTER_SOURCE) if opts.scope_by_source else None
    pending = exclude_loaded(_register_raw(feeds), loaded, "statementid", source)
    return pending.withColumn("working", words_to_commas("address"))


def oo_first_word_pairs(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """The candidates of ``oo_first_word``, confirmed by the whole name."""
    left = register_leftovers(feeds, loaded, opts)
    # A statement's addresses are searched for the names of any country that one of them is in.
    countries = left.select("statementid", "country").distinct()
    # Looking for names takes far more time than the size of these rows suggests, so many tasks share them.
    texts = left.select("statementid", "address").join(countries, "statementid").repartition(
        int(feeds.spark.conf.get("spark.sql.shuffle.partitions")))
    found = contains_join(texts, _gazetteer(feeds), "address", "alt_city_name", on=[("country", "country_code")],
                          broadcast_names=feeds.is_small("cities_alt_names"))
    # Many names can begin with one common word, so it only confirms a name that is found already.
    parts = left.select("statementid", "country", F.explode(address_parts("working", opts.plain_split)).alias("part"))
    begun = ((found["statementid"] == parts["statementid"]) & (found["country"] == parts["country"])
             & (first_word(found["alt_city_name"]) == parts["part"]))
    return found.join(parts, begun, "left_semi").select(
        "statementid", "address", "alt_city_name", "city_id", F.col("country").alias("country_code"))


def oo_first_word(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Leftover register statements matched on a gazetteer name's first word,
    confirmed by the whole name occurring in one of the statement's raw
    addresses (original text), which becomes the stored address."""
    return _register_best(oo_first_word_pairs(feeds, loaded, opts), feeds)


def oo_fallback(feeds: Feeds, loaded: DataFrame, first_word_rows: DataFrame,
                opts: AddressOptions = EXACT) -> DataFrame:
    """Leftover register rows whose statement the first-word tier did not
    find: one row per raw address, with the country its code names."""
    left = register_leftovers(feeds, loaded, opts)
    rest = exclude_loaded(left, first_word_rows, "statementid", F.lit(REGISTER_SOURCE))
    found = lookup_country(rest, feeds.small("countries"), "country", "country_code")
    text = F.col("address") if opts.keep_original_text else F.col("working")
    return _unresolved(found, text, F.lit(REGISTER_SOURCE), F.col("statementid"))


# --- registry ---------------------------------------------------------------

def _registry_raw(feeds: Feeds) -> DataFrame:
    return feeds.cyprus_addresses.select("address_seq_no", "territory", "street", "building")


def _registry_address(opts: AddressOptions):
    return compose_address("territory", "street", "building", skip_nulls=opts.skip_null_parts)


def _registry_best(candidates: DataFrame, feeds: Feeds, opts: AddressOptions) -> DataFrame:
    carry = ["country_code", "territory", "street", "building", "city_id", "alt_city_name"]
    best = best_match(candidates, ["address_seq_no"], city_order(), carry)
    return _finish(best, feeds, _registry_address(opts), F.lit(REGISTRY_SOURCE),
                   F.col("address_seq_no"))


def compose_registry_addresses(feeds: Feeds, opts: AddressOptions = EXACT) -> DataFrame:
    return _registry_raw(feeds).select("address_seq_no", _registry_address(opts).alias("address"))


def cyprus_token_pairs(feeds: Feeds, opts: AddressOptions = EXACT) -> DataFrame:
    """The candidates of ``cyprus_token``."""
    parts = _registry_raw(feeds).withColumn(
        "part", F.explode(address_parts("territory", opts.plain_split)))
    names = _gazetteer(feeds)
    return parts.join(names, parts["part"] == names["alt_city_name"])


def cyprus_token(feeds: Feeds, opts: AddressOptions = EXACT) -> DataFrame:
    """Registry addresses whose trimmed territory part equals a gazetteer
    name of any country; nothing excluded."""
    return _registry_best(cyprus_token_pairs(feeds, opts), feeds, opts)


def cyprus_substring_pairs(feeds: Feeds, loaded: DataFrame) -> DataFrame:
    """The candidates of ``cyprus_substring``."""
    pending = exclude_loaded(_registry_raw(feeds), loaded, "address_seq_no", F.lit(REGISTRY_SOURCE))
    return contains_join(pending, _gazetteer(feeds), "territory", "alt_city_name",
                         broadcast_names=feeds.is_small("cities_alt_names"))


def cyprus_substring(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Registry addresses not yet loaded whose territory contains a gazetteer
    name of any country."""
    return _registry_best(cyprus_substring_pairs(feeds, loaded), feeds, opts)


def cyprus_fallback(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT) -> DataFrame:
    """Registry addresses left, placed in the home country with no city;
    none at all when the home country is missing."""
    pending = exclude_loaded(_registry_raw(feeds), loaded, "address_seq_no", F.lit(REGISTRY_SOURCE))
    home = feeds.countries.where(F.col("country_code") == REGISTRY_COUNTRY).select(
        "country_id", "country_code", "country_code3", "country_name")
    placed = attach_row(pending, home)
    return _unresolved(placed, _registry_address(opts), F.lit(REGISTRY_SOURCE),
                       F.col("address_seq_no"))


# --- cascades ---------------------------------------------------------------

def _empty_loaded(feeds: Feeds) -> DataFrame:
    return feeds.spark.createDataFrame([], "source string, source_address_id decimal(20,0)")


def _keys(df: DataFrame) -> DataFrame:
    return df.select("source", "source_address_id")


def resolve_leaks(feeds: Feeds, opts: AddressOptions = EXACT,
                  stage: Stage = materialize) -> list[DataFrame]:
    """The leaked feed's three tiers in order, each staged."""
    a1 = stage(lambda: icij_substring(feeds, opts), "icij_substring")
    a2 = stage(lambda: icij_token(feeds, _keys(a1), opts), "icij_token")
    a3 = stage(lambda: icij_fallback(feeds, _keys(a1).unionByName(_keys(a2)), opts), "icij_fallback")
    return [a1, a2, a3]


def resolve_register(feeds: Feeds, loaded: DataFrame, opts: AddressOptions = EXACT,
                     stage: Stage = materialize) -> list[DataFrame]:
    """The register's tiers in order; ``loaded`` holds the rows already
    stored by earlier feeds (source, source_address_id)."""
    a4 = stage(lambda: oo_token(feeds, opts), "oo_token")
    done = _keys(loaded).unionByName(_keys(a4))
    tiers = [a4]
    if opts.register_substring_tier:
        a10 = stage(lambda: oo_token_substring(feeds, done, opts), "oo_token_substring")
        done = done.unionByName(_keys(a10))
        tiers.append(a10)
    a5 = stage(lambda: oo_first_word(feeds, done, opts), "oo_first_word")
    a6 = stage(lambda: oo_fallback(feeds, done, _keys(a5), opts), "oo_fallback")
    return tiers + [a5, a6]


def resolve_registry(feeds: Feeds, opts: AddressOptions = EXACT,
                     stage: Stage = materialize) -> list[DataFrame]:
    """The registry's three tiers in order, each staged."""
    a7 = stage(lambda: cyprus_token(feeds, opts), "cyprus_token")
    a8 = stage(lambda: cyprus_substring(feeds, _keys(a7), opts), "cyprus_substring")
    a9 = stage(lambda: cyprus_fallback(feeds, _keys(a7).unionByName(_keys(a8)), opts), "cyprus_fallback")
    return [a7, a8, a9]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def resolve_all(feeds: Feeds, opts: AddressOptions = EXACT,
                stage: Stage = materialize) -> DataFrame:
    """Every tier of the three feeds, in order, without ids."""
    leaks = resolve_leaks(feeds, opts, stage)
    register = resolve_register(feeds, union_all([_keys(t) for t in leaks]), opts, stage)
    registry = resolve_registry(feeds, opts, stage)
    return union_all(leaks + register + registry).select(*TIER_COLUMNS)


def build_addresses(feeds: Feeds, opts: AddressOptions = EXACT,
                    stage: Stage = materialize) -> DataFrame:
    """The address table: every tier's rows numbered by ``address_id``."""
    return assign_ids(resolve_all(feeds, opts, stage), "address_id")


def tier_names(opts: AddressOptions = EXACT) -> list[str]:
    """Names of the tiers ``resolve_all`` runs, in order."""
    register = ["oo_token"] + (["oo_token_substring"] if opts.register_substring_tier else []) \
        + ["oo_first_word", "oo_fallback"]
    return ["icij_substring", "icij_token", "icij_fallback", *register,
            "cyprus_token", "cyprus_substring", "cyprus_fallback"]


def tier_breakdown(feeds: Feeds, opts: AddressOptions = EXACT,
                   stage: Stage = materialize) -> DataFrame:
    """Rows per tier and source of one build, with how many got a city and a
    country: which tier resolves what share of each feed."""
    leaks = resolve_leaks(feeds, opts, stage)
    register = resolve_register(feeds, union_all([_keys(t) for t in leaks]), opts, stage)
    registry = resolve_registry(feeds, opts, stage)
    tagged = [df.select(F.lit(i + 1).alias("tier_order"), F.lit(name).alias("tier"), "source",
                        "city_id", "country_id")
              for i, (name, df) in enumerate(zip(tier_names(opts), leaks + register + registry))]
    return union_all(tagged).groupBy("tier_order", "tier", "source").agg(
        F.count(F.lit(1)).alias("n"), F.count("city_id").alias("n_city"),
        F.count("country_id").alias("n_country"))


def count_by_source(addresses: DataFrame) -> DataFrame:
    """Rows per source; a NULL source is its own group."""
    return addresses.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
