"""The typed, directed edge list over companies, people, addresses, cities
and countries.

An endpoint is a warehouse id together with its type; every edge also keeps
the feed's own ids of both ends. Edge jobs are plain joins of a feed's link
table with the warehouse nodes or the stored addresses; the build unions
them in load order, applying the load's deletes as filters, checks the
labels against the stored table's limits and numbers the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.functions.text import OWNER_CONTROL, normalize_rel_type, ownership_label
from atlasgraph.operators.checks import LoadCheckError, length_violations, require_unique
from atlasgraph.operators.ids import assign_ids
from atlasgraph.operators.matching import attach_row, contains_join
from atlasgraph.operators.skew import flag_hot, hot_keys, same_keys, skew_safe_join, split_lookup_join
from atlasgraph.operators.stages import materialize
from atlasgraph.schemas import (
    EDGE_COLUMNS,
    NON_LEAK_SOURCES,
    REGISTER_SOURCE,
    REGISTRY_COUNTRY,
    REGISTRY_SOURCE,
    RELATION_LABEL_LIMITS,
)
from atlasgraph.sources.tables import Feeds


@dataclass(frozen=True)
class RelationOptions:
    """Switches of the relation build; all off reproduces the load exactly.

    keep_geo_edges: the register's delete spares its address-to-city and
        address-to-country edges.
    scope_by_source: register and registry edges look up nodes and
        addresses only within their own feed.
    """

    keep_geo_edges: bool = False
    scope_by_source: bool = False


EXACT = RelationOptions()
KEEP_GEO = RelationOptions(keep_geo_edges=True)
SCOPED = RelationOptions(scope_by_source=True)

LENGTH_REASONS = {
    "rel_type": "rel_type_too_long",
    "source": "source_too_long",
    "rel_source_type": "source_type_too_long",
    "rel_target_type": "target_type_too_long",
}


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def edge_frame(df: DataFrame, src, dst, label, source, src_feed_id, dst_feed_id,
               src_type, dst_type) -> DataFrame:
    """Shape a join result into the eight edge columns (columns or constants)."""
    return df.select(
        _lit(src).cast("long").alias("rel_source_id"),
        _lit(dst).cast("long").alias("rel_target_id"),
        _lit(label).cast("string").alias("rel_type"),
        _lit(source).cast("string").alias("source"),
        _lit(src_feed_id).cast("decimal(20,0)").alias("source_rel_source_id"),
        _lit(dst_feed_id).cast("decimal(20,0)").alias("source_rel_target_id"),
        _lit(src_type).cast("string").alias("rel_source_type"),
        _lit(dst_type).cast("string").alias("rel_target_type"),
    )


def _is_leak(source: Column) -> Column:
    return source.isNotNull() & ~source.isin(*NON_LEAK_SOURCES)


def node_lookup(nodes: DataFrame, addresses: DataFrame) -> DataFrame:
    """The leaked feed's endpoint lookup: its nodes plus its stored addresses
    typed ``address`` (warehouse id = address id)."""
    leak_nodes = nodes.where(_is_leak(F.col("source"))).select(
        "source", "source_node_id", "node_type", "node_id")
    leak_addresses = addresses.where(_is_leak(F.col("source"))).select(
        "source", F.col("source_address_id").alias("source_node_id"),
        F.lit("address").alias("node_type"), F.col("address_id").alias("node_id"))
    return leak_nodes.unionByName(leak_addresses)


def _end(lookup: DataFrame, tag: str) -> DataFrame:
    return lookup.select(F.col("source").alias(f"{tag}_source"),
                         F.col("source_node_id").alias(f"{tag}_feed_id"),
                         F.col("node_id").alias(f"{tag}_node"),
                         F.col("node_type").alias(f"{tag}_type"))


def map_leak_relationships(rels: DataFrame, lookup: DataFrame, split_hot: bool = False) -> DataFrame:
    """Map leaked relationship rows to edges through a checked lookup.

    Both ends are left joins on (leak, feed id), so every row gives one edge
    and an unknown end keeps its feed id with NULL id and type. ``rels`` may
    be a streaming DataFrame (the lookup is then the static side). With
    ``split_hot``, end ids that carry a large share of the rows (such as a
    mass-registration address) are joined by broadcast rather than through
    one shuffle task.
    """
    s, t = _end(lookup, "s"), _end(lookup, "t")
    if split_hot:
        start, end = ["sourceid", "node_id_start"], ["sourceid", "node_id_end"]
        n = rels.count()
        hot_start, hot_end = hot_keys(rels, start, n=n), hot_keys(rels, end, n=n)
        flagged = flag_hot(flag_hot(rels, hot_start, start, "_hot_start"), hot_end, end, "_hot_end")
        joined = split_lookup_join(flagged, s, [("sourceid", "s_source"), ("node_id_start", "s_feed_id")],
                                   hot_start, "_hot_start")
        joined = split_lookup_join(joined, t, [("sourceid", "t_source"), ("node_id_end", "t_feed_id")],
                                   hot_end, "_hot_end")
    else:
        joined = (rels
                  .join(s, (rels["sourceid"] == s["s_source"]) & (rels["node_id_start"] == s["s_feed_id"]),
                        "left")
                  .join(t, (rels["sourceid"] == t["t_source"]) & (rels["node_id_end"] == t["t_feed_id"]),
                        "left"))
    return edge_frame(joined, F.col("s_node"), F.col("t_node"), normalize_rel_type("rel_type"),
                      F.col("sourceid"), F.col("node_id_start"), F.col("node_id_end"),
                      F.col("s_type"), F.col("t_type"))


def checked_lookup(feeds: Feeds, addresses: DataFrame) -> DataFrame:
    """The leaked feed's lookup, after failing on repeated keys."""
    lookup = node_lookup(feeds.nodes, addresses)
    require_unique(lookup, ["source", "source_node_id"], "node lookup")
    return lookup


def icij_edges(feeds: Feeds, addresses: DataFrame, check: bool = True) -> DataFrame:
    """One edge per leaked relationship row, ends mapped through the lookup
    by (leak, feed id); unknown ends keep their feed id with NULL id and type.

    Fails, naming the keys, when the lookup repeats a (source, feed id).
    """
    lookup = checked_lookup(feeds, addresses) if check else node_lookup(feeds.nodes, addresses)
    rels = feeds.icij_relationships.select("node_id_start", "node_id_end", "rel_type", "sourceid")
    return map_leak_relationships(rels, lookup, split_hot=True)


def address_city_edges(feeds: Feeds, addresses: DataFrame) -> DataFrame:
    """Address to its city, for addresses whose city exists."""
    cities = feeds.small("cities").select(F.col("city_id").alias("_city"))
    j = addresses.join(cities, addresses["city_id"] == cities["_city"])
    return edge_frame(j, F.col("address_id"), F.col("_city"), "city", F.col("source"),
                      F.col("source_address_id"), F.col("_city"), "address", "city")


def address_country_edges(feeds: Feeds, addresses: DataFrame) -> DataFrame:
    """Address to its country, for addresses whose country exists."""
    countries = feeds.small("countries").select(F.col("country_id").alias("_country"))
    j = addresses.join(countries, addresses["country_id"] == countries["_country"])
    return edge_frame(j, F.col("address_id"), F.col("_country"), "country", F.col("source"),
                      F.col("source_address_id"), F.col("_country"), "address", "country")


def jurisdiction_matches(rows: DataFrame, countries: DataFrame,
                         small_countries: bool | None = None) -> DataFrame:
    """Distinct (node_id, node_kind, sourceid, country_id): every country a
    jurisdiction row names, by three-letter code inside ``jurisdiction`` or
    by name inside ``jurisdiction_description`` (case-sensitive)."""
    def named(text: str, name: str) -> DataFrame:
        # Few texts occur in many rows: match each once, then join back by equality.
        found = contains_join(rows.select(text).distinct(), countries.select("country_id", name), text, name,
                              broadcast_names=small_countries).select(text, "country_id").distinct()
        return rows.join(found, text).select("node_id", "node_kind", "sourceid", "country_id")

    return named("jurisdiction", "country_code3").unionByName(
        named("jurisdiction_description", "country_name")).distinct()


def jurisdiction_edges(feeds: Feeds, kind: str) -> DataFrame:
    """Leaked nodes of ``kind`` (``entity`` or ``other``) to each country
    their jurisdiction names; repeated input rows give one edge."""
    rows = feeds.icij_nodes_jurisdictions.where(F.col("node_kind") == kind)
    matches = jurisdiction_matches(rows, feeds.small("countries"), feeds.is_small("countries"))
    nodes = feeds.nodes.where(F.col("node_type") == kind).select(
        F.col("source").alias("_src"), F.col("source_node_id").alias("_feed"),
        F.col("node_id").alias("_node"), F.col("node_type").alias("_type"))
    j = matches.join(nodes, same_keys(matches, nodes, [("sourceid", "_src"), ("node_id", "_feed")]))
    return edge_frame(j, F.col("_node"), F.col("country_id"), "jurisdiction", F.col("sourceid"),
                      F.col("node_id"), F.col("country_id"), F.col("_type"), "country").distinct()


def _register_nodes(feeds: Feeds, tag: str) -> DataFrame:
    return feeds.nodes.where(F.col("source") == REGISTER_SOURCE).select(
        F.col("source_node_id").alias(f"{tag}_feed"), F.col("node_id").alias(f"{tag}_node"),
        F.col("node_type").alias(f"{tag}_type"))


def oo_ownership_edges(feeds: Feeds) -> DataFrame:
    """Register subject to interested party; ``own/control`` when their node
    types differ, else ``other``. Both ends must be register nodes."""
    rels = feeds.openownership_relationships.select("subject_statement_id", "interest_statement_id")
    s, i = _register_nodes(feeds, "s"), _register_nodes(feeds, "i")
    # A party with many holdings is a hot interest id.
    j = skew_safe_join(rels.join(s, same_keys(rels, s, [("subject_statement_id", "s_feed")])), i,
                       [("interest_statement_id", "i_feed")], links=rels)
    return edge_frame(j, F.col("s_node"), F.col("i_node"), ownership_label("s_type", "i_type"),
                      REGISTER_SOURCE, F.col("subject_statement_id"), F.col("interest_statement_id"),
                      F.col("s_type"), F.col("i_type"))


def _addresses_for(addresses: DataFrame, source: str | None) -> DataFrame:
    if source is not None:
        addresses = addresses.where(F.col("source") == source)
    return addresses.select(F.col("address_id").alias("_address"),
                            F.col("source_address_id").alias("_address_feed"))


def oo_address_edges(feeds: Feeds, addresses: DataFrame, opts: RelationOptions = EXACT) -> DataFrame:
    """Register node to every stored address carrying its feed id (of any
    feed unless scoped)."""
    n = _register_nodes(feeds, "n")
    a = _addresses_for(addresses, REGISTER_SOURCE if opts.scope_by_source else None)
    j = n.join(a, same_keys(n, a, [("n_feed", "_address_feed")]))
    return edge_frame(j, F.col("n_node"), F.col("_address"), "address", REGISTER_SOURCE,
                      F.col("n_feed"), F.col("_address_feed"), F.col("n_type"), "address")


def oo_jurisdiction_edges(feeds: Feeds) -> DataFrame:
    """Register entity to the country whose two-letter code equals its
    jurisdiction code exactly; the source type is written ``entity``."""
    ents = feeds.openownership_entities.select("statementid", "jurisdiction_code")
    countries = feeds.small("countries").select("country_id", "country_code")
    n = _register_nodes(feeds, "n")
    j = (ents.join(countries, ents["jurisdiction_code"] == countries["country_code"])
         .join(n, ents["statementid"] == n["n_feed"]))
    return edge_frame(j, F.col("n_node"), F.col("country_id"), "jurisdiction", REGISTER_SOURCE,
                      F.col("statementid"), F.col("country_id"), "entity", "country")


def _typed_nodes(feeds: Feeds, node_type: str, tag: str, opts: RelationOptions) -> DataFrame:
    nodes = feeds.nodes.where(F.col("node_type") == node_type)
    if opts.scope_by_source:
        nodes = nodes.where(F.col("source") == REGISTRY_SOURCE)
    return nodes.select(F.col("source_node_id").alias(f"{tag}_feed"), F.col("node_id").alias(f"{tag}_node"))


def _registry_records(feeds: Feeds, record_type: str) -> DataFrame:
    return feeds.cyprus_registry.where(F.col("record_type") == record_type).select(
        "registration_no", "address_seq_no", "person_id")


def cyprus_officer_edges(feeds: Feeds, opts: RelationOptions = EXACT) -> DataFrame:
    """Registry company to each official, nodes found by feed id and type
    (of any source unless scoped)."""
    recs = _registry_records(feeds, "official")
    e, p = _typed_nodes(feeds, "entity", "e", opts), _typed_nodes(feeds, "officer", "p", opts)
    # A person on many boards is a hot person id.
    j = skew_safe_join(recs.join(e, same_keys(recs, e, [("registration_no", "e_feed")])), p, [("person_id", "p_feed")],
                       links=recs)
    return edge_frame(j, F.col("e_node"), F.col("p_node"), OWNER_CONTROL, REGISTRY_SOURCE,
                      F.col("registration_no"), F.col("person_id"), "entity", "officer")


def cyprus_address_edges(feeds: Feeds, addresses: DataFrame, opts: RelationOptions = EXACT) -> DataFrame:
    """Registry company to every stored address carrying its office number
    (of any feed unless scoped)."""
    recs = _registry_records(feeds, "organisation")
    e = _typed_nodes(feeds, "entity", "e", opts)
    a = _addresses_for(addresses, REGISTRY_SOURCE if opts.scope_by_source else None)
    # The office of many companies is a hot office number.
    j = skew_safe_join(recs.join(e, same_keys(recs, e, [("registration_no", "e_feed")])), a,
                       [("address_seq_no", "_address_feed")], links=recs)
    return edge_frame(j, F.col("e_node"), F.col("_address"), "address", REGISTRY_SOURCE,
                      F.col("registration_no"), F.col("address_seq_no"), "entity", "address")


def cyprus_jurisdiction_edges(feeds: Feeds, opts: RelationOptions = EXACT) -> DataFrame:
    """Registry company to the home country (no rows if it is missing)."""
    recs = _registry_records(feeds, "organisation")
    e = _typed_nodes(feeds, "entity", "e", opts)
    home = feeds.countries.where(F.col("country_code") == REGISTRY_COUNTRY).select("country_id")
    j = attach_row(recs.join(e, same_keys(recs, e, [("registration_no", "e_feed")])), home)
    return edge_frame(j, F.col("e_node"), F.col("country_id"), "jurisdiction", REGISTRY_SOURCE,
                      F.col("registration_no"), F.col("country_id"), "entity", "country")


def _not(cond: Column) -> Column:
    """Keep rows where ``cond`` is false or NULL (a NULL label is never deleted)."""
    return ~F.coalesce(cond, F.lit(False))


def _keep(make: Callable[[], DataFrame], name: str) -> DataFrame:
    return make()


def relation_rows(feeds: Feeds, addresses: DataFrame, opts: RelationOptions = EXACT,
                  check: bool = True, stage=_keep) -> DataFrame:
    """Every edge in load order with the load's deletes applied, before ids.

    Each edge set passes through ``stage(make, name)`` (by default just made),
    so a resumable load can store and reuse finished sets. The load's
    deletes become filters on the sets inserted before them.
    """
    icij = stage(lambda: icij_edges(feeds, addresses, check=check), "icij_edges")
    city = stage(lambda: address_city_edges(feeds, addresses), "address_city_edges")
    country = stage(lambda: address_country_edges(feeds, addresses), "address_country_edges")
    ent = stage(lambda: jurisdiction_edges(feeds, "entity"), "entity_jurisdiction_edges")
    oth = stage(lambda: jurisdiction_edges(feeds, "other"), "other_jurisdiction_edges")
    e = icij.where(_not(F.col("rel_type") == "city")).unionByName(city)
    e = e.where(_not(F.col("rel_type") == "country")).unionByName(country)
    e = e.unionByName(ent).unionByName(oth)
    drop = F.col("source") == REGISTER_SOURCE
    if opts.keep_geo_edges:
        drop = drop & _not(F.col("rel_type").isin("city", "country") & (F.col("rel_source_type") == "address"))
    e = e.where(_not(drop))
    later = [
        ("oo_ownership_edges", lambda: oo_ownership_edges(feeds)),
        ("oo_address_edges", lambda: oo_address_edges(feeds, addresses, opts)),
        ("oo_jurisdiction_edges", lambda: oo_jurisdiction_edges(feeds)),
        ("cyprus_officer_edges", lambda: cyprus_officer_edges(feeds, opts)),
        ("cyprus_address_edges", lambda: cyprus_address_edges(feeds, addresses, opts)),
        ("cyprus_jurisdiction_edges", lambda: cyprus_jurisdiction_edges(feeds, opts)),
    ]
    for name, make in later:
        e = e.unionByName(stage(make, name))
    return e.select(*EDGE_COLUMNS)


def label_violations(edges: DataFrame) -> DataFrame:
    """Edge rows whose labels break the stored table's declared lengths."""
    return length_violations(edges, RELATION_LABEL_LIMITS, LENGTH_REASONS)


def check_labels(feeds: Feeds, addresses: DataFrame, edges: DataFrame) -> None:
    """Raise ``LoadCheckError`` when any label of ``edges`` is too long to store.

    The edges needn't be made for that if all texts that they take their labels
    from are short enough. No text has more characters than bytes.
    """
    origins = [(feeds.icij_relationships, {"rel_type": "rel_type", "sourceid": "source"}),
               (feeds.icij_nodes_jurisdictions, {"sourceid": "source"}), (addresses, {"source": "source"}),
               (feeds.nodes, {"node_type": "rel_source_type"}), (feeds.nodes, {"node_type": "rel_target_type"})]
    for table, labels in origins:
        longest = table.agg(*[F.max(F.octet_length(c)) for c in labels]).head()
        if any((n or 0) > RELATION_LABEL_LIMITS[label] for n, label in zip(longest, labels.values(), strict=True)):
            break
    else:
        return
    bad = label_violations(edges).limit(5).collect()
    if bad:
        raise LoadCheckError(f"relation labels too long: {[r.asDict() for r in bad]}")


def checked_rows(feeds: Feeds, addresses: DataFrame, opts: RelationOptions = EXACT, stage=_keep) -> DataFrame:
    """``relation_rows`` after all checks of the build."""
    edges = relation_rows(feeds, addresses, opts, stage=stage)
    check_labels(feeds, addresses, edges)
    return edges


# Edge sets that look up nodes and addresses within one feed or in all, as the options say.
SET_BY_OPTIONS = ("oo_address_edges", "cyprus_officer_edges", "cyprus_address_edges", "cyprus_jurisdiction_edges")


def shared_edge_sets() -> Callable[[Callable[[], DataFrame], str], DataFrame]:
    """A ``stage`` for several builds from the same feeds and addresses: edge
    sets that no option changes are made and stored once for all of them."""
    stored = {}

    def stage(make: Callable[[], DataFrame], name: str) -> DataFrame:
        if name in SET_BY_OPTIONS:
            return make()
        if name not in stored:
            stored[name] = materialize(make, name)
        return stored[name]

    return stage


def build_relations(feeds: Feeds, addresses: DataFrame, opts: RelationOptions = EXACT, stage=_keep) -> DataFrame:
    """The relation table: checked edges numbered by ``rel_id``.

    Raises ``LoadCheckError`` when the node lookup repeats a key or a label
    is too long, before anything is returned for writing.
    """
    return assign_ids(checked_rows(feeds, addresses, opts, stage), "rel_id")
