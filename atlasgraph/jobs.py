"""One function per named job, each taking ``(spark, location)``.

``location`` is a folder holding the raw inputs as ``<table>.parquet``.
Every function returns a DataFrame and leaves the action to the caller;
jobs that must stop a load on bad input (repeated lookup keys, over-long
labels) raise while building it. Jobs that store tables write under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasgraph.operators.graph import connected_components, reachable_sinks
from atlasgraph.operators.ids import dense_ids
from atlasgraph.operators.matching import contains_join
from atlasgraph.operators.stages import materialize
from atlasgraph.plans import addresses as A
from atlasgraph.plans import gazetteer as G
from atlasgraph.plans import relations as R
from atlasgraph.plans import reports as P
from atlasgraph.plans import connections, offices, ownership, parties
from atlasgraph.plans import warehouse as W
from atlasgraph.plans.company_names import linking_matches, match_companies
from atlasgraph.plans.influence import influence_rank as find_influence
from atlasgraph.plans.nodes import with_missing_nodes
from atlasgraph.session import scratch_path
from atlasgraph.sources.store import LoadStopped, WarehouseStore
from atlasgraph.sources.tables import Feeds


def _feeds(spark: SparkSession, location: str) -> Feeds:
    return Feeds.read(spark, location)


def _store(spark: SparkSession, root: str | None) -> WarehouseStore:
    """The warehouse at ``root``, or a fresh one under the checkpoint folder."""
    return WarehouseStore(spark, root or scratch_path(spark, "warehouse"))


def _keys(df: DataFrame) -> DataFrame:
    return df.select("source", "source_address_id")


def _addresses(feeds: Feeds, opts: A.AddressOptions = A.EXACT) -> DataFrame:
    return A.build_addresses(feeds, opts)


# --- address tiers ----------------------------------------------------------------

def icij_substring_tier(spark, location):
    return A.icij_substring(_feeds(spark, location))


def icij_token_tier(spark, location):
    feeds = _feeds(spark, location)
    first = materialize(A.icij_substring(feeds), "icij_substring")
    return A.icij_token(feeds, _keys(first))


def icij_fallback_tier(spark, location):
    return A.resolve_leaks(_feeds(spark, location))[2]


def oo_token_tier(spark, location):
    return A.oo_token(_feeds(spark, location))


def oo_token_substring_tier(spark, location):
    feeds = _feeds(spark, location)
    first = materialize(A.oo_token(feeds), "oo_token")
    return A.oo_token_substring(feeds, _keys(first))


def _register_tiers(spark, location):
    feeds = _feeds(spark, location)
    leaks = A.resolve_leaks(feeds)
    return A.resolve_register(feeds, A.union_all([_keys(t) for t in leaks]))


def oo_first_word_tier(spark, location):
    return _register_tiers(spark, location)[1]


def oo_fallback_tier(spark, location):
    return _register_tiers(spark, location)[2]


def cyprus_token_tier(spark, location):
    return A.cyprus_token(_feeds(spark, location))


def cyprus_substring_tier(spark, location):
    return A.resolve_registry(_feeds(spark, location))[1]


def cyprus_fallback_tier(spark, location):
    return A.resolve_registry(_feeds(spark, location))[2]


def resolve_icij_addresses(spark, location):
    return A.union_all(A.resolve_leaks(_feeds(spark, location)))


def resolve_openownership_addresses(spark, location):
    return A.union_all(_register_tiers(spark, location))


def resolve_cyprus_addresses(spark, location):
    return A.union_all(A.resolve_registry(_feeds(spark, location)))


# --- address builds ---------------------------------------------------------------

def build_addresses(spark, location, root: str | None = None):
    return W.replace_addresses(_store(spark, root), _feeds(spark, location))


def build_addresses_scoped(spark, location, root: str | None = None):
    return W.replace_addresses(_store(spark, root), _feeds(spark, location), A.SCOPED)


def build_addresses_intended(spark, location, root: str | None = None):
    return W.replace_addresses(_store(spark, root), _feeds(spark, location), A.INTENDED)


def build_addresses_with_substring_tier(spark, location, root: str | None = None):
    return W.replace_addresses(_store(spark, root), _feeds(spark, location), A.WITH_SUBSTRING_TIER)


def tier_breakdown(spark, location):
    return A.tier_breakdown(_feeds(spark, location))


def count_addresses_by_source(spark, location):
    return A.count_by_source(build_addresses(spark, location))


def resolution_rate_by_source(spark, location):
    return P.resolution_rate_by_source(build_addresses(spark, location))


def lost_register_statements(spark, location):
    feeds = _feeds(spark, location)
    return P.lost_register_statements(feeds, _addresses(feeds))


def sample_unresolved_for_review(spark, location, p: float = 0.01, seed: int = 0):
    return P.sample_unresolved(build_addresses(spark, location), p, seed)


def refresh_feed_addresses(spark, location, feed: str = "openownership", root: str | None = None):
    """Rebuild one feed's rows of the stored address table and replace only
    those. A warehouse without such a table first gets one from the inputs."""
    feeds, store = _feeds(spark, location), _store(spark, root)
    if not store.has("addresses"):
        W.replace_addresses(store, feeds)
    stored = store.current("addresses")
    return store.replace("addresses", lambda: W.refresh_feed_addresses(feeds, stored, feed))


def compare_address_builds(spark, location, before: DataFrame | None = None, after: DataFrame | None = None):
    """What changes between two address tables; by default between the build
    with its quirks and the one with all of them corrected."""
    feeds = _feeds(spark, location)
    before = _addresses(feeds) if before is None else before
    after = _addresses(feeds, A.INTENDED) if after is None else after
    return P.compare_address_builds(before, after)


def unused_gazetteer_names(spark, location):
    return G.unused_names(_feeds(spark, location))


def misspelled_city_addresses(spark, location):
    feeds = _feeds(spark, location)
    return G.misspelled_cities(feeds, _addresses(feeds))


def suggest_gazetteer_names(spark, location):
    feeds = _feeds(spark, location)
    return G.suggested_names(feeds, _addresses(feeds))


# --- text and matching views ------------------------------------------------------

def split_address_parts(spark, location):
    return P.split_address_parts(_feeds(spark, location))


def split_address_words(spark, location):
    return P.split_address_words(_feeds(spark, location))


def alias_index(spark, location):
    return A.alias_index(_feeds(spark, location).cities_alt_names)


def compose_cyprus_address(spark, location):
    return A.compose_registry_addresses(_feeds(spark, location))


def normalize_rel_types(spark, location):
    return P.normalize_rel_types(_feeds(spark, location))


def territory_alias_containment(spark, location):
    feeds = _feeds(spark, location)
    texts = feeds.cyprus_addresses.select("address_seq_no", "territory")
    names = feeds.cities_alt_names.select("city_id", "alt_city_name", "country_code")
    return contains_join(texts, names, "territory", "alt_city_name").select(
        "address_seq_no", "city_id", "alt_city_name", "country_code")


def keyed_alias_containment(spark, location):
    feeds = _feeds(spark, location)
    texts = feeds.icij_nodes_addresses.select("node_id", "sourceid", "address", "country_codes")
    names = feeds.cities_alt_names.select("city_id", "alt_city_name", "country_code", "country_code3")
    return contains_join(texts, names, "address", "alt_city_name",
                         on=[("country_codes", "country_code3")]).select(
        "node_id", "sourceid", "city_id", "alt_city_name", "country_code")


def ambiguous_address_matches(spark, location):
    return P.ambiguous_address_matches(keyed_alias_containment(spark, location))


def alias_collisions(spark, location):
    return P.alias_collisions(_feeds(spark, location))


def jurisdiction_country_matches(spark, location):
    feeds = _feeds(spark, location)
    return R.jurisdiction_matches(feeds.icij_nodes_jurisdictions, feeds.small("countries"))


# --- edges ------------------------------------------------------------------------

def icij_edges(spark, location):
    feeds = _feeds(spark, location)
    return R.icij_edges(feeds, _addresses(feeds))


def address_city_edges(spark, location):
    feeds = _feeds(spark, location)
    return R.address_city_edges(feeds, _addresses(feeds))


def address_country_edges(spark, location):
    feeds = _feeds(spark, location)
    return R.address_country_edges(feeds, _addresses(feeds))


def entity_jurisdiction_edges(spark, location):
    return R.jurisdiction_edges(_feeds(spark, location), "entity")


def other_jurisdiction_edges(spark, location):
    return R.jurisdiction_edges(_feeds(spark, location), "other")


def oo_ownership_edges(spark, location):
    return R.oo_ownership_edges(_feeds(spark, location))


def oo_address_edges(spark, location):
    feeds = _feeds(spark, location)
    return R.oo_address_edges(feeds, _addresses(feeds))


def oo_jurisdiction_edges(spark, location):
    return R.oo_jurisdiction_edges(_feeds(spark, location))


def cyprus_officer_edges(spark, location):
    return R.cyprus_officer_edges(_feeds(spark, location))


def cyprus_address_edges(spark, location):
    feeds = _feeds(spark, location)
    return R.cyprus_address_edges(feeds, _addresses(feeds))


def cyprus_jurisdiction_edges(spark, location):
    return R.cyprus_jurisdiction_edges(_feeds(spark, location))


def node_lookup(spark, location):
    feeds = _feeds(spark, location)
    return R.node_lookup(feeds.nodes, _addresses(feeds))


def add_missing_nodes(spark, location, root: str | None = None):
    """Store the node table with nodes for all feed records that had none."""
    return _store(spark, root).replace("nodes", lambda: with_missing_nodes(_feeds(spark, location)))


def duplicate_node_keys(spark, location):
    from atlasgraph.operators.checks import duplicate_keys
    return duplicate_keys(node_lookup(spark, location), ["source", "source_node_id"])


def dangling_leak_edges(spark, location):
    return P.dangling_leak_edges(icij_edges(spark, location))


# --- relation builds --------------------------------------------------------------

def build_relations(spark, location, root: str | None = None):
    feeds = _feeds(spark, location)
    return W.replace_relations(_store(spark, root), feeds, _addresses(feeds))


def build_relations_keep_geo(spark, location, root: str | None = None):
    feeds = _feeds(spark, location)
    return W.replace_relations(_store(spark, root), feeds, _addresses(feeds), R.KEEP_GEO)


def build_relations_scoped(spark, location, root: str | None = None):
    feeds = _feeds(spark, location)
    return W.replace_relations(_store(spark, root), feeds, _addresses(feeds), R.SCOPED)


def assign_relation_ids(spark, location):
    return dense_ids(build_relations(spark, location), "rel_id")


def validate_relation_schema(spark, location):
    feeds = _feeds(spark, location)
    return R.label_violations(R.relation_rows(feeds, _addresses(feeds)))


def refresh_feed_relations(spark, location, feed: str = "openownership", root: str | None = None):
    """Rebuild one feed's rows of the stored relation table and replace only
    those. A warehouse without tables first gets them from the inputs."""
    feeds, store = _feeds(spark, location), _store(spark, root)
    if not store.has("addresses"):
        W.replace_addresses(store, feeds)
    addresses = store.current("addresses")
    if not store.has("relations"):
        W.replace_relations(store, feeds, addresses)
    stored = store.current("relations")
    return store.replace("relations", lambda: W.refresh_feed_relations(feeds, addresses, stored, feed))


def load_warehouse(spark, location, root: str | None = None, run: str | None = None):
    """Full load into a warehouse folder (a fresh one under the checkpoint
    folder unless given); returns the published relations."""
    store = _store(spark, root)
    return W.load_warehouse(_feeds(spark, location), store, run or uuid.uuid4().hex).relations


def resume_warehouse_load(spark, location, root: str | None = None,
                          stop_after: str = "oo_first_word"):
    """A load stopped after ``stop_after`` and then resumed under the same
    run; finished stages are read back, the rest computed once."""
    store = _store(spark, root)
    run = uuid.uuid4().hex
    feeds = _feeds(spark, location)
    try:
        W.load_warehouse(feeds, store, run, stop_after=stop_after)
    except LoadStopped:
        pass
    return W.load_warehouse(feeds, store, run).relations


# --- graph reports ----------------------------------------------------------------

def ownership_components(spark, location):
    links = connections.party_links(build_relations(spark, location))
    labels = materialize(connected_components(links), "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex.t").alias("vertex_type"), F.col("vertex.i").alias("vertex_id"),
        F.col("component.t").alias("component_type"), F.col("component.i").alias("component_id"),
        "component_size")


def ultimate_owners(spark, location):
    edges = build_relations(spark, location)
    own = edges.where(F.col("rel_type").isin("own/control", "owner/control")
                      & F.col("rel_source_id").isNotNull() & F.col("rel_target_id").isNotNull()
                      & F.col("rel_source_type").isNotNull() & F.col("rel_target_type").isNotNull())
    found = reachable_sinks(own.select(connections.vertex("source").alias("src"),
                                       connections.vertex("target").alias("dst")))
    return found.select(F.col("start.t").alias("node_type"), F.col("start.i").alias("node_id"),
                        F.col("cur.t").alias("owner_type"), F.col("cur.i").alias("owner_id"), "hops")


def controlling_parties(spark, location):
    return ownership.controlling_parties(_feeds(spark, location))


def ownership_rings(spark, location):
    return ownership.ownership_rings(_feeds(spark, location))


def overlapping_offices(spark, location):
    return offices.overlapping_offices(_feeds(spark, location))


def influence_rank(spark, location):
    return find_influence(_feeds(spark, location))


def closed_triads(spark, location):
    return connections.closed_triads(build_relations(spark, location))


def changed_relations(spark, location, before: DataFrame | None = None, after: DataFrame | None = None):
    """What changes between two relation tables; by default between the build
    with lookups across feeds and the one with lookups within each feed."""
    if before is None or after is None:
        feeds = _feeds(spark, location)
        addresses = _addresses(feeds)
        stage = R.shared_edge_sets()
        before = R.build_relations(feeds, addresses, stage=stage) if before is None else before
        after = R.build_relations(feeds, addresses, R.SCOPED, stage) if after is None else after
    return P.changed_relations(before, after)


def rejected_office_terms(spark, location):
    return offices.rejected_terms(_feeds(spark, location))


def shortest_link(spark, location, a: int | None = None, b: int | None = None):
    feeds = _feeds(spark, location)
    addresses = _addresses(feeds)
    return connections.shortest_link(R.build_relations(feeds, addresses), addresses, a, b)


def match_companies_across_feeds(spark, location):
    return match_companies(_feeds(spark, location))


def merge_duplicate_parties(spark, location, root: str | None = None):
    """The party of each node; also stores the relations between the merged
    parties as the warehouse's table ``party_relations``."""
    feeds, store = _feeds(spark, location), _store(spark, root)
    relations = R.build_relations(feeds, _addresses(feeds))
    merged = store.replace("parties", lambda: parties.merged_parties(feeds, relations, linking_matches(feeds)))
    store.replace("party_relations", parties.merged_relations(relations, merged))
    return merged


def node_profiles(spark, location):
    feeds = _feeds(spark, location)
    addresses = _addresses(feeds)
    return P.node_profiles(feeds, addresses, R.build_relations(feeds, addresses))


def edge_counts_by_type(spark, location):
    return P.edge_counts_by_type(build_relations(spark, location))


def node_degrees(spark, location):
    return P.node_degrees(build_relations(spark, location))


def mass_registration_addresses(spark, location):
    feeds = _feeds(spark, location)
    addresses = _addresses(feeds)
    return P.mass_registration_addresses(R.build_relations(feeds, addresses), addresses)


def nodes_per_jurisdiction(spark, location):
    return P.nodes_per_jurisdiction(build_relations(spark, location))


def top_cities_by_entities(spark, location):
    return P.top_cities_by_entities(build_relations(spark, location))


def shared_officer_entity_pairs(spark, location):
    return P.shared_officer_entity_pairs(build_relations(spark, location))


def cross_feed_id_collisions(spark, location):
    return P.cross_feed_id_collisions(_feeds(spark, location))


def profile_raw_feeds(spark, location):
    return P.profile_raw_feeds(_feeds(spark, location))


def approx_distinct_endpoints_by_source(spark, location):
    return P.approx_distinct_endpoints_by_source(build_relations(spark, location))


def approx_heavy_end_ids(spark, location):
    return P.heavy_end_ids(_feeds(spark, location))


def approx_degree_quantiles(spark, location):
    return P.approx_degree_quantiles(build_relations(spark, location))


# --- learned resolution ------------------------------------------------------------

def learned_city_resolution(spark, location):
    """Cities predicted for unresolved addresses by a model trained on the
    addresses the tiers resolved."""
    from atlasgraph.plans.city_model import resolve_unmatched
    feeds = _feeds(spark, location)
    addresses = _addresses(feeds)
    return resolve_unmatched(addresses, feeds.cities)


# --- streaming ---------------------------------------------------------------------

def stream_leak_edges(spark, location, root: str | None = None):
    """Leaked relationships streamed from ``location`` into appended edges;
    returns everything the sink holds once the available input is done."""
    from atlasgraph.streaming.leak_stream import read_table_stream, start_leak_edges
    root = root or scratch_path(spark, "stream_leak_edges")
    feeds = _feeds(spark, location)
    addresses = _addresses(feeds)
    stream = read_table_stream(spark, location, "icij_relationships")
    start_leak_edges(feeds, addresses, stream, f"{root}/edges", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/edges")


def stream_label_counts(spark, location, root: str | None = None):
    """Running counts per leak and normalized label over the streamed rows."""
    from atlasgraph.streaming.leak_stream import latest_version, read_table_stream, start_label_counts
    root = root or scratch_path(spark, "stream_label_counts")
    stream = read_table_stream(spark, location, "icij_relationships")
    start_label_counts(stream, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    out = latest_version(spark, f"{root}/counts")
    return out if out is not None else spark.createDataFrame([], "source string, label string, n bigint")


def registration_bursts(spark, location, root: str | None = None, gap: int = 14):
    """Leaked relationships streamed from ``location`` into dated registrations
    under ``root``, and the bursts among all that are stored there."""
    from atlasgraph.plans.registrations import registration_bursts as find_bursts
    from atlasgraph.streaming.leak_stream import read_table_stream, start_registrations
    root = root or scratch_path(spark, "registration_bursts")
    stream = read_table_stream(spark, location, "icij_relationships")
    start_registrations(stream, f"{root}/registrations", f"{root}/checkpoint").awaitTermination()
    return find_bursts(spark.read.parquet(f"{root}/registrations"), gap)


def stream_leak_address_resolution(spark, location, root: str | None = None):
    """Leaked addresses streamed from ``location`` and resolved with upserts
    per node id; returns the stored result once the available input is done."""
    from atlasgraph.schemas import ADDRESSES, TIER_COLUMNS
    from atlasgraph.streaming.leak_stream import read_table_stream, resolved_addresses, start_address_resolution
    root = root or scratch_path(spark, "stream_leak_address_resolution")
    feeds = _feeds(spark, location)
    stream = read_table_stream(spark, location, "icij_nodes_addresses")
    start_address_resolution(feeds, stream, root, f"{root}/checkpoint").awaitTermination()
    out = resolved_addresses(spark, root)
    if out is None:
        fields = [f for f in ADDRESSES.fields if f.name in TIER_COLUMNS]
        from pyspark.sql.types import StructType
        return spark.createDataFrame([], StructType(fields))
    return out.drop("bucket")
