"""Reports over the raw feeds, the stored addresses and the edge list.

They profile deliveries, judge the gazetteer's coverage and size the skew
of the graph. All are aggregations that combine partially before the
shuffle, so a key holding a large share of the rows costs one row per map
task rather than one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasgraph.functions.text import address_parts, normalize_rel_type, words_to_commas
from atlasgraph.operators.pairs import pairs_within
from atlasgraph.operators.skew import skew_safe_join
from atlasgraph.schemas import INPUTS, NON_LEAK_SOURCES, REGISTER_SOURCE, REGISTRY_SOURCE
from atlasgraph.sources.tables import Feeds, bounded_broadcast


# --- text and label views -----------------------------------------------------

def split_address_parts(feeds: Feeds, plain: bool = False) -> DataFrame:
    """Each leaked address cut into its trimmed comma parts."""
    return feeds.icij_nodes_addresses.select(
        "node_id", "sourceid", F.explode(address_parts("address", plain)).alias("part"))


def split_address_words(feeds: Feeds, plain: bool = False) -> DataFrame:
    """Each register address cut into words and comma pieces (spaces become
    commas first), trimmed."""
    return feeds.openownership_addresses.select(
        "address_id", "statementid",
        F.explode(address_parts(words_to_commas("address"), plain)).alias("part"))


def normalize_rel_types(feeds: Feeds) -> DataFrame:
    """Each distinct raw leaked label with its warehouse label and row count."""
    return (feeds.icij_relationships.groupBy("rel_type").agg(F.count(F.lit(1)).alias("n"))
            .select("rel_type", normalize_rel_type("rel_type").alias("label"), "n"))


# --- address coverage -----------------------------------------------------------

def resolution_rate_by_source(addresses: DataFrame) -> DataFrame:
    """Rows per source with how many got a city and a country."""
    return (addresses.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count("city_id").alias("n_city"),
        F.count("country_id").alias("n_country"))
        .withColumn("share_city", (F.col("n_city") / F.col("n")).cast("double")))


def lost_register_statements(feeds: Feeds, addresses: DataFrame) -> DataFrame:
    """Register statements with raw addresses but no stored row, and whether
    their id collides with a leaked address id."""
    raw = feeds.openownership_addresses.groupBy("statementid").agg(
        F.count(F.lit(1)).alias("n_addresses"))
    stored = addresses.where(F.col("source") == REGISTER_SOURCE).select(
        F.col("source_address_id").alias("statementid"))
    lost = raw.join(stored, "statementid", "left_anti")
    leak_ids = feeds.icij_nodes_addresses.select(F.col("node_id").alias("_leak_id")).distinct()
    flagged = lost.join(leak_ids, lost["statementid"] == leak_ids["_leak_id"], "left")
    return flagged.select("statementid", "n_addresses",
                          F.col("_leak_id").isNotNull().alias("shared_with_leak"))


def alias_collisions(feeds: Feeds) -> DataFrame:
    """Gazetteer names used for two or more cities."""
    return (feeds.cities_alt_names.where(F.col("alt_city_name").isNotNull())
            .groupBy("alt_city_name").agg(
                F.countDistinct("city_id").alias("n_cities"),
                F.countDistinct("country_code").alias("n_countries"))
            .where(F.col("n_cities") >= 2))


def ambiguous_address_matches(pairs: DataFrame) -> DataFrame:
    """Leaked addresses whose keyed substring matches name 2+ cities."""
    return (pairs.groupBy("node_id").agg(F.countDistinct("city_id").alias("n_cities"),
                                         F.count(F.lit(1)).alias("n_candidates"))
            .where(F.col("n_cities") >= 2))


def sample_unresolved(addresses: DataFrame, p: float = 0.01, seed: int = 0) -> DataFrame:
    """Addresses with no city, each kept independently with probability p.

    The draw hashes the row's content with the seed, and equal rows with
    their number among each other, so it is repeatable whatever ids a build
    gave out.
    """
    content = [c for c in addresses.columns if c != "address_id"]
    again = F.row_number().over(Window.partitionBy(*content).orderBy("address_id"))
    pending = addresses.where(F.col("city_id").isNull()).withColumn("_again", again)
    u = F.pmod(F.xxhash64(F.lit(seed), "_again", *content), F.lit(1 << 53))
    return pending.where(u.cast("double") / float(1 << 53) < F.lit(p)).drop("_again")


# --- edge list ------------------------------------------------------------------

def _complete(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("rel_source_id").isNotNull() & F.col("rel_target_id").isNotNull()
                       & F.col("rel_source_type").isNotNull() & F.col("rel_target_type").isNotNull())


def dangling_leak_edges(leak_edges: DataFrame) -> DataFrame:
    """Leaked edges with an unknown end, by leak, label and which end."""
    s, t = F.col("rel_source_id").isNull(), F.col("rel_target_id").isNull()
    missing = F.when(s & t, "both").when(s, "start").otherwise("end")
    return (leak_edges.where(s | t).withColumn("missing", missing)
            .groupBy("source", "rel_type", "missing").agg(F.count(F.lit(1)).alias("n")))


def edge_counts_by_type(edges: DataFrame) -> DataFrame:
    """Edges per source, label and endpoint types, with dangling counts."""
    dangling = F.col("rel_source_id").isNull() | F.col("rel_target_id").isNull()
    return edges.groupBy("source", "rel_type", "rel_source_type", "rel_target_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(dangling, 1).otherwise(0)).cast("long").alias("n_dangling"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every (type, id) endpoint."""
    e = _complete(edges)
    out = e.groupBy(F.col("rel_source_type").alias("endpoint_type"),
                    F.col("rel_source_id").alias("endpoint_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    inn = e.groupBy(F.col("rel_target_type").alias("endpoint_type"),
                    F.col("rel_target_id").alias("endpoint_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = out.join(inn, ["endpoint_type", "endpoint_id"], "full")
    return j.select("endpoint_type", "endpoint_id",
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))


def _top_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the k-th largest (ties included).

    Only the k largest values reach the Spark driver.
    """
    top = df.select(value).orderBy(F.col(value).desc()).limit(k).collect()
    if not top:
        return df.limit(0)
    return df.where(F.col(value) >= F.lit(top[-1][0]))


def mass_registration_addresses(edges: DataFrame, addresses: DataFrame, k: int = 100) -> DataFrame:
    """Stored addresses pointed at by the most distinct nodes (top k, ties kept)."""
    e = edges.where((F.col("rel_target_type") == "address") & F.col("rel_source_id").isNotNull()
                    & F.col("rel_target_id").isNotNull())
    per = e.groupBy(F.col("rel_target_id").alias("address_id")).agg(
        F.countDistinct("rel_source_id").alias("n_nodes"))
    top = _top_with_ties(per, "n_nodes", k)
    return top.join(addresses.select("address_id", "source", "source_address_id", "address"),
                    "address_id").select("source", "source_address_id", "address", "n_nodes")


def nodes_per_jurisdiction(edges: DataFrame) -> DataFrame:
    """Distinct nodes per jurisdiction country and source."""
    e = edges.where((F.col("rel_type") == "jurisdiction") & F.col("rel_source_id").isNotNull()
                    & F.col("rel_target_id").isNotNull())
    return e.groupBy(F.col("rel_target_id").alias("country_id"), "source").agg(
        F.countDistinct("rel_source_id").alias("n_nodes"))


def top_cities_by_entities(edges: DataFrame, k: int = 50) -> DataFrame:
    """Cities reached from the most distinct entities via an address."""
    e = edges.where(F.col("rel_source_id").isNotNull() & F.col("rel_target_id").isNotNull())
    ea = e.where((F.col("rel_source_type") == "entity") & (F.col("rel_target_type") == "address")).select(
        F.col("rel_source_id").alias("entity_id"), F.col("rel_target_id").alias("address_id")).distinct()
    ac = e.where((F.col("rel_source_type") == "address") & (F.col("rel_target_type") == "city")).select(
        F.col("rel_source_id").alias("address_id"), F.col("rel_target_id").alias("city_id")).distinct()
    per = ea.join(ac, "address_id").groupBy("city_id").agg(F.countDistinct("entity_id").alias("n_entities"))
    return _top_with_ties(per, "n_entities", k)


def shared_officer_entity_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of entities a < b that share an officer, with the count of
    distinct shared officers. Officers of very many entities are dealt out in
    blocks."""
    e = edges.where(F.col("rel_source_id").isNotNull() & F.col("rel_target_id").isNotNull())
    fwd = e.where((F.col("rel_source_type") == "officer") & (F.col("rel_target_type") == "entity")).select(
        F.col("rel_source_id").alias("officer"), F.col("rel_target_id").alias("entity"))
    rev = e.where((F.col("rel_source_type") == "entity") & (F.col("rel_target_type") == "officer")).select(
        F.col("rel_target_id").alias("officer"), F.col("rel_source_id").alias("entity"))
    pairs = pairs_within(fwd.unionByName(rev).distinct(), ["officer"], "entity")
    return pairs.groupBy(F.col("a.entity").alias("entity_a"), F.col("b.entity").alias("entity_b")).agg(
        F.count("*").alias("n_officers"))


def cross_feed_id_collisions(feeds: Feeds) -> DataFrame:
    """Feed ids found in two or more feeds, with the sorted feed names."""
    src = F.col("source")
    nodes = feeds.nodes.select(
        F.col("source_node_id").alias("id"),
        F.when(src == REGISTER_SOURCE, "openownership").when(src == REGISTRY_SOURCE, "cyprus")
        .when(src.isNotNull(), "leak").alias("feed"))
    parts = [
        nodes.where(F.col("feed").isNotNull()),
        feeds.icij_nodes_addresses.select(F.col("node_id").alias("id"), F.lit("leak").alias("feed")),
        feeds.openownership_addresses.select(F.col("statementid").alias("id"), F.lit("openownership").alias("feed")),
        feeds.openownership_entities.select(F.col("statementid").alias("id"), F.lit("openownership").alias("feed")),
        feeds.cyprus_addresses.select(F.col("address_seq_no").alias("id"), F.lit("cyprus").alias("feed")),
    ]
    reg = feeds.cyprus_registry
    for c in ("registration_no", "address_seq_no", "person_id"):
        parts.append(reg.select(F.col(c).alias("id"), F.lit("cyprus").alias("feed")))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    ids = ids.where(F.col("id").isNotNull()).distinct()
    return (ids.groupBy("id").agg(F.sort_array(F.collect_set("feed")).alias("feeds"))
            .withColumn("n_feeds", F.size("feeds").cast("int")).where(F.col("n_feeds") >= 2))


def profile_raw_feeds(feeds: Feeds) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every input column."""
    out = None
    for name, schema in INPUTS.items():
        df = feeds.table(name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in schema.fields:
            aggs += [F.count(f.name).alias(f"c_{f.name}"), F.countDistinct(f.name).alias(f"d_{f.name}")]
        stats = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     (F.col("_rows") - F.col(f"c_{f.name}")).alias("n_null"),
                     F.col(f"d_{f.name}").alias("n_distinct")) for f in schema.fields]))
        one = stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"),
                           rows.alias("_r")).select(
            "table_name", "_r.column_name", "n_rows", "_r.n_null", "_r.n_distinct")
        out = one if out is None else out.unionByName(one)
    return out


# --- sketches -------------------------------------------------------------------

def approx_distinct_endpoints_by_source(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (type, id) endpoints per source."""
    e = _complete(edges)
    ends = e.select("source", F.struct(F.col("rel_source_type").alias("t"), F.col("rel_source_id").alias("i")).alias("ep")) \
        .unionByName(e.select("source", F.struct(F.col("rel_target_type").alias("t"),
                                                 F.col("rel_target_id").alias("i")).alias("ep")))
    return ends.groupBy("source").agg(
        F.approx_count_distinct(F.xxhash64("ep"), rsd).cast("double").alias("n_endpoints"))


def approx_degree_quantiles(edges: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate out-degree quantiles of source endpoints per source."""
    e = edges.where(F.col("rel_source_id").isNotNull() & F.col("rel_source_type").isNotNull())
    deg = e.groupBy("source", "rel_source_type", "rel_source_id").agg(F.count(F.lit(1)).alias("d"))
    per = deg.groupBy("source").agg(
        F.percentile_approx("d", list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select("source", F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("degree"))).alias("z")) \
        .select("source", F.col("z.q").alias("q"), F.col("z.degree").cast("long").alias("degree"))


def heavy_end_ids(feeds: Feeds, share: float = 0.01, sample_rows: int = 200_000,
                  seed: int = 7) -> DataFrame:
    """End ids holding at least ``share`` of all leaked relationships.

    A Bernoulli sample of about ``sample_rows`` rows proposes candidates
    (anything above a quarter of the share); at most 4 / share candidates
    are then counted exactly in one pass with a broadcast semi-join, so the
    full table is never shuffled by id. With fewer rows than the sample the
    count is exact outright.
    """
    rels = feeds.icij_relationships.select("node_id_end")
    n = rels.count()
    if n == 0:
        return feeds.spark.createDataFrame([], "node_id_end decimal(20,0), est_rows double")
    fraction = min(1.0, sample_rows / n)
    sampled = rels.sample(False, fraction, seed) if fraction < 1.0 else rels
    floor = max(1.0, share / 4 * n * fraction)
    cand = (sampled.groupBy("node_id_end").agg(F.count(F.lit(1)).alias("c"))
            .where(F.col("c") >= floor).orderBy(F.col("c").desc()).limit(int(4 / share) + 1)
            .select("node_id_end"))
    cand = bounded_broadcast(cand, int(4 / share) + 1)
    exact = rels.join(cand, "node_id_end", "left_semi").groupBy("node_id_end").agg(
        F.count(F.lit(1)).alias("c"))
    return exact.where(F.col("c") >= F.lit(share * 0.75 * n)).select(
        "node_id_end", F.col("c").cast("double").alias("est_rows"))



def compare_address_builds(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records that two address tables resolve to different cities.

    A record is a feed's id, all leaks being one feed. ``change`` is ``added``
    or ``removed`` when only one table has the record, ``gained`` or ``lost``
    when only one gives it a city, else ``moved``.
    """
    def tagged(df: DataFrame, new: bool) -> DataFrame:
        source = F.col("source")
        return df.select(F.when(source.isin(*NON_LEAK_SOURCES), source).otherwise("leak").alias("feed"),
                         "source_address_id", "city_id", F.lit(new).alias("new"))

    new = F.col("new")
    both = tagged(before, False).unionByName(tagged(after, True)).groupBy("feed", "source_address_id").agg(
        F.sort_array(F.collect_set(F.when(~new, F.col("city_id")))).alias("cities_before"),
        F.sort_array(F.collect_set(F.when(new, F.col("city_id")))).alias("cities_after"),
        F.bool_and(new).alias("added"), F.bool_and(~new).alias("removed"))
    change = (F.when(F.col("added"), "added").when(F.col("removed"), "removed")
              .when(F.size("cities_before") == 0, "gained").when(F.size("cities_after") == 0, "lost")
              .otherwise("moved"))
    return both.where(F.col("added") | F.col("removed") | (F.col("cities_before") != F.col("cities_after"))).select(
        "feed", "source_address_id", change.alias("change"), "cities_before", "cities_after")


def _raw_names(feeds: Feeds) -> DataFrame:
    """Raw names with the node they belong to: ``(source, source_node_id, node_type, name)``."""
    registry = feeds.cyprus_registry

    def shaped(df: DataFrame, source, key: str, node_type) -> DataFrame:
        return df.select(source.alias("source"), F.col(key).alias("source_node_id"),
                         node_type.alias("node_type"), "name")

    register = shaped(feeds.openownership_entities, F.lit(REGISTER_SOURCE), "statementid", F.lit(None).cast("string"))
    return (shaped(feeds.icij_nodes_jurisdictions.where(~F.col("sourceid").isin(*NON_LEAK_SOURCES)),
                   F.col("sourceid"), "node_id", F.col("node_kind"))
            .unionByName(register)
            .unionByName(shaped(registry.where(F.col("record_type") == "organisation"), F.lit(REGISTRY_SOURCE),
                                "registration_no", F.lit("entity")))
            .unionByName(shaped(registry.where(F.col("record_type") == "official"), F.lit(REGISTRY_SOURCE),
                                "person_id", F.lit("officer"))))


def node_profiles(feeds: Feeds, addresses: DataFrame, relations: DataFrame) -> DataFrame:
    """One row per warehouse node with its names, the countries and cities its
    edges lead to, and how many owners and holdings it has.

    Everything known about a node is first brought into one narrow list of
    distinct facts, so a node with a large share of the edges is reduced
    before its facts meet.
    """
    nodes = feeds.nodes.select("node_id", "source", "source_node_id", "node_type")

    def is_node(end: str):
        return F.col(f"rel_{end}_id").isNotNull() & ~F.col(f"rel_{end}_type").isin("address", "city", "country")

    def facts(df: DataFrame, node: str, kind: str, text: str, number=F.lit(None)) -> DataFrame:
        return df.select(F.col(node).alias("node_id"), F.lit(kind).alias("kind"), F.col(text).alias("text"),
                         number.cast("long").alias("number"))

    names = _raw_names(feeds).where(F.col("name").isNotNull()).distinct().withColumnRenamed("node_type", "named_type")
    named = nodes.join(names, ["source", "source_node_id"]).where(
        F.col("named_type").isNull() | (F.col("named_type") == F.col("node_type")))
    out = relations.where(is_node("source"))
    countries = feeds.small("countries").select("country_id", "country_code")
    seats = out.where((F.col("rel_type") == "jurisdiction") & (F.col("rel_target_type") == "country")).join(
        countries, F.col("rel_target_id") == F.col("country_id"))
    to_address = out.where(F.col("rel_target_type") == "address").select("rel_source_id", "rel_target_id")
    # An address of many companies is a hot target.
    placed = skew_safe_join(to_address, addresses.where(F.col("city").isNotNull()).select("address_id", "city"),
                            [("rel_target_id", "address_id")])
    owning = relations.where(F.col("rel_type").isin("own/control", "owner/control")
                             & F.col("rel_source_id").isNotNull() & F.col("rel_target_id").isNotNull())
    known = (facts(named, "node_id", "name", "name")
             .unionByName(facts(seats, "rel_source_id", "jurisdiction", "country_code"))
             .unionByName(facts(placed, "rel_source_id", "city", "city"))
             .unionByName(facts(owning.where(is_node("source")), "rel_source_id", "owner", "rel_target_type",
                                F.col("rel_target_id")))
             .unionByName(facts(owning.where(is_node("source") & is_node("target")), "rel_target_id", "owned",
                                "rel_source_type", F.col("rel_source_id")))).distinct()

    def texts(kind: str, name: str):
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("text")))).alias(name)

    summary = known.groupBy("node_id").agg(
        texts("name", "names"), texts("jurisdiction", "jurisdictions"), texts("city", "cities"),
        F.count_if(F.col("kind") == "owner").alias("n_owners"), F.count_if(F.col("kind") == "owned").alias("n_owned"))
    none = F.array().cast("array<string>")
    return nodes.join(summary, "node_id", "left").select(
        "node_id", "source", "node_type",
        *[F.coalesce(c, none).alias(c) for c in ("names", "jurisdictions", "cities")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_owners", "n_owned")])


def changed_relations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Relations that one relation table holds more often than another, with
    both numbers of rows (``n_before``, ``n_after``). Warehouse ids don't matter,
    so that a table that was only numbered anew has no changes."""
    relation = ["rel_type", "source", "source_rel_source_id", "source_rel_target_id", "rel_source_type", "rel_target_type"]
    both = before.select(*relation, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*relation, F.lit(0).alias("old"), F.lit(1).alias("new")))
    return both.groupBy(*relation).agg(F.sum("old").alias("n_before"), F.sum("new").alias("n_after")).where(
        "n_before != n_after")
