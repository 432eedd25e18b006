"""Graph algorithms over edge DataFrames, as iterated joins.

Vertices are ``struct<t: string, i: bigint>`` values (a type and an id),
since ids of different types may coincide; structs compare by type in
binary order, then by id. Every round is staged so lineage stays short, and
no round gathers a vertex's neighbourhood into one row: minima are partial
aggregations and hot vertices only create skewed joins, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from atlasgraph.operators.skew import skew_safe_join
from atlasgraph.operators.stages import GrowingTable, materialize
from atlasgraph.sources.tables import bounded_broadcast


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.where(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each vertex of an undirected edge list with the smallest vertex
    of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edges are stars: every vertex but a star's centre has one edge, which
    leads to its component's smallest vertex. Returns ``(vertex, component)``
    for every vertex that appears in ``edges``.
    """
    vertices = edges.select(F.col(a).alias("vertex")).unionByName(
        edges.select(F.col(b).alias("vertex"))).distinct()
    if isinstance(edges.schema[a].dataType, LongType):
        return _label(edges.select(F.col(a).alias("a"), F.col(b).alias("b")), vertices)
    # Structs are slow to sort and to compare, so all rounds run on numbers in the same order.
    numbers = materialize(vertices.orderBy("vertex").withColumn("n", F.monotonically_increasing_id()), "cc_vertices")
    rows = edges.where(F.col(a) != F.col(b)).select(F.col(a).alias("va"), F.col(b).alias("vb"))
    links = rows
    for end in "ab":
        links = skew_safe_join(links, numbers.toDF("_vertex", end), [(f"v{end}", "_vertex")], links=rows).drop("_vertex")
    found = materialize(_label(links.select("a", "b"), numbers.select(F.col("n").alias("vertex"))), "cc_found")
    # One component can hold most vertices, so its name is not joined by a shuffle if there are few enough.
    names = bounded_broadcast(found.select("component").distinct().join(numbers.toDF("_name", "component"), "component"))
    return (found.join(names, "component").join(numbers.toDF("_vertex", "vertex"), "vertex")
            .select(F.col("_vertex").alias("vertex"), F.col("_name").alias("component")))


def _label(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``connected_components`` of edges ``(a, b)`` between numbers."""
    e = materialize(_canonical(edges, "a", "b"), "cc_edges")
    while not _are_stars(e):
        # Large star: link every larger neighbour of u to u's smallest neighbour, or to u if that is smaller.
        # In the end most vertices are linked to one, whose links must not all meet in one task.
        low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        large = skew_safe_join(e, low, [("lo", "u")], "left").select(
            F.col("hi").alias("x"), F.coalesce("m", "lo").alias("y"))
        e = materialize(_canonical(large, "x", "y"), "cc_large")
        # Small star: link u and its smaller neighbours to the smallest of them.
        low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        small = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).join(low, "u").select(
            F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
            low.select(F.col("u").alias("x"), F.col("m").alias("y")))
        e = materialize(_canonical(small, "x", "y"), "cc_small")
    root = e.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    return (vertices.join(root, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def _are_stars(e: DataFrame) -> bool:
    """Whether each vertex with a smaller neighbour has that one edge only."""
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("up")).unionByName(
        e.select(F.col("lo").alias("v"), F.lit(0).alias("up")))
    return ends.groupBy("v").agg(F.sum("up").alias("up"), F.count("*").alias("all")).where(
        "up > 0 and all > 1").isEmpty()


def reachable_sinks(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For each vertex with an outgoing edge, every vertex without one that
    it reaches, with the length of the shortest path (``hops``).

    Breadth-first search from all starts at once: each round extends the
    frontier by one edge and drops pairs already reached, so cycles end the
    search and the first time a pair is reached is its shortest distance.
    """
    e = materialize(edges.select(F.col(src).alias("s"), F.col(dst).alias("d"))
                    .where(F.col("s") != F.col("d")).distinct(), "bfs_edges")
    reached = GrowingTable(e.sparkSession, "bfs_reached")
    frontier = reached.add(e.select(F.col("s").alias("start"), F.col("d").alias("cur"), F.lit(1).alias("hops")))
    while not frontier.isEmpty():
        step = (frontier.join(e, frontier["cur"] == e["s"])
                .select("start", F.col("d").alias("cur"), (F.col("hops") + 1).alias("hops"))
                .where(F.col("start") != F.col("cur")).distinct())
        frontier = reached.add(step.join(reached.rows().select("start", "cur"), ["start", "cur"], "left_anti"))
    # An edge from a vertex to itself is an outgoing edge too.
    sinks_excluded = edges.select(F.col(src).alias("cur")).distinct()
    return reached.rows().join(sinks_excluded, "cur", "left_anti").select(
        "start", "cur", F.col("hops").cast("int").alias("hops"))


def strongly_connected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Groups of two or more vertices that all reach each other along the edges'
    direction, as ``(vertex, component)`` with the group's smallest vertex.

    Each vertex learns the smallest vertex that reaches it and the smallest one
    that it reaches. Where both are the same, it is in that vertex's group; that
    settles at least one group in every part of the graph. The rest goes on with
    the edges whose ends agree in both, as no group has other edges inside.
    Vertices that nothing leads to, or that lead nowhere, go before each round.
    """
    e = materialize(edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where("s != d").distinct(), "scc_edges")
    found = GrowingTable(e.sparkSession, "scc_groups")
    while True:
        e = _without_loose_ends(e)
        labels = _smallest_around(e)
        found.add(labels.where("above = below").select(F.col("v").alias("vertex"), F.col("above").alias("component")))
        if e.isEmpty():
            break
        rest = labels.where("above != below")
        e = materialize(e.join(rest.toDF("s", "above", "below"), "s").join(
            rest.toDF("d", "above", "below"), ["d", "above", "below"]).select("s", "d"), "scc_edges")
    groups = found.rows()
    return groups.join(groups.groupBy("component").count().where("count > 1").select("component"), "component",
                       "left_semi").select("vertex", "component")


def _without_loose_ends(e: DataFrame) -> DataFrame:
    """Edges that can be part of a circle. Stops early once little falls away,
    as what is left of long chains does no harm."""
    left = e.count()
    while left:
        e = materialize(e.join(e.select(F.col("d").alias("s")), "s", "left_semi").join(
            e.select(F.col("s").alias("d")), "d", "left_semi"), "scc_trimmed")
        before, left = left, e.count()
        if left > 0.9 * before:
            break
    return e


def _smallest_around(e: DataFrame) -> DataFrame:
    """For each vertex ``v`` the smallest one that reaches it (``above``) and the
    smallest one that it reaches (``below``), itself included.

    What a label's own vertex has learnt counts as well, so that the distance
    covered grows by a factor each round rather than by one step.
    """
    labels = e.select(F.col("s").alias("v")).unionByName(e.select(F.col("d").alias("v"))).distinct().select(
        "v", F.col("v").alias("above"), F.col("v").alias("below"))
    labels = materialize(labels, "scc_labels")
    while True:
        own = labels.select("v", "above", "below", F.col("above").alias("old_above"), F.col("below").alias("old_below"))
        of = labels.toDF("w", "w_above", "w_below")
        heard = [e.join(of, e["s"] == of["w"]).select(F.col("d").alias("v"), F.col("w_above").alias("above")),
                 labels.select("v", F.col("above").alias("w")).join(of, "w").select("v", F.col("w_above").alias("above")),
                 e.join(of, e["d"] == of["w"]).select(F.col("s").alias("v"), F.col("w_below").alias("below")),
                 labels.select("v", F.col("below").alias("w")).join(of, "w").select("v", F.col("w_below").alias("below"))]
        for more in heard:
            own = own.unionByName(more, allowMissingColumns=True)
        new = materialize(own.groupBy("v").agg(F.min("above").alias("above"), F.min("below").alias("below"),
                                               F.max("old_above").alias("old_above"),
                                               F.max("old_below").alias("old_below")), "scc_labels")
        labels = new.select("v", "above", "below")
        if new.where("above != old_above or below != old_below").isEmpty():
            return labels


def shortest_paths(edges: DataFrame, start, end, a: str = "a", b: str = "b") -> DataFrame | None:
    """All steps of all shortest paths between two vertices of an undirected
    edge list, as ``(step, u, v)`` in the order of travel, with steps from 1;
    None if they are equal or not connected.

    Searches from both ends, always on from the side with fewer vertices to
    visit, until the two meet; then walks back to either end from where they met.
    ``start`` and ``end`` are columns that hold the two vertices.
    """
    e = materialize(_both_ways(_canonical(edges, a, b)), "path_edges")
    spark = e.sparkSession
    sides = []
    for vertex in (start, end):
        reached = GrowingTable(spark, "path_reached")
        sides.append([reached, reached.add(spark.range(1).select(vertex.alias("v"), F.lit(0).alias("far"))), 1, 0])
    if not sides[0][1].join(sides[1][1], "v").isEmpty():
        return None
    while True:
        side = min(sides, key=lambda s: s[2])
        reached, frontier, _, far = side
        fresh = reached.add(e.join(frontier.select(F.col("v").alias("u")), "u").select("v").distinct()
                            .join(reached.rows().select("v"), "v", "left_anti").withColumn("far", F.lit(far + 1)))
        side[1:] = [fresh, fresh.count(), far + 1]
        if not side[2]:
            return None
        met = sides[0][1].join(sides[1][1].select("v"), "v", "left_semi").select("v")
        if not met.isEmpty():
            break
    steps = GrowingTable(spark, "path_steps")
    length = sides[0][3] + sides[1][3]
    for forward, (reached, _, _, far) in zip((True, False), sides, strict=True):
        at = met
        for left in range(far, 0, -1):
            nearer = reached.rows().where(F.col("far") == left - 1).select(F.col("v").alias("u"))
            links = e.join(at, "v", "left_semi").join(nearer, "u", "left_semi")
            step = F.lit(left if forward else length - left + 1).alias("step")
            names = ("u", "v") if forward else ("v", "u")
            links = steps.add(links.select(step, F.col(names[0]).alias("u"), F.col(names[1]).alias("v")))
            at = links.select(F.col("u" if forward else "v").alias("v")).distinct()
    return steps.rows()
