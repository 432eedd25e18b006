import random
from functools import partial

from pyspark.sql import functions as F

from atlasgraph.operators.graph import connected_components, reachable_sinks
from atlasgraph.operators.ids import assign_ids


def test_ids_are_dense_and_survive_repeats(spark):
    rows = [(i % 7, f"v{i % 5}") for i in range(200)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "a int, b string").repartition(9)
    out = assign_ids(df, "id").collect()
    assert sorted(r["id"] for r in out) == list(range(1, 204))
    assert sorted((r["a"] or 0, r["b"] or "") for r in out) == sorted((a or 0, b or "") for a, b in rows)
    assert sorted(assign_ids(df, "id", start=101).select(F.min("id"), F.max("id")).first()) == [101, 303]


def _vertex(col):
    return F.struct(F.lit("n").alias("t"), F.col(col).alias("i"))


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(70)] + [(200 + i, 201 + i) for i in range(40)]
    df = spark.createDataFrame(edges, "x long, y long").select(_vertex("x").alias("a"), _vertex("y").alias("b"))
    got = {r["vertex"]["i"]: r["component"]["i"] for r in connected_components(df).collect()}
    parent = {}

    def find(v):
        while parent.get(v, v) != v:
            v = parent[v]
        return v
    for x, y in edges:
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
    verts = {v for e in edges for v in e}
    assert got == {v: min(u for u in verts if find(u) == find(v)) for v in verts}


def test_components_order_by_type_then_id(spark):
    df = spark.createDataFrame([("officer", 1, "entity", 9), ("entity", 9, "address", 50)],
                               "ta string, ia long, tb string, ib long")
    df = df.select(F.struct(F.col("ta").alias("t"), F.col("ia").alias("i")).alias("a"),
                   F.struct(F.col("tb").alias("t"), F.col("ib").alias("i")).alias("b"))
    labels = {tuple(r["component"]) for r in connected_components(df).collect()}
    assert labels == {("address", 50)}


def test_reachable_sinks_brute_force(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(25), rng.randrange(25)) for _ in range(40)}
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    got = {(r["start"], r["cur"]): r["hops"] for r in reachable_sinks(df).collect()}
    out = {}
    for s, d in edges:
        if s != d:
            out.setdefault(s, set()).add(d)
    want = {}
    for start in out:
        dist, frontier = {}, [start]
        level = 0
        while frontier:
            level += 1
            nxt = []
            for v in frontier:
                for w in out.get(v, ()):
                    if w not in dist and w != start:
                        dist[w] = level
                        nxt.append(w)
            frontier = nxt
        for w, h in dist.items():
            if w not in out:
                want[(start, w)] = h
    assert got == want


def test_components_of_many_small_graphs(spark):
    rng = random.Random(8)
    graphs = [[(4, 5), (3, 6), (5, 6), (1, 4)]]  # a path whose ends lie far apart in order
    graphs += [[(rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(1, 9))] for _ in range(300)]
    edges = [(100 * g + a, 100 * g + b) for g, graph in enumerate(graphs) for a, b in graph]
    got = {r["vertex"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {v: v for e in edges for v in e}
    for _ in range(10):
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    assert got == want


def test_a_vertex_that_only_owns_itself_is_no_sink(spark):
    edges = spark.createDataFrame([(1, 2), (2, 2), (1, 3)], "src long, dst long")
    assert [tuple(r) for r in reachable_sinks(edges).collect()] == [(1, 3, 1)]


def test_components_are_searched_on_numbers(spark, monkeypatch):
    """Structs are slow to sort, so no round may store them as the ends of edges."""
    from atlasgraph.operators import graph
    stored = {}
    keep = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, name: stored.setdefault(name, keep(df, name)))
    df = spark.createDataFrame([(5, 3), (3, 9)], "x long, y long").select(_vertex("x").alias("a"), _vertex("y").alias("b"))
    labels = {(r["vertex"]["i"], r["component"]["i"]) for r in connected_components(df).collect()}
    assert labels == {(3, 3), (5, 3), (9, 3)}
    assert dict(stored["cc_edges"].dtypes) == {"lo": "bigint", "hi": "bigint"}


def test_links_of_a_hub_do_not_meet_in_one_task(spark, monkeypatch):
    """In the last rounds most vertices are linked to one vertex, whose links are joined by broadcast."""
    from atlasgraph.operators import graph, skew
    spread = []
    split = skew.split_lookup_join
    monkeypatch.setattr(skew, "split_lookup_join", lambda df, lookup, pairs, *rest: (
        spread.append(pairs[0][0]) or split(df, lookup, pairs, *rest)))
    monkeypatch.setattr(graph, "skew_safe_join", partial(skew.skew_safe_join, min_rows=100))
    edges = [(0, i) for i in range(1, 1000)] + [(2000, 2001), (5, 3000), (3000, 3001)]
    got = {r["vertex"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys([*range(1000), 3000, 3001], 0), 2000: 2000, 2001: 2000}
    assert "lo" in spread
