"""Near-duplicate vectors: an epsilon grid order join.

Unit vectors whose cosine is at least ``1 - e**2 / 2`` lie within ``e`` of each
other, also along any direction. So the vectors are projected on their leading
principal directions, where they differ most, and put in order of the grid
cells (of width ``e``) they fall in. Two stretches of that sequence whose cells
are more than one apart in any direction hold no near pair.

The sequence is cut into intervals of bounded size. A join of the intervals'
bounding boxes says which pairs of intervals can hold links; each such pair is
one unit of work, which halves both intervals again and again, skips distant
halves and compares the rest by exact cosines. A unit returns counts and one
tree of links per cluster, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.llm.tables import shuffle_partitions, smallest_ids
from atlasgraph.operators.graph import connected_components
from atlasgraph.operators.stages import materialize

INTERVAL = 2048  # vectors in one interval of the sequence
LEAF = 256  # interval size from which all pairs are compared


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = 0.98, directions: int = 6, sample_size: int = 5000) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least_cosine`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own). Vectors link with nothing
    if they are null, empty, zero or hold a null or non-finite component, if
    their label is null, or if their length differs. Rows that repeat a vector
    and label link with each other. The principal directions come from
    ``sample_size`` vectors; they decide the speed, never the result.
    """
    if not 0 < least_cosine <= 1:
        raise ValueError("least_cosine must be over 0 and at most 1")
    spark = vectors.sparkSession
    width = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6
    v = F.col(vector_col).cast("array<double>")
    usable = F.col(label_col).isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150)) & F.exists(v, lambda x: F.abs(x) > 1e-150)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, v).alias("v"),
                          F.col(label_col).alias("label")).withColumn(
        "node", F.when(F.col("v").isNotNull(), F.xxhash64("label", "v")))
    id_type = rows.schema["id"].dataType.simpleString()
    classes = materialize(
        rows.where("node is not null").groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("v").alias("v"),
            F.xxhash64(F.first("label"), F.size(F.first("v"))).alias("part")), "vectors")
    axes = spark.sparkContext.broadcast(_principal_directions(classes, directions, sample_size))
    cells = [f"c{i}" for i in range(directions)]

    def place(batches):
        for batch in batches:
            out = np.zeros((batch.num_rows, directions), np.int32)
            size = np.diff(batch["v"].offsets.to_numpy())
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                x = np.stack([batch["v"][int(i)].values.to_numpy() for i in own])
                if n in axes.value:
                    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                    found = np.floor(unit @ axes.value[n] / width)
                    out[own, : found.shape[1]] = found
            yield pa.record_batch({"node": batch["node"], "part": batch["part"], "copies": batch["copies"],
                                   "v": batch["v"], **{c: out[:, i].copy() for i, c in enumerate(cells)}})

    columns = "node long, part long, copies long, v array<double>"
    placed = classes.select("node", "part", "copies", "v").mapInArrow(
        place, columns + "".join(f", {c} int" for c in cells))
    # The node comes last, so that many vectors in one cell can still be parted.
    ordered = placed.repartitionByRange(shuffle_partitions(spark), "part", *cells, "node").sortWithinPartitions(
        "part", *cells, "node")

    def cut(batches):
        first, seen, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            part = batch["part"].to_numpy()
            fresh = np.append(part[0] != last, part[1:] != part[:-1])
            number = np.zeros(len(part), np.int64)
            for i in range(len(part)):  # a new interval when the label changes or one is full
                if fresh[i] or seen == INTERVAL:
                    first, seen = first + 1, 0
                number[i], seen = first, seen + 1
            last = part[-1]
            yield pa.record_batch([*batch.columns, pa.array(number)], names=[*batch.schema.names, "interval"])

    sequence = materialize(ordered.mapInArrow(cut, columns + "".join(f", {c} int" for c in cells) + ", interval long"),
                           "sequence")
    found = materialize(_join_intervals(sequence, cells, least_cosine), "vector_links")
    links = found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))
    groups = connected_components(links).select(F.col("vertex").alias("node"), "component")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_class = smallest_ids(classes, groups).join(classes.select("node", "copies"), "node").join(
        counts, "node", "left")
    out = rows.select("id", "node").join(of_class, "node", "left")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast(id_type).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def _principal_directions(classes: DataFrame, count: int, sample_size: int) -> dict[int, np.ndarray]:
    """For each vector length, the directions in which a sample varies most."""
    sample = classes.select("node", "v").orderBy(F.xxhash64("node")).limit(sample_size).collect()
    out = {}
    for n in {len(r["v"]) for r in sample}:
        x = np.array([r["v"] for r in sample if len(r["v"]) == n])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        x -= x.mean(0)
        out[n] = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :count]
    return out


def _join_intervals(sequence: DataFrame, cells: list[str], least_cosine: float) -> DataFrame:
    """``node``, ``links`` (vectors it is linked with in one unit of work) and
    ``other`` (a linked node, so that these edges keep clusters connected)."""
    boxes = materialize(sequence.groupBy("part", "interval").agg(
        *[F.min(c).alias(f"lo_{c}") for c in cells], *[F.max(c).alias(f"hi_{c}") for c in cells]), "boxes")
    lead = cells[0]
    left = boxes.withColumn("at", F.explode(F.sequence(F.col(f"lo_{lead}") - 1, F.col(f"hi_{lead}") + 1))).alias("l")
    right = boxes.withColumn("at", F.explode(F.sequence(f"lo_{lead}", f"hi_{lead}"))).alias("r")
    close = F.col("l.interval") <= F.col("r.interval")
    for c in cells:
        close &= (F.col(f"l.lo_{c}") <= F.col(f"r.hi_{c}") + 1) & (F.col(f"r.lo_{c}") <= F.col(f"l.hi_{c}") + 1)
    pairs = left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.at") == F.col("r.at")) & close).select(
        F.col("l.interval").alias("i"), F.col("r.interval").alias("j")).distinct()
    sides = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("interval"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("interval", "ascending"), *[(c, "ascending") for c in cells]])
        x = np.stack([v.values.to_numpy() for c in table["v"].chunks for v in c])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        grid = np.stack([table[c].to_numpy() for c in cells], 1)
        cut = int((table["interval"].to_numpy() == table["i"][0].as_py()).sum())
        copies, node = table["copies"].to_numpy(), table["node"].to_numpy()
        same = table["i"][0].as_py() == table["j"][0].as_py()
        n_links, tree = np.zeros(len(x), np.int64), np.arange(len(x))
        work = [(0, cut, 0, cut)] if same else [(0, cut, cut, len(x))]
        while work:
            a, b, c, d = work.pop()
            if b <= a or d <= c or (grid[a:b].min(0) > grid[c:d].max(0) + 1).any() or (
                    grid[c:d].min(0) > grid[a:b].max(0) + 1).any():
                continue
            if max(b - a, d - c) > LEAF:
                if (a, b) == (c, d):
                    m = (a + b) // 2
                    work += [(a, m, a, m), (a, m, m, b), (m, b, m, b)]
                elif b - a >= d - c:
                    work += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
                else:
                    work += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
                continue
            near = x[a:b] @ x[c:d].T >= least_cosine
            if (a, b) == (c, d):
                near = np.triu(near, 1)
            i, j = np.nonzero(near)
            if len(i):
                i, j = i + a, j + c
                np.add.at(n_links, i, copies[j])
                np.add.at(n_links, j, copies[i])
                _merge(tree, i, j)
        linked = np.flatnonzero(n_links)
        return pa.table({"node": node[linked], "links": n_links[linked],
                         "other": pa.array(node[tree[linked]], mask=tree[linked] == linked)})

    return (sequence.select("interval", "node", "copies", "v", *cells).join(sides, "interval")
            .groupBy("i", "j").applyInArrow(compare, "node long, links long, other long"))


def _merge(tree: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the clusters that the links (i, j) connect; ``tree`` holds for each
    row the smallest row of its cluster."""
    while True:
        a, b = tree[i], tree[j]
        if (a == b).all():
            return
        low = np.minimum(a, b)
        np.minimum.at(tree, a, low)
        np.minimum.at(tree, b, low)
        while (tree[tree] != tree).any():
            tree[:] = tree[tree]
