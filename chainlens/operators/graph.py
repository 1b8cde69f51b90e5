"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star method of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is
a per-node minimum (an aggregate Spark combines map-side) and a join back to
the edges, and it needs a logarithmic number of rounds. A node's label is
the smallest node of its component in the column's own order (unsigned
bytes for binary addresses). Each round's edges are checkpointed, so the
plan does not grow with the rounds and a lost executor recomputes one round
at most. Before the first round every task links the nodes of its own edges straight
to the smallest they reach, which leaves at most one edge per node and task; a
graph that fits one task needs no round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROUNDS = 64
TASK_EDGES = 250_000  # edges that a task joins at a time


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the cluster's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isDefined():
        return
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; graph rounds need a shared folder")
    sc.setCheckpointDir(path)


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's
    closed neighbourhood."""
    sym = _symmetric(edges)
    low = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (sym.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"),
                            F.least("src", "dst").alias("dst")).where(F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    joined = oriented.join(low, "src")
    moved = joined.where(F.col("dst") != F.col("m")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = low.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).distinct()


def _with_roots(stars: DataFrame) -> DataFrame:
    """Labels (node, component) from links of all other nodes to the smallest of their component."""
    roots = stars.select("dst").distinct().select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every ``TASK_EDGES`` edges, links from each of their nodes to the smallest one it reaches by them."""
    parent, seen = {}, 0

    def root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def links() -> pa.RecordBatch:
        nodes = [node for node in parent if root(node) != node]
        return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([root(node) for node in nodes], kind)], ["src", "dst"])

    for batch in batches:
        kind = batch.schema.field("src").type
        if seen and seen + len(batch) > TASK_EDGES:
            yield links()
            parent, seen = {}, 0
        seen += len(batch)
        for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    if parent:
        yield links()


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge to another with the smallest of its component.

    ``edges`` has ``src`` and ``dst`` (direction ignored, self-loops allowed).
    Returns one row per node as (node, component), the smallest nodes included.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    cur = (edges.where(F.col("src") != F.col("dst"))
           .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).checkpoint())
    tasks = max(1, -(-cur.count() // TASK_EDGES))
    joined = cur.coalesce(tasks).mapInArrow(_joined, cur.schema)
    if tasks == 1:
        return _with_roots(joined.checkpoint())
    cur = joined.distinct().checkpoint()
    for _ in range(MAX_ROUNDS):
        # Done when each component is a star around its minimum: every node on the
        # left has one edge, and no target stands on the left itself.
        roles = cur.select("src").unionAll(cur.select("dst").distinct())
        if roles.groupBy("src").count().where("count > 1").isEmpty():
            break
        cur = _small_star(_large_star(cur)).checkpoint()
    else:
        raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
    return _with_roots(cur)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; for ``edges`` see :func:`component_labels`.
    Returns (node, component, component_size).
    """
    labelled = nodes.distinct().join(component_labels(edges), "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")
