"""Approximate nearest neighbours by inner product, with NN-descent and graph search.

A neighbour graph starts from blocks of vectors that random hyperplanes put side
by side. Rounds of NN-descent improve it until few lists change: the neighbours of one
vector and the vectors it is a neighbour of are compared with each other (Dong,
Charikar, Li, WWW 2011). Queries then walk the graph greedily, all at
once: every step joins the best open nodes of each query with their neighbour lists.
Graph work uses vectors rounded to bytes; final scores use the original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.staging import stage

DEGREE = 32  # neighbours per vector in the graph
TREES, BLOCK = 10, 2048  # orders of the vectors, and vectors compared with each other in each
SETTLED = 0.01  # share of new neighbours in a round of NN-descent at which the graph is done
STEPS, WIDTH, POOL = 5, 80, 320  # search steps, nodes opened per step, best nodes kept per query
LISTS = "id long, near array<long>, scores array<float>"


def _decode(codes: pa.Array) -> np.ndarray:
    """Vectors from their byte form: a scale and one signed byte per component."""
    raw = np.frombuffer(b"".join(codes.to_pylist()), "uint8").reshape(len(codes), -1)
    return raw[:, 4:].view("int8").astype("float32") * np.ascontiguousarray(raw[:, :4]).view("float32")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = np.array(batch.column("vector").to_pylist(), "float64").reshape(len(batch), -1)
            scale = (np.abs(x).max(1) / 127).astype("float32")
            small = np.rint(x / np.maximum(scale, 1e-30)[:, None]).clip(-127, 127).astype("int8")
            raw = np.hstack([scale[:, None].view("uint8"), small.view("uint8")])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in raw], pa.binary())],
                                             ["id", "code"])


def _lists(ids: np.ndarray, near: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """One row per id with its lists; ``near`` and ``scores`` have a line for each."""
    cuts = np.arange(len(ids) + 1, dtype="int32") * near.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.ListArray.from_arrays(cuts, near.ravel()),
         pa.ListArray.from_arrays(cuts, scores.ravel().astype("float32"))], ["id", "near", "scores"])


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest values of every line, in no order."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if scores.shape[1] > k else np.tile(
        np.arange(scores.shape[1]), (len(scores), 1))


def _compare(ids: np.ndarray, x: np.ndarray, k: int) -> pa.RecordBatch:
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    top = _best(scores, min(k, len(ids) - 1))
    return _lists(ids, ids[top], np.take_along_axis(scores, top, 1))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbour lists within runs of ``BLOCK`` rows of one tree."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        kept = pa.concat_tables([kept, table]) if kept is not None else table
        while len(kept) >= 2 * BLOCK or len(kept) and kept["tree"][0] != kept["tree"][-1]:
            same = int(np.searchsorted(kept["tree"].to_numpy(), kept["tree"][0].as_py(), "right"))
            size = BLOCK if same >= 2 * BLOCK else same  # a short rest stays with the last run
            if size > 1:
                part = kept.slice(0, size)
                yield _compare(part["id"].to_numpy(), _decode(part["code"].combine_chunks()), DEGREE)
            kept = kept.slice(size)
    if kept is not None and len(kept) > 1:
        yield _compare(kept["id"].to_numpy(), _decode(kept["code"].combine_chunks()), DEGREE)


def _merge(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct neighbours of every id, from all its lists."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, scores = [], []
            for n, s in zip(batch.column("near"), batch.column("scores")):
                n, at = np.unique(n.values.flatten().to_numpy(), return_index=True)
                s = s.values.flatten().to_numpy()[at]
                top = np.argsort(-s, kind="stable")[:k]
                near.append(n[top])
                scores.append(s[top])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float32()))],
                ["id", "near", "scores"])

    gathered = lists.groupBy("id").agg(F.collect_list("near").alias("near"), F.collect_list("scores").alias("scores"))
    return gathered.mapInArrow(merge, LISTS)


def _edges(graph: DataFrame) -> DataFrame:
    return graph.select(F.col("id").alias("of"), F.explode("near").alias("id"))


def _both_ways(graph: DataFrame, draw: int) -> DataFrame:
    """The edges of the graph and their reverses.

    A vector near very many others draws about DEGREE of them, others in every round.
    """
    edges = _edges(graph)
    share = F.pmod(F.xxhash64("of", "id", F.lit(draw)), F.lit(1 << 30)) / (1 << 30)
    back = edges.join(edges.groupBy("id").agg(F.count(F.lit(1)).alias("n")), "id").where(share * F.col("n") < DEGREE)
    return edges.unionAll(back.select(F.col("id").alias("of"), F.col("of").alias("id"))).distinct()


def _with_codes(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Every id with the ids and codes of the vectors its edges lead to."""
    return edges.join(codes, "id").groupBy("of").agg(
        F.collect_list("id").alias("near"), F.collect_list("code").alias("codes"))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for near, codes in zip(batch.column("near"), batch.column("codes")):
            if len(near) > 1:
                yield _compare(near.values.to_numpy(), _decode(codes.values), DEGREE // 4)


def neighbour_graph(codes: DataFrame) -> DataFrame:
    """The DEGREE nearest vectors found for every vector: (id, near, scores)."""
    first = codes.first()
    if first is None:
        return codes.sparkSession.createDataFrame([], LISTS)
    rng = np.random.default_rng(7)
    planes = rng.standard_normal((TREES, 17, len(first.code) - 4)).astype("float32")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The position of every vector in each tree: its sides of 16 planes, then a projection."""
        for batch in batches:
            if len(batch):
                x = _decode(batch.column("code"))
                for tree in range(TREES):
                    sides = x @ planes[tree].T
                    leaf = (sides[:, :16] > 0) @ (1 << np.arange(15, -1, -1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), tree)), pa.array(leaf), pa.array(sides[:, 16]), *batch.columns],
                        ["tree", "leaf", "side", "id", "code"])

    parts = max(1, -(-codes.count() * TREES // (8 * BLOCK)))
    placed = (codes.mapInArrow(place, "tree long, leaf long, side float, id long, code binary")
              .repartitionByRange(parts, "tree", "leaf", "side").sortWithinPartitions("tree", "leaf", "side"))
    graph = stage(_merge(placed.mapInArrow(_compare_blocks, LISTS), DEGREE), "graph")
    draw, new = 0, 1.0
    while new > SETTLED:
        found = _with_codes(_both_ways(graph, draw), codes).mapInArrow(_compare_neighbours, LISTS)
        better = stage(_merge(graph.unionByName(found), DEGREE), "graph")
        changes = better.join(graph.select("id", F.col("near").alias("old")), "id", "left").select(
            F.size("near").alias("all"), F.size(F.array_except("near", F.coalesce("old", F.array()))).alias("new"))
        new = changes.agg(F.sum("new") / F.sum("all")).first()[0] or 0.0
        graph, draw = better, draw + 1
    return graph


def _open_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of a query with the neighbours of a node, one row per query and node."""
    for batch in batches:
        queries = _decode(batch.column("code")) if len(batch) else []
        near, codes = batch.column("near"), batch.column("codes")
        scores = [_decode(c.values) @ q for c, q in zip(codes, queries)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), near, pa.array(scores, pa.list_(pa.float32()))], ["id", "near", "scores"])


def search(queries: DataFrame, codes: DataFrame, graph: DataFrame) -> DataFrame:
    """The best POOL nodes found for every query (``id``, itself a vector of the graph)."""
    lists = stage(_with_codes(_edges(graph), codes), "lists").withColumnRenamed("of", "node")
    asked = stage(codes.join(queries, "id", "left_semi"), "asked")
    pool = stage(graph.join(queries, "id", "left_semi").withColumn("opened", F.array().cast("array<long>")), "pool")
    for _ in range(STEPS):
        chosen = F.slice(F.array_except("near", "opened"), 1, WIDTH)
        pool = pool.withColumn("chosen", chosen)
        opened = (pool.select("id", F.explode("chosen").alias("node")).join(asked, "id").join(lists, "node")
                  .select("id", "code", "near", "codes").mapInArrow(_open_nodes, LISTS))
        best = _merge(pool.select("id", "near", "scores").unionByName(opened), POOL)
        pool = stage(best.join(pool.select("id", F.concat("opened", "chosen").alias("opened")), "id"), "pool")
    return pool.select("id", "near")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    ``vectors`` has ``id`` and ``vector`` (an array of numbers), ``queries`` the ids to search for.
    Returns (query_id, rank, id, score), best first, ties to the smaller id, without the
    query itself. Vectors that are NULL, zero, empty or hold NULL or non-finite components take no
    part, and all others need one length. Rows that repeat an id count once. Equal vectors
    stand in the graph as one and are all candidates.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stage(vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
                 .where("id IS NOT NULL").where(usable & F.exists("vector", lambda x: x != 0))
                 .groupBy("id").agg(F.min("vector").alias("vector")).withColumn("same", F.md5(F.to_json(F.struct("vector")))),
                 "vectors")
    groups = stage(rows.groupBy("same").agg(F.min("id").alias("first_id")), "groups")
    distinct = rows.join(groups.select(F.col("first_id").alias("id")), "id", "left_semi")
    codes = stage(distinct.select("id", "vector").mapInArrow(_encode, "id long, code binary"), "codes")

    member = rows.select("id", "same").join(groups, "same").select("id", "first_id")
    asked = stage(member.join(queries.select(F.col("id").cast("long").alias("id")).distinct(), "id", "left_semi"), "queries")
    found = search(asked.select(F.col("first_id").alias("id")).distinct(), codes, neighbour_graph(codes))

    # The group of the query itself is a candidate too: its copies are its nearest.
    reached = found.select(F.col("id").alias("first_id"),
                           F.explode(F.concat(F.array("id"), F.slice("near", 1, 3 * k))).alias("node")).distinct()
    exact = (reached.join(distinct.select(F.col("id").alias("first_id"), F.col("vector").alias("q")), "first_id")
             .join(distinct.select(F.col("id").alias("node"), "vector"), "node")
             .select("first_id", "node", F.aggregate(F.zip_with("q", "vector", lambda a, b: a * b), F.lit(0.0),
                                                     lambda total, x: total + x).alias("score")))
    # More than k + 1 equal vectors can't all be among the k nearest.
    copies = (member.withColumn("n", F.row_number().over(Window.partitionBy("first_id").orderBy("id")))
              .where(F.col("n") <= k + 1).select(F.col("first_id").alias("node"), "id"))
    ranked = (asked.withColumnRenamed("id", "query_id").join(exact, "first_id").join(copies, "node").where("id != query_id")
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
