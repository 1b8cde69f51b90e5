"""All pairs of vectors within a cosine of each other, by an exact metric range join.

Every vector belongs to the cell of its nearest pivot. The angle between vectors obeys
the triangle inequality, which tells the other cells where a vector can have a partner: it is
copied only there, and every cell is joined on its own. Members within half the allowed
angle of their pivot are all partners of each other and are counted, not compared. Large cells are
cut into tiles of bounded size. Links are never listed one by one: tiles return how many
each vector has, and just enough of them to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.staging import stage
from chainlens.operators.graph import component_labels

TILE = 4096  # vectors on one side of a tile
MAX_PIVOTS = 1024
MARGIN = 1e-6  # of angles, far above their rounding errors
CORE, HOME, VISITOR = 0, 1, 2  # roles of a vector in a cell


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "float64").reshape(len(column), -1)


def _scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1, as bytes."""
    for batch in batches:
        if len(batch):
            x = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            x = x / np.abs(x).max(1, keepdims=True)
            x = x / np.sqrt((x * x).sum(1, keepdims=True)) + 0.0  # no negative zeros
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in x], pa.binary())], ["id", "unit"])


def _angles(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ y.T, -1, 1))


def choose_pivots(distinct: DataFrame, angle: float, count: int) -> np.ndarray:
    """Up to ``count`` vectors of a random sample of eight times as many, no two of them within ``angle``."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(8 * count).select("unit").toArrow()["unit"]
    pivots: list[np.ndarray] = []
    for vector in _vectors(sample.combine_chunks()):
        if len(pivots) < count and (not pivots or np.max(np.array(pivots) @ vector) < np.cos(angle)):
            pivots.append(vector)
    return np.array(pivots)


def place(distinct: DataFrame, pivots: np.ndarray, angle: float) -> DataFrame:
    """Every vector with its cell (``home``), whether it is in the core of it, and the other cells it visits.

    Of two cells that could exchange vectors, only one gets those of the other.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = _angles(_vectors(batch.column("unit")), pivots)
                home = away.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(away.min(1))],
                                                 [*batch.schema.names, "home", "away"])

    placed = stage(distinct.mapInArrow(nearest, "id long, unit binary, copies long, home int, away double"), "placed")
    radius = np.full(len(pivots), -np.inf)
    for cell, away in placed.groupBy("home").agg(F.max("away")).collect():  # one row per pivot
        radius[cell] = away

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.arange(len(pivots))
        for batch in batches:
            if len(batch):
                own, home = batch.column("away").to_numpy()[:, None], batch.column("home").to_numpy()[:, None]
                away = _angles(_vectors(batch.column("unit")), pivots)
                near = (away <= radius + angle + MARGIN) & (away - own <= 2 * angle + MARGIN)
                near &= (cells != home) & ((cells < home) == ((cells + home) % 2 == 0))
                cuts = np.concatenate([[0], np.cumsum(near.sum(1))]).astype("int32")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in ("id", "unit", "copies", "home")]
                    + [pa.array(own[:, 0] <= angle / 2 - MARGIN), pa.ListArray.from_arrays(cuts, np.nonzero(near)[1].astype("int32"))],
                    ["id", "unit", "copies", "home", "core", "visits"])

    return stage(placed.mapInArrow(visits, "id long, unit binary, copies long, home int, core boolean, visits array<int>"), "cells")


def _tiles(cells: DataFrame) -> DataFrame:
    """The members and visitors of all cells, dealt to tiles (cell, a, b).

    Each cell is cut into parts of about TILE vectors: its core into -1, -2, .., its other members into 0, 1, ..,
    and its visitors into the numbers after those. Two parts are a tile unless both are core or both visitors.
    """
    dealt = cells.select("id", "unit", "copies", F.inline(F.concat(
        F.array(F.struct(F.col("home").alias("cell"), F.when(F.col("core"), CORE).otherwise(HOME).alias("role"))),
        F.transform("visits", lambda cell: F.struct(cell.alias("cell"), F.lit(VISITOR).alias("role"))))))
    parts = stage(dealt.groupBy("cell").agg(*[
        F.ceil(F.count_if(F.col("role") == role) / TILE).cast("int").alias(name)
        for role, name in ((CORE, "cores"), (HOME, "homes"), (VISITOR, "visitors"))]), "parts")
    drawn, role = F.xxhash64("id"), F.col("role")
    part = (F.when(role == CORE, -1 - F.pmod(drawn, "cores")).when(role == HOME, F.pmod(drawn, "homes"))
            .otherwise(F.col("homes") + F.pmod(drawn, "visitors"))).cast("int")
    low = F.when(role == CORE, 0).otherwise(-F.col("cores"))
    high = F.when(role == VISITOR, F.col("homes")).otherwise(F.col("homes") + F.col("visitors")) - 1
    return (dealt.join(F.broadcast(parts), "cell")  # at most MAX_PIVOTS rows
            .withColumn("part", part).where(low <= high)
            .select("cell", "id", "unit", "copies", "part", F.explode(F.sequence(low, high)).alias("other"))
            .select("cell", "id", "unit", "copies", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))


def _joiner(cosine: float) -> Callable[[pa.Table], pa.Table]:
    def join(tile: pa.Table) -> pa.Table:
        """How many partners each vector of a tile has there, and links that connect them."""
        ids, copies, part = (tile[c].to_numpy() for c in ("id", "copies", "part"))
        x = _vectors(tile["unit"].combine_chunks())
        rough = x.astype("float32")
        left, right = np.flatnonzero(part == tile["a"][0].as_py()), np.flatnonzero(part == tile["b"][0].as_py())
        links, label, edges = np.zeros(len(ids), "int64"), np.arange(len(ids)), []
        for first in range(0, len(left) if len(right) else 0, 512):
            rows = left[first:first + 512]
            rows = rows[(rough[rows] @ rough[right].T).max(1) >= cosine - 1e-4]  # rounding errors stay far below
            near = x[rows] @ x[right].T >= cosine
            near &= rows[:, None] != right
            links[rows] += near @ copies[right]
            if part[left[0]] != part[right[0]]:
                links[right] += copies[rows] @ near
            for row in np.flatnonzero(near.any(1)):
                together = np.unique(np.append(label[right[near[row]]], label[rows[row]]))
                if len(together) > 1:
                    edges += [(ids[together[0]], ids[other]) for other in together[1:]]
                    label[np.isin(label, together)] = together[0]
        some = np.flatnonzero(links)
        src, dst = np.array(edges, "int64").reshape(-1, 2).T
        return pa.table({"id": np.concatenate([ids[some], src]), "links": np.concatenate([links[some], np.zeros(len(src), "int64")]),
                         "other": pa.array(np.concatenate([ids[some], dst]))})

    return join


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """How many vectors lie within ``cosine`` of each, and the group all links join it to.

    ``vectors`` has ``id`` (a long) and ``vector`` (an array of numbers); cosines are taken in double precision.
    Returns, for every id, ``n_links`` (other ids linked with it) and ``component``, the smallest id that can be
    reached by links. Vectors that are NULL, empty, zero or hold NULL or non-finite components link with nothing, and
    so do those of another length than most. Rows that repeat an id count once, with the smallest vector; those
    with a NULL id are left out. Other columns are ignored.
    """
    if not 0 < cosine < 1:
        raise ValueError(f"cosine must lie between 0 and 1, got {cosine!r}")
    angle = float(np.arccos(cosine))
    rows = stage(vectors.where("id IS NOT NULL").groupBy(F.col("id").cast("long").alias("id"))
                 .agg(F.min(F.col("vector").cast("array<double>")).alias("vector")), "vectors")
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    usable = rows.where(finite)
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    if length is None:
        return alone
    units = stage(usable.where(F.size("vector") == length["size"]).mapInArrow(_scale, "id long, unit binary")
                  .withColumn("same", F.sha2("unit", 256)), "units")
    first = stage(units.groupBy("same").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "first")
    distinct = stage(units.join(first, F.col("id") == F.col("first_id")).select("id", "unit", "copies"), "distinct")

    pivots = choose_pivots(distinct, angle, min(MAX_PIVOTS, -(-distinct.count() // TILE)))
    cells = place(distinct, pivots, angle)
    found = stage(_tiles(cells).groupBy("cell", "a", "b").applyInArrow(_joiner(cosine), "id long, links long, other long"), "links")

    core = cells.where("core").groupBy("home").agg(F.sum("copies").alias("mass"), F.min("id").alias("head"))
    members = stage(cells.where("core").join(F.broadcast(core), "home").select("id", "copies", "mass", "head"), "core")
    edges = found.where("id != other").select(F.col("id").alias("src"), F.col("other").alias("dst")).unionAll(
        members.where("id != head").select("id", "head"))
    counts = (found.select("id", "links").unionAll(members.select("id", F.col("mass") - F.col("copies")))
              .groupBy("id").agg(F.sum("links").alias("links")))
    totals = stage(distinct.select("id", "copies").join(counts, "id", "left").join(
        component_labels(edges).withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("first_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component")), "totals")
    linked = units.join(first.select("same", "first_id"), "same").join(totals, "first_id").select("id", "n_links", "component")
    return linked.unionAll(alone.join(units.select("id"), "id", "left_anti"))
