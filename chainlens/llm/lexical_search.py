"""Exact ranked search for words, with ball trees over sparse document vectors.

A document's coordinate for a term is what that term adds to its score, a whole number, so the
score of a query is the sum of its terms' coordinates. Documents are gathered in balls
around a centroid, halved again and again into trees. No document of a ball can score more than the
centroid's score plus the radius times the length of the query vector (Ram and Gray, KDD 2012), so
a search opens the most promising ball first and stops when no other one can add to its best
documents. Bounds are rounded up; scores are added up in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.staging import stage
from chainlens.llm.textarrays import LOWER, Hasher, chunks, word_spans

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LEAF = 256  # documents of a ball that is not halved
TREE = 1 << 21  # term entries from which a tree is closed
BLOCK = 500_000  # terms of all queries searched for at once
SEED = 32  # one document in so many gives the first lower bounds


# --- terms -----------------------------------------------------------------

class Vocabulary:
    """Numbers for the terms of the queries, found by hash and compared byte by byte."""

    def __init__(self, terms: list[str]) -> None:
        encoded = [t.encode() for t in terms]
        self.bounds = np.cumsum([0, *map(len, encoded)])
        self.data = np.frombuffer(b"".join(encoded), "uint8")
        hasher = Hasher()
        hashes = hasher.span(hasher.sums(self.data), self.bounds[:-1], self.bounds[1:])
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]

    def numbers(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """Which spans of ``data`` are terms of the vocabulary, and their numbers."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        number = self.order[at[known]]
        size = end[known] - start[known]
        same = size == self.bounds[number + 1] - self.bounds[number]
        known, number, size = known[same], number[same], size[same]
        if len(known):
            first = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(first, size)
            equal = data[np.repeat(start[known], size) + step] == self.data[np.repeat(self.bounds[number], size) + step]
            same = np.logical_and.reduceat(equal, first)
            known, number = known[same], number[same]
        return known, number


def count_terms(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document its number of terms, and which of the vocabulary it holds how often.

    Returns (id, n, terms, counts) for documents with at least one term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, end, data, bounds in chunks(batch.column("text")):
                data = LOWER[data]
                start, stop, row = word_spans(data, bounds, IN_TERM)
                known, number = vocabulary.numbers(data, hasher.span(hasher.sums(data), start, stop), start, stop)
                width = len(vocabulary.order)
                pairs, counts = np.unique(row[known] * width + number, return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(end - first + 1) * width).astype("int32")
                n = np.bincount(row, minlength=end - first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, end - first), pa.array(n),
                    pa.ListArray.from_arrays(cuts, (pairs % width).astype("int32")),
                    pa.ListArray.from_arrays(cuts, counts)], ["id", "n", "terms", "counts"])

    return docs.select("id", "text").mapInArrow(
        count, "id long, n long, terms array<int>, counts array<long>").where("n > 0")


# --- ball trees ------------------------------------------------------------

@dataclass
class Sparse:
    """Rows of (term, value) entries; row i spans starts[i]:starts[i + 1]. No row is empty."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Sparse:
        size = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.starts[rows] - starts[:-1], size) + np.arange(starts[-1])
        return Sparse(starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


@dataclass
class Ball:
    """A centroid (its terms and their values), a radius, and two halves or the documents of a leaf."""

    terms: np.ndarray
    values: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None
    ids: np.ndarray
    rows: Sparse | None

    def bound(self, asked: np.ndarray) -> float:
        """No document of the ball scores more for a query with that mask of terms.

        The query's length counts only the terms that the ball holds. The margin is far above the
        rounding errors of the sums behind it.
        """
        shared = self.values[asked[self.terms]]
        return (float(shared.sum()) + self.radius * math.sqrt(len(shared))) * (1 + 1e-9) + 1 if len(shared) else 0.0


def grow(ids: np.ndarray, rows: Sparse, width: int) -> Ball:
    """The ball tree of some documents."""
    total = np.bincount(rows.terms, rows.values, width)
    centroid = total / len(ids)
    squares = np.add.reduceat(np.square(rows.values, dtype="float64"), rows.starts[:-1])
    middle = float(centroid @ centroid)
    distance = squares - 2 * rows.dot(centroid) + middle
    radius = math.sqrt(max(0.0, float(distance.max())) + 1e-9 * (float(squares.max()) + middle))
    terms = np.flatnonzero(total)
    halves = None
    if len(ids) > LEAF:
        def far(row: int) -> np.ndarray:
            """Distances from one document, without the part all share."""
            dense = np.zeros(width)
            at = slice(rows.starts[row], rows.starts[row + 1])
            dense[rows.terms[at]] = rows.values[at]
            return squares - 2 * rows.dot(dense)

        one = int(distance.argmax())
        other = int(far(one).argmax())
        order = np.argsort(far(one) - far(other), kind="stable")
        halves = tuple(grow(ids[part], rows.take(part), width) for part in np.array_split(order, 2))
    return Ball(terms, centroid[terms], radius, halves, ids, None if halves else rows)


def best_documents(tree: Ball, asked: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, -id) of a tree with at least ``floor`` points, for one query."""
    best: list[tuple[int, int]] = []
    queue = [(-tree.bound(asked), 0, tree)]
    made = 0
    while queue and -queue[0][0] >= floor:
        _, _, ball = heapq.heappop(queue)
        if ball.halves:
            for half in ball.halves:
                made += 1
                heapq.heappush(queue, (-half.bound(asked), made, half))
            continue
        scores = np.add.reduceat(np.where(asked[ball.rows.terms], ball.rows.values, 0), ball.rows.starts[:-1])
        for i in np.flatnonzero(scores >= floor):
            item = (int(scores[i]), -int(ball.ids[i]))
            if len(best) < k:
                heapq.heappush(best, item)
            else:
                heapq.heappushpop(best, item)
        if len(best) == k:
            floor = max(floor, best[0][0])
    return best


def _search(documents: DataFrame, weights: np.ndarray, scale: tuple[int, int], queries: dict[int, np.ndarray], k: int,
            floors: dict[int, int]) -> DataFrame:
    """The ``k`` best documents of every query, each tree on its own and then all together."""
    count, total = scale

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.zeros(len(weights), bool)
        for batch in _trees(batches):
            counts, sizes = batch.column("counts"), np.diff(batch.column("terms").offsets.to_numpy())
            terms = batch.column("terms").flatten().to_numpy().astype("int64")
            tf = counts.flatten().to_numpy()
            m = 50 + 50 * batch.column("n").to_numpy() * count // total
            values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, sizes)))
            starts = np.concatenate([[0], np.cumsum(sizes)])
            tree = grow(batch.column("id").to_numpy(), Sparse(starts, terms, values), len(weights))
            found = []
            for query, numbers in queries.items():
                asked[numbers] = True
                found += [(query, -minus, score) for score, minus in best_documents(
                    tree, asked, k, floors.get(query, 1))]
                asked[numbers] = False
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    found = documents.where(F.size("terms") > 0).mapInArrow(search_trees, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches until they hold enough entries for a tree."""
    kept, entries = [], 0
    for batch in batches:
        kept.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= TREE:
            yield pa.concat_batches(kept)
            kept, entries = [], 0
    if entries:
        yield pa.concat_batches(kept)


# --- search ----------------------------------------------------------------

def ranked_documents(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the highest score for every query: (query_id, rank, id, score).

    ``docs`` and ``queries`` have ``id`` (a long, unique among documents) and ``text``. A term is a run of ASCII
    letters, digits and other characters beyond ASCII; only A-Z are lower-cased. A rare term weighs more, a
    further occurrence adds less, and long documents score lower. Only scores above 0 are returned, ties go to
    the smaller id. Rows of ``queries`` that share an id are one query; NULL ids, NULL texts and texts
    without terms find nothing and are not found. Other columns are ignored.
    """
    spark = docs.sparkSession
    lower = F.translate("term", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = stage(queries.where("id IS NOT NULL").select(F.col("id").cast("long").alias("query_id"),
                                                         F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
                  .select("query_id", lower.alias("term")).distinct(), "query-terms")
    blocks = -(-asked.count() // BLOCK)
    docs = docs.where("id IS NOT NULL").select(F.col("id").cast("long").alias("id"), "text")
    result = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    for block in range(blocks):
        lists: dict[int, list[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toLocalIterator():
            lists.setdefault(row.query_id, []).append(row.term)
        result = result.unionByName(_search_block(docs, lists, k)) if lists else result
    return result


def _search_block(docs: DataFrame, lists: dict[int, list[str]], k: int) -> DataFrame:
    terms = sorted({t for words in lists.values() for t in words})
    number = {t: i for i, t in enumerate(terms)}
    queries = {query: np.array([number[t] for t in words]) for query, words in lists.items()}
    counted = stage(count_terms(docs, Vocabulary(terms)), "term-counts")
    count, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(terms))
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for df in holding.tolist()])
    # The k-th best score among some documents is a lower bound of the k-th best among all.
    some = counted.where(F.pmod(F.xxhash64("id"), F.lit(SEED)) == 0)
    seeds = _search(some, weights, (count, total), queries, k, {}).where(F.col("rank") == k)
    floors = {r.query_id: max(1, r.score) for r in seeds.select("query_id", "score").toLocalIterator()}
    return stage(_search(counted, weights, (count, total), queries, k, floors).select("query_id", "rank", "id", "score"), "found")
