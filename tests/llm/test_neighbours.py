"""Recall of the graph search against brute force, and odd vectors."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa

from chainlens.llm import neighbours
from chainlens.llm.neighbours import _encode, nearest, neighbour_graph


def by_hand(rows, queries, k):
    x = np.array([v for _, v in rows], float)
    ids = np.array([i for i, _ in rows])
    out = {}
    for q in queries:
        scores = x @ x[ids == q][0]
        order = np.lexsort((ids, -scores))
        out[q] = [int(i) for i in ids[order] if i != q][:k]
    return out


def test_recall_on_embeddings(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet")).select("vec_id", "embedding")
    rows = [(r[0], r[1]) for r in table.collect() if r[1]]
    vectors = table.toDF("id", "vector")
    got = {}
    for r in nearest(vectors, vectors.where("id % 20 = 0").select("id"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    want = by_hand(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95


def test_graph_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TREES", 2)  # blocks compare a fifth of all pairs; the rounds find the rest
    x = np.random.default_rng(5).standard_normal((20_000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame(pa.table({"id": np.arange(len(x)), "vector": x.tolist()}))
    codes = vectors.mapInArrow(_encode, "id long, code binary").cache()
    found = {r.id: set(r.near) for r in neighbour_graph(codes).where("id % 200 = 0").collect()}
    scores = x[::200] @ x.T
    scores[np.arange(100), np.arange(0, len(x), 200)] = -9
    want = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[200 * i] & set(w.tolist())) / 20 for i, w in enumerate(want)]) >= 0.95


def test_copies_ties_and_vectors_that_take_no_part(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-9, 9, (60, 4)) + 0.5)]
    rows += [(100 + i, rows[7][1]) for i in range(200)]  # a large group of equal vectors
    odd = [(300, None), (301, [0.0] * 4), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan"), 1.0, 1.0, 1.0]),
           (304, [float("inf"), 1.0, 1.0, 1.0]), (305, []), (None, [1.0] * 4), rows[3]]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "id long, vector array<double>, score int")
    queries = spark.createDataFrame([(3,), (7,), (105,), (300,), (999,)], "id long")
    out = nearest(vectors, queries, 5).collect()
    assert Counter(r.query_id for r in out) == {3: 5, 7: 5, 105: 5}
    got = {q: [r.id for r in sorted(out, key=lambda r: r.rank) if r.query_id == q] for q in (3, 7, 105)}
    assert got == by_hand(rows, [3, 7, 105], 5)
    assert nearest(vectors.limit(0), queries, 5).count() == 0
