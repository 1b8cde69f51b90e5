"""Links and groups of vectors against a comparison of all pairs."""

import os

import numpy as np
import pytest

from chainlens.llm import vector_links
from chainlens.llm.vector_links import linked_vectors


def by_hand(rows, cosine):
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == len(rows[0][1])}
    ids = sorted(good)
    near = np.array([good[i] for i in ids]) @ np.array([good[i] for i in ids]).T >= cosine
    np.fill_diagonal(near, True)
    label = np.arange(len(ids))
    while True:
        lower = np.array([label[n].min() for n in near])
        if (lower == label).all():
            break
        label = lower
    found = {i: (int(near[k].sum()) - 1, ids[label[k]]) for k, i in enumerate(ids)}
    return sorted((i, *found.get(i, (0, i))) for i, _ in rows)


def computed(spark, rows, cosine):
    out = linked_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), cosine)
    return sorted(tuple(r) for r in out.select("id", "n_links", "component").collect())


@pytest.mark.parametrize("cosine, tile", [(0.9, 40), (0.7, 25), (0.99, 4096)])
def test_made_up_vectors(spark, monkeypatch, cosine, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 6))
    rows = [[1000 - i, (centres[rng.integers(12)] + rng.choice([0.02, 0.1, 0.4]) * rng.standard_normal(6)) * 10.0 ** rng.integers(-3, 3)]
            for i in range(400)]
    rows += [[2000 + i, centres[0] + 0.001 * rng.standard_normal(6)] for i in range(150)]  # all within one core
    rows += [[3000 + i, centres[1]] for i in range(60)]  # equal vectors
    rows = [(i, v.tolist()) for i, v in rows]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e200] * 6, [1e-200] * 6]
    rows += [(5000 + i, v) for i, v in enumerate(odd[:-2])] + [(6000, [1e150] * 6), (6001, [1e-150] * 6)]
    assert computed(spark, rows, cosine) == by_hand(rows, cosine)


def test_empty_and_unusable_tables(spark):
    assert computed(spark, [], 0.9) == []
    assert computed(spark, [(4, None), (5, [0.0, 0.0]), (None, [1.0, 0.0])], 0.9) == [(4, 0, 4), (5, 0, 5)]
    assert computed(spark, [(4, [1.0]), (4, [1.0]), (3, [2.0])], 0.9) == [(3, 1, 3), (4, 1, 3)]
    with pytest.raises(ValueError):
        computed(spark, [], 1.0)


def test_embeddings(spark, data_dir, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 300)
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert computed(spark, rows, 0.9) == by_hand(rows, 0.9)
