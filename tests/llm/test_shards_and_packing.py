"""Shards and packed sequences: nothing lost, sizes even, odd rows included."""

import numpy as np

from chainlens.llm.packing import best_fit, pack
from chainlens.llm.shards import assign_shards


def test_shards_are_even_and_gapless(spark):
    rng = np.random.default_rng(1)
    rows = [(i, f"text {i // 2}", int(s), "x") for i, s in enumerate(rng.integers(1, 100, 3000))]
    rows += [(10_000 + i, "one text held by a third of all rows", 50, None) for i in range(1500)]
    rows += [(None, None, 5, "x"), (1, "text 0", 9, "x"), (1, "text 0", 9, "x")]
    records = spark.createDataFrame(rows, "id long, group string, size long, shard string").drop("shard")
    out = assign_shards(records, 6).collect()
    assert sorted((str(r.id), r["size"]) for r in out) == sorted((str(i), s) for i, _, s, _ in rows)
    sizes = [sum(r["size"] for r in out if r.shard == k) for k in range(6)]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 6
    for k in range(6):
        slots = sorted(r.slot for r in out if r.shard == k)
        assert slots == list(range(len(slots)))
    assert assign_shards(records.limit(0), 6).count() == 0


def test_best_fit_fills_and_shrinks():
    bins, at, capacity = best_fit(np.array([8, 5, 3, 2, 0, 1]), (4, 8))
    assert bins[0] != bins[1] == bins[2] and sorted(at[[1, 2]]) == [0, 5]
    assert capacity.tolist() == [8, 8, 8, 4, capacity[4], 4]


def test_packing_keeps_every_token(spark):
    lengths = [(i, n) for i, n in enumerate([0, 1, 7, 64, 65, 200, None, -3, 30, 30, 30])] + [(2, 7)]
    out = pack(spark.createDataFrame(lengths, "id long, length int"), (16, 32, 64), group_tokens=150).collect()
    assert sum(r.length for r in out) == sum(max(0, n or 0) for _, n in lengths)
    assert {r.id for r in out} == {i for i, _ in lengths}
    used = {}
    for r in out:
        used.setdefault((r.sequence_id, r.capacity), []).append((r.position, r.length))
    assert len({s for s, _ in used}) == len(used)
    for (_, capacity), pieces in used.items():
        end = 0
        for position, length in sorted(pieces):
            assert position == end
            end += length
        assert end <= capacity and not any(end <= c < capacity for c in (16, 32))
    assert sorted((r.start, r.length) for r in out if r.id == 5) == [(0, 64), (64, 64), (128, 64), (192, 8)]
    assert pack(spark.createDataFrame([], "id long, length int")).count() == 0
