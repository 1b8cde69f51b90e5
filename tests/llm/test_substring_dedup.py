"""Removed bytes against a direct search for every string of 50 bytes."""

import os
import random

from chainlens.llm.substring_dedup import drop_repeated_strings


def by_hand(rows):
    first = {}
    encoded = [(i, (t or "").encode()) for i, t in rows]
    for i, t in encoded:
        for s in range(len(t) - 49):
            if i is not None:
                first[t[s:s + 50]] = min(i, first.get(t[s:s + 50], i))
    out = []
    for i, t in encoded:
        gone = bytearray(len(t))
        for s in range(len(t) - 49):
            if i is not None and first[t[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        spans = (b"\0" + bytes(gone)).count(b"\0\1")
        out.append((i, len(t), bytes(b for b, g in zip(t, gone) if not g), spans))
    return sorted(out, key=repr)


def computed(spark, rows):
    out = drop_repeated_strings(spark.createDataFrame(rows, "id long, text string")).collect()
    for r in out:
        assert sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept)
    return sorted(((r.id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in out), key=repr)


def test_made_up_texts(spark):
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 51, 60, 90, 300, 1200)]
    rows = []
    for i in range(150):
        parts = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 80)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts += [p[a:len(p) - rng.randint(0, len(p) // 3)], rng.choice(["x", "", "--"])]
        rows.append((i, "".join(parts)))
    rows += [(500, None), (501, ""), (502, "ab" * 5000), (503, "ab" * 4000), (504, "x" * 49), (505, "x" * 60), (506, "x" * 50),
             (7, passages[5]), (7, passages[5]), (None, passages[6]), (3, "another text under a repeated id " * 9)]
    assert computed(spark, rows) == by_hand(rows)
    assert computed(spark, []) == []


def test_documents(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    assert computed(spark, rows) == by_hand(rows)
