"""Ranked documents against a direct score of every document and query."""

import math
import os
import random
import re
from collections import Counter

import numpy as np

from chainlens.llm import lexical_search
from chainlens.llm.lexical_search import Sparse, best_documents, grow, ranked_documents


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def by_hand(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    number, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    merged = {}
    for q, text in queries:
        if q is not None:
            merged.setdefault(q, set()).update(terms(text))
    out = []
    for q, asked in merged.items():
        scored = []
        for i, c in counted:
            m = 100 - 50 + 50 * sum(c.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            scored += [(-score, i)] if score > 0 else []
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def computed(spark, docs, queries, k):
    frames = [spark.createDataFrame(rows, "id long, text string") for rows in (docs, queries)]
    return sorted(tuple(r) for r in ranked_documents(*frames, k).collect())


def test_made_up_texts(spark):
    rng = random.Random(5)
    words = ["Été", "été", "STRASSE", "a1", "x", "日本", "don", "t", *(f"w{i}" for i in range(60))]
    docs = [(i, rng.choice([" ", "-", "'", "\n"]).join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(700)]
    docs += [(900 + i, "w1 w2 w3") for i in range(90)] + [(2000, None), (2001, ""), (2002, "!?"), (None, "w1"),
                                                                          (2003, "w5 " * 20000), (2004, "only here")]
    queries = [(1, "W1, w2!"), (2, None), (3, "unknown"), (4, "ÉTÉ x日本 don't"), (5, "w5 only"), (5, "w6"), (None, "w1"),
               (6, " ".join(words)), (7, "x x x"), (7, "x x x")]
    assert computed(spark, docs, queries, 50) == by_hand(docs, queries, 50)
    assert computed(spark, [], queries, 5) == computed(spark, docs, [], 5) == computed(spark, [(1, None)], queries, 5) == []


def test_documents_and_benchmark(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    monkeypatch.setattr(lexical_search, "BLOCK", 400)  # several blocks of queries
    assert computed(spark, docs, items, 50) == by_hand(docs, items, 50)


def test_trees_leave_balls_closed_and_lose_nothing(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    rng = np.random.default_rng(2)
    topics = rng.integers(0, 40, 2000)  # every document keeps to the ten terms of its topic
    lists = [np.unique(t * 10 + rng.integers(0, 10, 5)) for t in topics]
    starts = np.cumsum([0, *map(len, lists)])
    rows = Sparse(starts, np.concatenate(lists), rng.integers(1, 10**9, starts[-1]))
    tree = grow(np.arange(2000), rows, 400)
    opened = []
    bound = lexical_search.Ball.bound
    monkeypatch.setattr(lexical_search.Ball, "bound", lambda self, *a: opened.append(self) or bound(self, *a))
    for query in range(40):
        asked = np.zeros(400, bool)
        asked[query * 10:query * 10 + 3] = True
        scores = np.add.reduceat(np.where(asked[rows.terms], rows.values, 0), starts[:-1])
        expected = sorted(((int(s), -i) for i, s in enumerate(scores) if s), reverse=True)[:5]
        assert sorted(best_documents(tree, asked, 5, 1), reverse=True) == expected
    assert len(opened) < 40 * 511 / 2  # less than half of all balls are looked at
