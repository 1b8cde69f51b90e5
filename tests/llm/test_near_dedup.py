"""Near-duplicate classes against a brute-force comparison of all pairs."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from chainlens.llm import links
from chainlens.llm.near_dedup import REGISTERS, near_duplicates, signatures
from chainlens.llm.staging import stage
from chainlens.llm.textarrays import Hasher, chunks, shingles

SCHEMA = "id long, text string"


def shingle_counts(text):
    words = [w.decode().lower() if w.isascii() else w for w in (text or "").encode().split()]
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_by_hand(rows, similarity=0.8):
    """Smallest id of every class, from the overlaps of all texts that share a shingle."""
    counts = {i: shingle_counts(t) for i, t in rows}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    postings, shared, equal = defaultdict(list), Counter(), defaultdict(list)
    for i, c in sorted(counts.items()):
        for s, n in c.items():
            for j, m in postings[s]:
                shared[j, i] += min(n, m)
            postings[s].append((i, n))
    for i, t in rows:
        equal[t or ""].append(i)
    parent = {i: i for i in counts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    links = [p for p, n in shared.items() if n / (sizes[p[0]] + sizes[p[1]] - n) >= similarity]
    for a, b in links + [(g[0], x) for g in equal.values() for x in g]:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in parent}


def classes(spark, rows):
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len({r.id for r in out})
    return {r.id: r.class_id for r in out}


def test_documents_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert classes(spark, rows) == classes_by_hand(rows)


def test_group_of_near_copies_and_odd_rows(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    rows = [(0, None), (1, ""), (2, "  "), (3, "one two"), (4, "ONE two"), (5, "x " * 3000), (6, "x " * 2900)]
    for i in range(100, 160):  # edits of one text: some pairs are under 0.8, the chain is not
        words = list(base)
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(200)] = f"e{i}"
        rows.append((i, " ".join(words)))
    rows += [(100, rows[7][1]), (200, " ".join(f"n{k}" for k in range(300)))]
    got = classes(spark, rows)
    assert got == classes_by_hand(rows)
    assert got[1] == 0 and got[2] == 2 and got[4] == 3 and got[6] == 5
    assert len({got[i] for i in range(100, 160)}) < 30
    assert classes(spark, []) == {}


def test_large_group_of_texts_too_different_to_match(spark, monkeypatch):
    """Made-up edits of one text: nearly all pairs are under 0.8, and few of them may be compared."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]

    def edited(words, edits, mark):
        words = list(words)
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"{mark}e{at}"
        return words

    groups = [edited(base, 3, i) for i in range(300)]
    groups += [edited(groups[i], 1, 1000 + i) for i in range(0, 300, 10)]  # these match what they were made from
    rows = [(i, " ".join(words)) for i, words in enumerate(groups)]
    compared = []

    def counted(df, name):
        out = stage(df, name)
        if name == "pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(links, "stage", counted)
    got = classes(spark, rows)
    assert got == classes_by_hand(rows)
    assert 200 < len(set(got.values())) <= 300
    assert sum(compared) < len(rows) ** 2 / 4


def test_agreement_of_registers_estimates_weighted_similarity():
    rng = random.Random(5)
    errors = []
    for trial in range(60):  # other words each time, so that the errors are independent
        a = [f"{trial}w{min(int(rng.expovariate(0.2)), 40)}" for _ in range(300)]
        b = a[:rng.randint(60, 280)] + [f"{trial}v{min(int(rng.expovariate(0.2)), 40)}" for _ in range(100)]
        ca, cb = Counter(a), Counter(b)
        truth = sum((ca & cb).values()) / sum((ca | cb).values())
        (_, _, data, bounds), = chunks(pa.array([" ".join(a), " ".join(b)]))
        x, y = signatures(*shingles(Hasher(), data, bounds, 1), 2)
        errors.append((x == y).mean() - truth)
    assert abs(np.mean(errors)) < 3 * 0.5 / (REGISTERS * 60) ** 0.5
    assert np.abs(errors).max() < 0.2
