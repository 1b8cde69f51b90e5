"""Line classes against plain edit distances of all pairs."""

import random

import numpy as np
import pyarrow as pa

from chainlens.llm import links
from chainlens.llm.line_dedup import _lines, drop_lines, repeated_lines, within_edits
from chainlens.llm.staging import stage
from chainlens.llm.textarrays import Hasher, chunks

SCHEMA = "id long, text string, line_id string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at, kind = rng.randrange(max(1, len(line))), rng.randrange(3)
        line[at:at + (kind > 0)] = [rng.choice("abcxyz")] if kind < 2 else []
    return "".join(line)


def removed_by_hand(rows):
    lines = sorted((i, n, x.encode()) for i, t in {r[0]: r[1] for r in rows}.items()
                   for n, x in enumerate((t or "").split("\n")) if x.strip())
    label = list(range(len(lines)))
    for a, (_, _, x) in enumerate(lines):
        for b in range(a):
            y = lines[b][2]
            close = x == y or min(len(x), len(y)) >= 16 and abs(len(x) - len(y)) <= 2 and distance(x, y) <= 2
            if close and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if v == old else v for v in label]
    return {lines[i][:2] for i, v in enumerate(label) if v != i}


def test_band_agrees_with_the_full_table():
    rng = random.Random(1)
    pairs = []
    for _ in range(800):
        a = "".join(rng.choice("ab") for _ in range(rng.randint(1, 14)))
        pairs.append((a.encode(), edited(rng, a, rng.randint(0, 4)).encode()))
    got = within_edits([a for a, _ in pairs], [b for _, b in pairs])
    assert got.tolist() == [distance(a, b) <= 2 for a, b in pairs]
    assert within_edits([b"abcdef"], [b"abcd"]).tolist() == [True]


def test_lines_of_touching_texts():
    texts = ["a\n\nbc", "", "\n", None, "d\n", "é"]
    (_, _, data, bounds), = chunks(pa.array(texts))
    _, start, end, row, number, _ = _lines(Hasher(), data, bounds)
    got = [(int(r), int(n), bytes(data[s:e])) for s, e, r, n in zip(start, end, row, number)]
    assert got == [(i, n, x.encode()) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n"))]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(2)
    pool = ["".join(rng.choice("abcdefgh é") for _ in range(rng.choice([3, 10, 15, 17, 25, 39, 42, 60, 90]))) for _ in range(40)]
    rows = []
    for i in range(60):
        lines = [edited(rng, rng.choice(pool), rng.choice([0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 5))]
        rows.append((i, "\n".join(lines), "x"))
    rows += [(100, None, None), (101, "", None), (102, "\n\n", None), (103, "long " * 8000, None), rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_lines(docs)
    got = [tuple(r) for r in found.collect()]
    want = removed_by_hand(rows)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 40
    cleaned = {r.id: (r.text, r.removed_lines) for r in drop_lines(docs, "id", found).collect()}
    for i, text, _ in rows:
        kept = [x for n, x in enumerate((text or "").split("\n")) if (i, n) not in want]
        assert cleaned[i] == (text and "\n".join(kept), sum(d == i for d, _ in want))
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_lines(spark):
    texts = ["And so.\n\n \t\nA heading of 23 bytes.\n" + " " * 20, "}\nAnd so.\n\n \t\n" + " " * 19 + "x", "And no.\n}\n\nA heading of 24 bytes."]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {(1, 1), (2, 1), (2, 3)}


def test_common_line_in_many_documents(spark):
    common = "This line stands in all of the documents, word for word."
    rows = [(i, f"{common}\nunique {i * 7919} text of document {i} and nothing else {i}", "") for i in range(500)]
    got = {tuple(r) for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(i, 0) for i in range(1, 500)} <= got and (0, 0) not in got
    assert np.mean([n == 0 for _, n in got]) > 0.5


def test_large_group_of_lines_too_different_to_match(spark, monkeypatch):
    """Made-up edits of one line: few pairs are within two edits, and few may be compared."""
    rng = random.Random(10)
    base = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400))

    lines = []
    for at in rng.sample(range(20, 380), 300):
        lines.append(base[:at] + "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4)) + base[at:])
    lines += [edited(rng, lines[i], 2) for i in range(0, 300, 10)]  # these match what they were made from
    rows = [(i, line, "") for i, line in enumerate(lines)]
    compared = []

    def counted(df, name):
        out = stage(df, name)
        if name == "pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(links, "stage", counted)
    got = {tuple(r) for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(i, 0) for i in range(300, 330)}
    assert sum(compared) < len(rows) ** 2 / 4
