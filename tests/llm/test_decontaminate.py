"""Benchmark passages planted in made-up texts, and the exact edit counts."""

import random

import pyarrow as pa

from chainlens.llm import decontaminate
from chainlens.llm.decontaminate import benchmark_passages, edits_within
from tests.llm.test_line_dedup import distance, edited


def test_fewest_edits_to_a_substring():
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 6)))
        want = min(distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        assert edits_within(item.encode(), text.encode()) == want


def test_planted_passages(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(2, 8))) for _ in range(800)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    items = [(i, prose(rng.randint(15, 60))) for i in range(60)]
    rows, want = [], set()
    for i in range(400):
        text = prose(rng.randint(1, 200))
        if i % 2:
            item, passage = items[i % 60]
            passage = edited(rng, passage, int(len(passage) * 0.02) if i % 4 == 1 else 0)
            text = f"{text}{rng.choice([' ', '-'])}{passage.upper() if i % 8 == 3 else passage} {prose(9)}"
            want.add((i, item))
        rows.append((i, text, "x"))
    rows += [(900, None, None), (901, "", None), (902, items[0][1].replace(" ", "\n"), None), rows[1]]
    docs = spark.createDataFrame(rows, "id long, text string, item_id string")
    odd_items = [(70, None), (71, ""), (72, "the"), (None, "no id but a long enough text"), items[0]]
    benchmark = spark.createDataFrame(items + odd_items, "item_id long, text string")
    got = {(r.id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()}
    assert got <= want | {(902, 0)}
    assert {p for p in want if p[0] % 4 == 3} | {(902, 0)} <= got  # unedited ones, always
    assert len(got & want) >= 0.95 * len(want)
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_recall_at_the_most_edits_allowed(spark):
    """Items of every length, each in ten made-up texts with 5 % of its bytes edited."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(2, 8))) for _ in range(800)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    items = [(i, prose(8 + 3 * i)) for i in range(50)]
    rows = [(10 * i + k, f"{prose(40)} {edited(rng, text, int(len(text) * 0.05))} {prose(40)}") for i, text in items for k in range(10)]
    found = benchmark_passages(spark.createDataFrame(rows, "id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.id // 10 == r.item_id for r in found)
    for low in range(0, 50, 10):
        assert sum(low <= r.item_id < low + 10 for r in found) >= 95, low


def test_edited_passage_is_compared_with_its_item_once(monkeypatch):
    rng = random.Random(12)
    item = "".join(rng.choice("abcdefghijklmnopqrst ") for _ in range(300)).strip()
    around = "".join(rng.choice("abcdefghijklmnopqrst ") for _ in range(2000))
    text = f"{around} {item[:150]}#{item[150:]} {around}"
    compared = []

    def counted(item, text):
        compared.append(len(text))
        return edits_within(item, text)

    monkeypatch.setattr(decontaminate, "edits_within", counted)
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([text])], ["id", "text"])
    found = [r for out in decontaminate._search([([(1, item.encode())], 8)])(iter([batch])) for r in out.to_pylist()]
    assert found == [{"id": 7, "item_id": 1, "edits": 1}]
    assert sum(compared) < 3 * len(item)
