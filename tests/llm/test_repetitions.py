"""Runs of repeated words against a search of every stretch and period."""

import random

from chainlens.llm.repetitions import collapse_repetitions, repetition_report


def runs_by_hand(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and (i, j + q) not in runs:
                runs[i, j + q] = q
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in runs.items())


def collapsed_by_hand(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_made_up_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "A a A a A a a a a a a a",
             "x " * 5000, "a b c d " * 4, "é é " * 7, "p q r p q r p q r p q r p s t s t s t s t s t s"]
    for _ in range(400):
        alphabet = "abcdefgh"[:rng.randint(1, 8)]
        parts = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice(alphabet) for _ in range(rng.randint(1, 9))]
            parts += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[:rng.randint(0, len(unit))]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(parts))
    texts += [texts[-1], " ".join(rng.choice("ab") for _ in range(3000))]
    rows = list(enumerate(texts))
    found = {r.id: r for r in collapse_repetitions(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_hand(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert (found[i].n_words, found[i].collapsed) == (len(words), collapsed_by_hand(words, runs))


def test_report_names_the_most_repetitive_run(spark):
    rows = [(1, "p q p q p q p q x y y y y y y y y"), (2, "nothing here"), (3, None)]
    found = {r.doc_id: r for r in repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (2, 9, 8, 1, 8000)
    assert found[2][1:6] == found[3][1:6] == (0, None, None, None, None)
    assert found[2].runs_sha256 == found[3].collapsed_sha256  # both of the empty text
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
