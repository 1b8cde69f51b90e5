"""Passages that repeat themselves: the same few words four or more times in a row.

A run with period q holds each of its words at least four times, since it is at least four
periods long. So a word that occurs less often in a stretch of text can't belong to a run there and
splits it. The rest is counted and split again until no word is too rare. Only what
survives is searched period by period, which leaves almost nothing of normal prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.textarrays import Hasher, chunks, mix, word_spans

PERIODS = 4  # periods a run must hold
SHORTEST = 6  # words a run must hold
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _frequent_segments(words: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (first word, end) in which every word occurs often enough to join a run."""
    at = np.arange(len(words))
    segment = row
    while len(at):
        _, which, count = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = count[which] >= PERIODS
        at, segment = at[frequent], segment[frequent]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(segment) != 0)
        first = np.flatnonzero(new)
        length = np.diff(first, append=len(at))
        if frequent.all():
            return [(int(at[f]), int(at[f]) + int(n)) for f, n in zip(first, length) if n >= SHORTEST]
        long = np.repeat(length >= SHORTEST, length)
        at, segment = at[long], (np.cumsum(new) - 1)[long]
    return []


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words two stretches of text share."""
    done, step = 0, 64
    while done < min(len(left), len(right)):
        a, b = left[done:done + step], right[done:done + step]
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        if len(differ):
            return done + int(differ[0])
        done, step = done + size, 2 * step
    return done


def find_runs(hasher: Hasher, words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a list of word numbers, as (start, length, period), by period.

    A run of period q covers three neighbours among the blocks of q words that start at
    multiples of q. So equal neighbouring blocks, compared by hash, show where to look.
    """
    sums = hasher.sums(mix(words.astype("uint64") + np.uint64(1)))
    found: list[tuple[int, int, int]] = []
    for q in range(1, len(words) // PERIODS + 1):
        start = np.arange(0, len(words) - q + 1, q)
        blocks = hasher.span(sums, start, start + q)
        same = blocks[1:] == blocks[:-1]
        hits = np.flatnonzero(same[1:] & same[:-1]) * q
        at = 0
        while at < len(hits):
            p = int(hits[at])
            # A stretch with period q inside a run whose period divides q is that run again.
            end = next((s + n for s, n, r in found if q % r == 0 and s <= p and p + 3 * q <= s + n), None)
            if end is None:
                end = p + q + _agree(words[p:], words[p + q:])
                begin = p - _agree(words[:p][::-1], words[:p + q][::-1])
                if end - begin >= max(SHORTEST, PERIODS * q):
                    found.append((begin, end - begin, q))
            at = max(at + 1, int(np.searchsorted(hits, end - 3 * q, "right")))
    return found


def _without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """Every document with its runs of repeated words, and without the repeats.

    ``docs`` has ``id`` and ``text``; words lie between ASCII white space. A run is a stretch of
    words with smallest period q (words q apart are equal), at least 4 periods and 6 words long, that no
    neighbouring word extends. Returns, one row per row of ``docs``, ``id``, ``n_words``, ``runs`` (an
    array of (start, length, period) by start, then period, counted in words) and ``collapsed``:
    the words left when every run keeps its first period only, joined by one space. NULL and
    blank texts have no words and collapse to ''. Other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, end, data, bounds in chunks(batch.column("text")):
                begin, stop, row = word_spans(data, bounds)
                counts = np.bincount(row, minlength=end - first)
                offsets = np.cumsum(counts) - counts
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(end - first)]
                if len(row):
                    words = np.unique(hasher.span(hasher.sums(data), begin, stop), return_inverse=True)[1]
                    for a, b in _frequent_segments(words, row):
                        shift = a - int(offsets[row[a]])
                        runs[row[a]] += [(s + shift, n, q) for s, n, q in find_runs(hasher, words[a:b])]
                raw = data.tobytes()
                texts = [_without_repeats(raw[bounds[i]:bounds[i + 1]], r) for i, r in enumerate(runs)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, end - first), pa.array(counts, pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in sorted(found, key=lambda r: (r[0], r[2]))]
                              for found in runs], RUNS),
                    pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repetitive run and digests of all runs and of the collapsed text.

    ``docs`` has ``doc_id`` and ``text``. The run told in full is the one with the largest length
    over period, ties to the smallest start, then period; without a run its columns are NULL.
    """
    found = collapse_repetitions(docs.select(F.col("doc_id").alias("id"), "text"))
    # Lengths and periods are far below 2^31, so cross products compare the ratios exactly.
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("top", top).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
