"""Benchmark passages in documents, found up to a few edits.

Passages are matched by a random-walk embedding that maps edit distance to Hamming
distance (CGK; Chakraborty, Goldenberg, Koucky, STOC 2016): a walk reads a text
and at every step either stays or moves on, as a shared table says for the
character it stands on. Two texts a few edits apart soon walk in step again. Sampled
steps of several walks are the hash keys; windows of documents that share a key with
a benchmark item are then compared with it exactly. Walks are added until ``RECALL`` of
trial copies, edited as much as is allowed, share a key with their item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.textarrays import IN_WORD, LOWER, chunks, mix

EDITED = 0.05  # share of an item's bytes that may be edited
GRAM = 8
RECALL, TRIALS = 0.98, 500
SAMPLES, SAMPLED = 8, 6  # keys of a walk, and steps of a key
BLOCK_ITEMS = 5_000
# ASCII letters count as lower case, and all white space as blanks.
FOLDED = np.where(IN_WORD, LOWER, 32).astype("uint8")


def edits_within(item: bytes, text: bytes) -> int:
    """The fewest edits that turn ``item`` into any substring of ``text``.

    Columns of the edit-distance table are kept as bits of whole numbers (Myers, 1999).
    """
    ones = (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    up, down, top = ones, 0, 1 << len(item) >> 1
    best = score = len(item)
    for char in text:
        same = places.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & ones, up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up, down = fall | ~(level | rise) & ones, rise & level
        best = min(best, score)
    return best


class _Class:
    """Benchmark items of similar length, with their keys."""

    def __init__(self, items: list[tuple[int, bytes]], seed: int, walks: int):
        self.items = items
        self.length = min(len(t) for _, t in items)
        edits = int(max(len(t) for _, t in items) * EDITED)
        # Each edit spoils at most GRAM of the substrings of that length.
        self.grams = max(1, self.length - GRAM + 1 - edits * GRAM)
        rng = np.random.default_rng(seed)
        steps = self.length * 3 // 2
        self.moves = rng.integers(0, 2, (walks, steps, 256), dtype="int32")
        self.sampled = [[set(rng.choice(steps, min(SAMPLED, steps), replace=False).tolist()) for _ in range(SAMPLES)]
                        for _ in range(walks)]
        sizes = np.array([len(t) for _, t in items])
        keys = self.keys(np.frombuffer(b"".join(t for _, t in items), "uint8"), np.cumsum(sizes) - sizes)
        order = np.argsort(keys, axis=1)
        self.order, self.sorted = order, np.take_along_axis(keys, order, 1)

    def keys(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """One line per key: the sampled steps of the walks from every start.

        A walk gets three quarters of the way through an item on average, so what follows the
        item or the text hardly ever counts.
        """
        out = []
        data = np.append(data, np.zeros(self.moves.shape[1] + 1, "uint8"))
        for moves, samples in zip(self.moves, self.sampled):
            at, found = start.astype("int32"), [np.zeros(len(start), "uint64") for _ in samples]
            for step, move in enumerate(moves):
                char = data[at]
                for i, steps in enumerate(samples):
                    if step in steps:
                        found[i] = mix(found[i] + char + np.uint64(step << 8))
                at += move[char]
            out += found
        return np.array(out)

    def candidates(self, data: np.ndarray, start: np.ndarray) -> list[tuple[int, int]]:
        """(start, item) pairs that share a key."""
        pairs = set()
        for keys, known, order in zip(self.keys(data, start), self.sorted, self.order):
            low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            for w in np.flatnonzero(low < high):
                pairs.update((int(start[w]), int(i)) for i in order[low[w]:high[w]])
        return sorted(pairs)


def _by_length(items: list[tuple[int, bytes]]) -> list[list[tuple[int, bytes]]]:
    """Items grouped so that lengths within a group differ by a quarter at most."""
    groups: list[list[tuple[int, bytes]]] = []
    for item in sorted(items, key=lambda x: (len(x[1]), x[0])):
        if not groups or len(item[1]) > 1.25 * len(groups[-1][0][1]):
            groups.append([])
        groups[-1].append(item)
    return groups


def _edited(rng: np.random.Generator, text: bytes) -> bytes:
    """``text`` with as many random edits as are allowed."""
    out = bytearray(text)
    for _ in range(int(len(text) * EDITED)):
        at, kind, char = int(rng.integers(len(out))), int(rng.integers(3)), bytes([rng.integers(97, 123)])
        out[at:at + (kind != 1)] = b"" if kind == 2 else char
    return bytes(out)


def walks_needed(items: list[tuple[int, bytes]], seed: int) -> int:
    """The number of walks with which ``RECALL`` of edited copies of ``items`` share a key with them."""
    rng = np.random.default_rng(seed)
    of = rng.integers(0, len(items), TRIALS)
    copies = [_edited(rng, items[i][1]) for i in of]
    start = np.cumsum([0] + [len(c) for c in copies[:-1]])
    data, originals = np.frombuffer(b"".join(copies), "uint8"), np.frombuffer(b"".join(t for _, t in items), "uint8")
    begin = np.cumsum([0] + [len(t) for _, t in items[:-1]])
    walks = 2
    while True:
        group = _Class(items, seed, walks)
        if (group.keys(data, start) == group.keys(originals, begin)[:, of]).any(0).mean() >= RECALL:
            return walks
        walks += 1 + walks // 4


def _grams(data: np.ndarray) -> np.ndarray:
    """A 22-bit hash of the GRAM bytes from every position."""
    if len(data) < GRAM:
        return np.zeros(0, "int64")
    grams = np.ndarray((len(data) - GRAM + 1,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype("int64")


def _joined_windows(group: _Class, bounds: np.ndarray, candidates: list[tuple[int, int]]) -> dict[tuple[int, int], list[list[int]]]:
    """The stretches of each row where an item may stand, as {(row, item): [[start, end], ...]}.

    Candidates next to each other make one stretch, so that no byte is compared with an item twice.
    """
    joined: dict[tuple[int, int], list[list[int]]] = {}
    rows = np.searchsorted(bounds, [at for at, _ in candidates], "right") - 1
    for row, (at, i) in zip(rows.tolist(), candidates):
        size = len(group.items[i][1])
        allowed = int(size * EDITED)
        low, high = max(int(bounds[row]), at - allowed), min(int(bounds[row + 1]), at + size + allowed)
        spans = joined.setdefault((row, i), [])
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(high, spans[-1][1])
        else:
            spans.append([low, high])
    return joined


def _search(groups: list[tuple[list[tuple[int, bytes]], int]]):
    """A mapInArrow function that lists the items found in each text; every group has its number of walks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = [_Class(items, seed, walks) for seed, (items, walks) in enumerate(groups)]
        known = np.zeros(1 << 22, "uint8")  # a bit for each group, shared from the ninth on
        for g, (items, _) in enumerate(groups):
            for _, text in items:
                known[_grams(np.frombuffer(text, "uint8"))] |= 1 << g % 8
        for batch in batches:
            for first, _, raw, bounds in chunks(batch.column("text")):
                data = FOLDED[raw]
                hits = np.zeros(len(data) + 1, "int32")
                grams = known[_grams(data)]
                found: dict[tuple[int, int], int] = {}
                for g, group in enumerate(classes):
                    ahead = group.length - GRAM + 1
                    if len(data) < group.length:
                        continue
                    np.cumsum(grams >> g % 8 & 1, out=hits[1:len(grams) + 1])
                    hits[len(grams) + 1:] = hits[len(grams)]
                    # Windows with too few of the benchmark's substrings can't hold an item.
                    start = np.flatnonzero(hits[ahead:] - hits[:-ahead] >= group.grams)
                    if not len(start):
                        continue
                    for (row_at, i), spans in _joined_windows(group, bounds, group.candidates(data, start)).items():
                        item, text = group.items[i]
                        edits = min(edits_within(text, data[low:high].tobytes()) for low, high in spans)
                        if edits <= int(len(text) * EDITED):
                            found[row_at, item] = min(edits, found.get((row_at, item), edits))
                if found:
                    rows, edits = np.array(list(found)), np.array(list(found.values()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(rows[:, 0] + first)), pa.array(rows[:, 1]), pa.array(edits)],
                        ["id", "item_id", "edits"])
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that stands in a document, up to 5 % edited bytes.

    ``docs`` has ``id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Returns (id, item_id, edits) once per document and item, with the fewest
    edits found. Of items with the most edits allowed, about ``RECALL`` are found, of others more. Letter case (ASCII) and the kind of white space don't count. NULL
    texts hold nothing, and items under eight bytes are never found. The benchmark is
    searched in blocks of about ``BLOCK_ITEMS`` items, each against all documents.
    """
    fold = bytes(FOLDED)
    items = benchmark.where("item_id IS NOT NULL AND octet_length(trim(text)) >= 8").select(
        F.col("item_id").cast("long").alias("item_id"), "text")
    texts = docs.where("id IS NOT NULL AND text IS NOT NULL").select(F.col("id").cast("long").alias("id"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        folded = [(r.item_id, r.text.encode().translate(fold).strip()) for r in rows]
        groups = [(g, walks_needed(g, seed)) for seed, g in enumerate(_by_length([x for x in folded if len(x[1]) >= GRAM]))]
        found.append(texts.mapInArrow(_search(groups), "id long, item_id long, edits long"))
    return reduce(DataFrame.unionAll, found).groupBy("id", "item_id").agg(F.min("edits").alias("edits"))
