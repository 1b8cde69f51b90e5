"""Removal of repeated and nearly repeated lines across documents.

Two lines match if at most two edits (of UTF-8 bytes) turn one into the other. By the
pigeonhole principle one of three segments of the shorter line then stands
unchanged in the longer one, at a place shifted by no more than the edits allow
(PassJoin; Li, Deng, Wang, Feng, VLDB 2011). Lines that share such a substring are
compared with a bit-parallel band of the edit-distance table. Lines under
``SHORTEST_EDITED`` bytes only match equal ones: there two edits make other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.links import matched_classes
from chainlens.llm.staging import broadcast_within, stage
from chainlens.llm.textarrays import IN_WORD, Hasher, chunks, element_sets, mix

EDITS = 2
SHORTEST_EDITED = 16  # bytes; shorter lines only match equal ones


def _lines(hasher: Hasher, data: np.ndarray, bounds: np.ndarray):
    """Running sums, and start, end, row, number and hash of every line.

    Carriage returns, blanks and tabs at the end of a line belong to it.
    """
    breaks = np.flatnonzero(data == 10)
    texts, line = len(bounds) - 1, np.arange(len(bounds) - 1 + len(breaks))
    # Text t begins with line number t + (breaks before it); all other lines follow a break.
    head = np.searchsorted(breaks, bounds[:-1]) + np.arange(texts)
    tail = np.append(head[1:] - 1, len(line) - 1)
    begin, finish = np.empty(len(line), "int64"), np.empty(len(line), "int64")
    begin[head], begin[np.delete(line, head)] = bounds[:-1], breaks + 1
    finish[tail], finish[np.delete(line, tail)] = bounds[1:], breaks
    row = np.searchsorted(head, line, "right") - 1
    sums = hasher.sums(data)
    return sums, begin, finish, row, line - head[row], hasher.span(sums, begin, finish)


def _filled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each line holds anything but ASCII white space."""
    upto = np.concatenate([[0], np.cumsum(IN_WORD[data])])
    return upto[end] > upto[start]


def substring_keys(hasher: Hasher, sums: np.ndarray, start: np.ndarray, end: np.ndarray
                   ) -> Iterator[np.ndarray]:
    """Keys of every line: its own segments, and where lines up to EDITS bytes
    shorter would have theirs. Two matching lines share at least one key."""
    for shorter in range(EDITS + 1):
        length = end - start - shorter
        for i in range(EDITS + 1):
            place, size = length * i // (EDITS + 1), length * (i + 1) // (EDITS + 1) - length * i // (EDITS + 1)
            low = max(-i, shorter - (EDITS - i))
            high = min(i, shorter + (EDITS - i))
            for shift in range(low, high + 1):
                at = start + place + shift
                yield mix(hasher.span(sums, at, at + size) + (length * (EDITS + 1) + i).astype("uint64"))


# Bigram classes whose parity changes when one byte is replaced: two go, two come.
FLIPS = 4 * EDITS


def parities(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each line, 64 bits with the parities of its counts of bigram classes.

    One edit flips at most four bits, so lines that differ in more than ``FLIPS`` bits
    are further apart than ``EDITS``.
    """
    pair = data[:-1].astype("uint64") * np.uint64(0x9E3779B97F4A7C15) ^ data[1:] * np.uint64(0xD1B54A32D192ED03)
    upto = np.zeros(len(data) + 1, "uint64")
    np.bitwise_xor.accumulate(np.uint64(1) << (mix(pair) >> np.uint64(58)), out=upto[1:len(data)])
    return upto[np.maximum(end - 1, start)] ^ upto[start]


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        for first, _, data, bounds in chunks(batch.column("text")):
            _, start, end, row, number, key = _lines(hasher, data, bounds)
            filled = _filled(data, start, end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[filled] + first)), pa.array(number[filled].astype("int32")),
                 pa.array(key[filled].view("int64")), pa.array(parities(data, start[filled], end[filled]).view("int64"))],
                ["id", "line", "line_id", "trait"])


def _list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        for _, _, data, bounds in chunks(batch.column("text")):
            sums, start, end, _, _, line = _lines(hasher, data, bounds)
            _, once = np.unique(line, return_index=True)
            once = once[((end - start >= SHORTEST_EDITED) & _filled(data, start, end))[once]]
            for key in substring_keys(hasher, sums, start[once], end[once]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view("int64")), pa.array(line[once].view("int64"))], ["key", "id"])


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        for _, _, data, bounds in chunks(batch.column("text")):
            _, start, end, _, _, line = _lines(hasher, data, bounds)
            _, once = np.unique(line, return_index=True)
            once = np.sort(once[(end - start)[once] >= SHORTEST_EDITED])
            sizes = end[once] - start[once]
            cuts = np.concatenate([[0], np.cumsum(sizes)]).astype("int32")
            taken = data[np.repeat(start[once] - cuts[:-1], sizes) + np.arange(cuts[-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[once].view("int64")),
                 pa.BinaryArray.from_buffers(pa.binary(), len(once), [None, pa.py_buffer(cuts), pa.py_buffer(taken)])],
                ["line_id", "line"])


def _bigram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of neighbouring bytes of every line."""
    for batch in batches:
        for i, line in zip(batch.column("line_id"), batch.column("line").to_pylist()):
            data = np.frombuffer(line, "uint8").astype("uint64")
            pairs, n = np.unique(data[:-1] << np.uint64(8) | data[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([i.as_py()]), element_sets(np.zeros(len(n), "int64"), pairs, n, 1)],
                                             ["id", "elements"])


def within_edits(left: list[bytes], right: list[bytes], edits: int = EDITS) -> np.ndarray:
    """Whether each pair of byte strings is at most ``edits`` edits apart.

    Bit d of a state says that left[:i] and right[:i + d - edits] are within e edits;
    one step advances all diagonals of the band, for all pairs at once.
    """
    n = np.array([len(x) for x in left])
    gap = np.array([len(x) for x in right]) - n
    result = np.zeros(len(left), bool)
    live = np.flatnonzero(np.abs(gap) <= edits)
    a = np.frombuffer(b"".join(left), "uint8")
    # Room at both ends, so that the band never leaves its own string by accident of a match.
    b = np.frombuffer(b"".join(bytes(edits) + x + bytes(edits) for x in right) + bytes(edits), "uint8")
    at_a = np.cumsum(n) - n
    width = n + gap + 2 * edits
    at_b = np.cumsum(width) - width
    band = (1 << (2 * edits + 1)) - 1
    states = [np.full(len(live), (1 << (edits + e + 1)) - (1 << edits), "int64") for e in range(edits + 1)]
    i = 0
    while len(live):
        over = n[live] == i
        if over.any():
            target = 1 << (gap[live[over]] + edits)
            result[live[over]] = states[edits][over] & target > 0
        go = ~over & (states[edits] > 0)
        if not go.all():
            live, states = live[go], [s[go] for s in states]
            if not len(live):
                break
        char, place = a[at_a[live] + i], at_b[live] + i
        equal = np.zeros(len(live), "int64")
        for d in range(2 * edits + 1):
            inside = (i + d >= edits) & (i + d - edits < n[live] + gap[live])
            equal |= ((b[place + d] == char) & inside).astype("int64") << d
        before = None
        for e, state in enumerate(states):
            new = state & equal
            if e:
                new |= before | before >> 1 | states[e - 1] << 1 & band
            before, states[e] = state, new
        i += 1
    return result


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = within_edits(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist())
        yield batch.select(["a", "b"]).filter(pa.array(close))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, equal or within two edits.

    Equal lines of any length count, unless they are blank (only ASCII white space); edited
    ones count if both have at least ``SHORTEST_EDITED`` (16) bytes.
    ``docs`` has ``id`` and ``text``; other columns are ignored. Returns (id, line),
    the line's number from 0. Lines linked by chains of matches form a class, and its
    first line, by id and line number, is not returned. Lines are told apart
    by 64-bit hashes. NULL and empty texts have no lines to repeat; rows that repeat
    an id are one document.
    """
    texts = docs.where("id IS NOT NULL AND text IS NOT NULL").select(F.col("id").cast("long").alias("id"), "text")
    lines = stage(texts.mapInArrow(_list_lines, "id long, line int, line_id long, trait long"), "lines")
    shared = Window.partitionBy("key")
    buckets = stage(texts.select("text").mapInArrow(_list_keys, "key long, id long")
                    .withColumn("low", F.min("id").over(shared)).withColumn("high", F.max("id").over(shared))
                    .where("low < high").select("key", "id"), "buckets").distinct()

    def lines_of(ids: DataFrame) -> DataFrame:
        return stage(texts.select("text").mapInArrow(_line_texts, "line_id long, line binary")
                     .join(broadcast_within(ids), "line_id", "left_semi"), "texts").dropDuplicates(["line_id"])

    def verify(pairs: DataFrame) -> DataFrame:
        involved = lines_of(stage(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "ids"))
        both = pairs.join(involved.toDF("a", "line_a"), "a").join(involved.toDF("b", "line_b"), "b")
        return both.mapInArrow(_verify, "a long, b long")

    def traits(ids: DataFrame) -> DataFrame:
        return (lines.select(F.col("line_id").alias("id"), "trait").join(broadcast_within(ids), "id", "left_semi")
                .groupBy("id").agg(F.min("trait").alias("trait"), F.lit(0.0).alias("central")))

    def elements(ids: DataFrame) -> DataFrame:
        """Bigrams, of which one edit takes two and brings two at most."""
        return (lines_of(ids.withColumnRenamed("id", "line_id")).mapInArrow(_bigram_sets, "id long, elements array<long>")
                .withColumn("slack", F.lit(FLIPS / 2)))

    labels = matched_classes(
        buckets, verify, traits, lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= FLIPS, elements)
    first = (lines.groupBy("line_id").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
             .join(labels.withColumnRenamed("node", "line_id"), "line_id", "left"))
    by_class = Window.partitionBy(F.coalesce("component", "line_id"))
    # Only lines that repeat or have a match can lose an occurrence.
    first = stage(first.where("n > 1 OR component IS NOT NULL")
                  .select("line_id", F.min("first").over(by_class).alias("first")), "first")
    return (lines.join(first, "line_id").where(F.struct("id", "line") != F.col("first")).select("id", "line").distinct())


def drop_lines(docs: DataFrame, id_column: str, lines: DataFrame) -> DataFrame:
    """``docs`` with the ``lines`` (id, line) cut from the column ``text``.

    Adds ``removed_lines``, their number. Documents that lose all lines keep an empty text.
    """
    cut = lines.groupBy(F.col("id").alias("_cut_id")).agg(F.collect_set("line").alias("_cut"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_cut", i))
    return (docs.join(cut, F.col(id_column) == F.col("_cut_id"), "left")
            .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.coalesce(F.size("_cut"), F.lit(0))).drop("_cut_id", "_cut"))
