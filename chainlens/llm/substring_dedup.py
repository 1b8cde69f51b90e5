"""Removal of byte strings that repeat across documents.

Sorting every suffix of a corpus is what prefix doubling does: positions are ranked
by a short prefix, then by longer ones, and leave as soon as their rank is theirs
alone. Here only anchors are ranked: of the grams inside any string of ``LENGTH``
bytes the one with the smallest hash, so equal strings hold the same anchor. One shuffle
brings equal grams together. There they are told apart by all bytes their strings cover, then by the
bytes on either side; only where an earlier text goes on alike, but not for all strings of an
anchor, are single strings of ``LENGTH`` bytes compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.staging import stage
from chainlens.llm.textarrays import Hasher, chunks

LENGTH, GRAM = 50, 16
REACH = LENGTH - GRAM + 1  # grams in a string of LENGTH bytes; under 64
SIDE = (LENGTH - GRAM) // 2  # a string goes on at least this far on one side of its anchor
SPANS = "array<struct<start:int,end:int>>"


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """Position of the smallest of every REACH neighbouring hashes, the first of equal ones."""
    low, ahead, width = hashes, np.zeros(len(hashes), "uint8"), 1
    while width < REACH:
        step = min(width, REACH - width)
        stay = low[:-step] <= low[step:]
        ahead = np.where(stay, ahead[:-step], ahead[step:] + np.uint8(step))
        low = np.minimum(low[:-step], low[step:])
        width += step
    return np.arange(len(low)) + ahead


def anchors(hasher: Hasher, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (row, first start, last start, anchor) and the hashes of the
    anchor, of all bytes of the run, and of the SIDE bytes before and after the anchor."""
    if len(data) < LENGTH:
        return (np.zeros(0, "int64"),) * 4 + (np.zeros(0, "uint64"),) * 4
    sums = hasher.sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hasher.span(sums, at, at + GRAM)
    place = _smallest(grams)
    # The strings of a text start before its last LENGTH - 1 bytes.
    edge = np.zeros(len(place) + 1, "int32")
    np.add.at(edge, np.minimum(bounds[:-1], len(place)), 1)
    np.add.at(edge, np.minimum(np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1), len(place)), -1)
    start = np.flatnonzero(np.cumsum(edge[:-1]))
    place = place[start]
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = start[np.append(first[1:], len(start)) - 1] if len(start) else start
    first, place = start[first], place[first]
    row = np.searchsorted(bounds, first, "right") - 1
    return (row, first, last, place, grams[place], hasher.span(sums, first, last + LENGTH),
            hasher.span(sums, np.maximum(place - SIDE, bounds[row]), place),
            hasher.span(sums, place + GRAM, np.minimum(place + GRAM + SIDE, bounds[row + 1])))


# An anchor travels as few bytes as possible: ``origin`` holds 12 bits of the hashes of either
# side, the way from the first start to the anchor (6 bits) and the variant of its text; ``place`` the first start, the further starts (6 bits) and 27 bits
# of the hash of all bytes.
ANCHORS = "id long, origin long, gram long, place long"
PLACE = {"start": "CAST(shiftrightunsigned(place, 33) AS int)", "more": "CAST(shiftright(place, 27) & 63 AS int)",
         "unit": f"place & {(1 << 33) - 1}"}
ORIGIN = {"variant": "CAST(origin & 32767 AS short)", "before": "shiftrightunsigned(origin, 52)",
          "after": "shiftrightunsigned(origin, 40) & 4095",
          "ahead": "CAST(shiftright(origin, 34) & 63 AS int)"}


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        variant = batch.column("variant").to_numpy().astype("uint64")
        for begin, _, data, bounds in chunks(batch.column("text")):
            row, first, last, at, gram, unit, before, after = anchors(hasher, data, bounds)
            origin = (before >> np.uint64(52) << np.uint64(52) | after >> np.uint64(52) << np.uint64(40)
                      | (at - first).astype("uint64") << np.uint64(34) | variant[row + begin])
            place = ((first - bounds[row]) << 33 | (last - first) << 27).astype("uint64") | unit >> np.uint64(37)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row + begin)), *(pa.array(x.view("int64")) for x in (origin, gram, place))],
                ["id", "origin", "gram", "place"])


def _ranges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last start of every range of a column of lists."""
    column = column.fill_null([]) if column.null_count else column
    sizes = column.value_lengths().to_numpy()
    flat = column.flatten()
    return np.repeat(np.arange(len(column)), sizes), flat.field("start").to_numpy(), flat.field("last").to_numpy()


def _list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every string of LENGTH bytes that starts in the given ranges."""
    hasher = Hasher()
    for batch in batches:
        row, first, last = _ranges(batch.column("ranges"))
        for begin, end, data, bounds in chunks(batch.column("text")):
            own = (row >= begin) & (row < end)
            sizes = (last - first + 1)[own]
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start, owner = np.repeat(first[own], sizes) + offset, np.repeat(row[own], sizes)
            at = start + bounds[owner - begin]
            key = hasher.span(hasher.sums(data), at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), batch.column("variant").take(pa.array(owner)),
                 pa.array(start.astype("int32")), pa.array(key.view("int64"))], ["id", "variant", "start", "key"])


def _earliest(*key: str) -> Column:
    """The smallest id among the rows with the same key."""
    return F.min("id").over(Window.partitionBy(*key))


def _compared(anchors: DataFrame) -> DataFrame:
    """The ranges of strings that repeat an earlier text, and those that have to be looked at one by one.

    Returns (id, variant, start, last, repeats). All comparisons happen among equal grams, so the
    anchors are shuffled once.
    """
    by_gram = Window.partitionBy("gram")
    rows = (anchors.withColumn("earliest", F.min("id").over(by_gram)).withColumn("latest", F.max("id").over(by_gram))
            .where("earliest < latest").drop("earliest", "latest")
            .withColumns({name: F.expr(sql) for name, sql in (PLACE | ORIGIN).items()}).drop("place", "origin")
            .withColumn("repeats", _earliest("gram", "unit") < F.col("id")))
    for side in ("before", "after"):
        # Strings that go on alike here may repeat one by one, and their first text has to be there to compare.
        rows = (rows.withColumn("open", ~F.col("repeats") & (_earliest("gram", side) < F.col("id")))
                .withColumn(f"open_{side}", F.max("open").over(Window.partitionBy("gram", side))).drop("open", side))
    # Where only one side goes on alike, strings that lie mostly on the other can't repeat.
    middle, last = F.col("start") + F.col("ahead") - SIDE, F.col("start") + F.col("more")
    return rows.where("repeats OR open_before OR open_after").select(
        "id", "variant", F.when(F.expr("repeats OR open_before"), F.col("start")).otherwise(F.greatest("start", middle)).alias("start"),
        F.when(F.expr("repeats OR open_after"), last).otherwise(F.least(last, middle)).alias("last"), "repeats").where("start <= last")


def _cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
    row, first, last = _ranges(ranges)
    kept, spans = [], []
    cuts = np.searchsorted(row, np.arange(len(text) + 1))
    for i, t in enumerate(text.cast(pa.binary()).to_pylist()):
        if t is None:
            kept.append(None)
            spans.append(None)
            continue
        edge = np.zeros(len(t) + 1, "int32")
        np.add.at(edge, first[cuts[i]:cuts[i + 1]], 1)
        np.add.at(edge, last[cuts[i]:cuts[i + 1]] + LENGTH, -1)
        gone = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
        ends = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        spans.append([{"start": a, "end": b} for a, b in itertools.batched(ends, 2)])
        kept.append(np.frombuffer(t, "uint8")[~gone[1:-1]].tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["kept", "spans"])


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a string of 50 bytes that also starts in an earlier document.

    ``docs`` has ``id`` and ``text``; other columns are ignored. Texts are their UTF-8
    bytes, NULL is empty, and earlier means a smaller id. Returns one row per input row:
    (id, n_bytes, kept, spans), with the remaining bytes and the removed runs
    as [start, end). Matches are judged on the input, never cross documents, and overlap freely.
    Rows without an id lose nothing and cause no loss. Strings are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("id").cast("long").alias("id"), text.alias("text"),
                        # tells apart different texts under one id
                        F.pmod(F.xxhash64(text), F.lit(32_768)).cast("short").alias("variant"))
    known = texts.where("id IS NOT NULL")
    found = stage(_compared(known.mapInArrow(_list_anchors, ANCHORS)), "anchors")

    owner = ["id", "variant"]
    ranges = F.collect_list(F.struct("start", "last")).alias("ranges")
    asked = found.where("NOT repeats").groupBy(owner).agg(ranges)
    strings = (known.join(asked, owner).select("id", "variant", "text", "ranges")
               .mapInArrow(_list_strings, "id long, variant short, start int, key long"))
    strings = stage(strings.withColumn("earliest", _earliest("key")).where("earliest < id"), "strings")

    removed = (found.where("repeats").select(*owner, "start", "last")
               .unionByName(strings.select(*owner, "start", F.col("start").alias("last"))).groupBy(owner).agg(ranges))
    joined = texts.join(removed, owner, "left")
    affected: Column = F.when(F.col("ranges").isNotNull(), F.col("text"))
    cut_spans = F.arrow_udf(_cut, f"struct<kept:binary,spans:{SPANS}>")
    cut = joined.select("id", "text", cut_spans(affected, F.col("ranges")).alias("cut"))
    return cut.select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                      F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"),
                      F.coalesce("cut.spans", F.array().cast(SPANS)).alias("spans"))
