"""Near-duplicate texts by weighted MinHash over their word shingles.

A text is the multiset of its five-word shingles. Each shingle drives Poisson
processes over its weight axis, which is cut into intervals of doubling length;
points above the shingle's count are discarded. The earliest point that lands in
a register is kept, and two texts agree in a register with a probability equal to
their weighted Jaccard similarity (BagMinHash; Ertl, KDD 2018). Equal bands of
registers make candidates, which are verified on the multisets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.links import matched_classes
from chainlens.llm.staging import broadcast_within, stage
from chainlens.llm.textarrays import Hasher, chunks, element_sets, mix, shingles

WIDTH = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 6  # a pair at 0.8 is missed with probability 0.0007, at 0.9 with 1e-8
REGISTERS = BANDS * BAND_SIZE


def _earliest(row: np.ndarray, key: np.ndarray, count: np.ndarray, horizon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Registers of all rows, from the points before each row's ``horizon``.

    Returns the arrival times and the identities of the earliest points.
    """
    slots = len(horizon) * REGISTERS
    times, marks = np.full(slots, np.inf), np.zeros(slots, "uint64")
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    low, width = 0, 1
    while len(row):
        # One process for the weights in [low, low + width), for shingles that reach it.
        who = np.arange(len(row))
        state = mix(key + np.uint64(low))
        time = np.zeros(len(row))
        while len(who):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / (REGISTERS * width)
            alive = time < horizon[row[who]]
            who, state, time = who[alive], state[alive], time[alive]
            draw = mix(state ^ np.uint64(0xD1B54A32D192ED03))
            register = ((draw >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
            weight = low + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(width)) >> np.uint64(32)).astype("int64")
            held = weight < count[who]
            found.append(((row[who] * REGISTERS + register.astype("int64"))[held], time[held], state[held]))
        low, width = low + width, max(1, low + width)
        more = count > low
        row, key, count = row[more], key[more], count[more]
    if found:
        slot, time, state = map(np.concatenate, zip(*found))
        np.minimum.at(times, slot, time)
        first = time == times[slot]
        marks[slot[first]] = state[first]
    return times.reshape(-1, REGISTERS), marks.reshape(-1, REGISTERS)


def signatures(row: np.ndarray, key: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """BagMinHash signatures, one line per row; rows without shingles get zeros."""
    total = np.bincount(row, count, minlength=rows)
    marks = np.zeros((rows, REGISTERS), "uint64")
    todo = np.flatnonzero(total > 0)
    reach = np.log(REGISTERS) + 5  # leaves a register of one row in 150 empty
    while len(todo):
        place = np.full(rows, -1)
        place[todo] = np.arange(len(todo))
        own = place[row] >= 0
        times, got = _earliest(place[row[own]], key[own], count[own], reach / total[todo])
        full = np.isfinite(times).all(1)
        marks[todo[full]] = got[full]
        todo, reach = todo[~full], reach * 2
    return marks


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    salts = mix(np.arange(1, BANDS + 1, dtype="uint64"))
    for batch in batches:
        for first, end, data, bounds in chunks(batch.column("text")):
            row, key, count = shingles(hasher, data, bounds, WIDTH)
            marks = signatures(row, key, count, end - first)
            keys = np.zeros((end - first, BANDS), "uint64")
            for i in range(BAND_SIZE):
                keys = mix(keys + marks[:, i::BAND_SIZE])
            keys = np.where(marks.any(1)[:, None], mix(keys ^ salts), np.uint64(0))
            offsets = np.arange(0, keys.size + 1, BANDS, dtype="int32")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, end - first), batch.column("copy_key").slice(first, end - first),
                 pa.ListArray.from_arrays(offsets, keys.ravel().view("int64")),
                 pa.array(np.bincount(row, count, minlength=end - first).astype("int64"))],
                ["id", "copy_key", "bands", "size"])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        for first, _, data, bounds in chunks(batch.column("text")):
            row, key, count = shingles(hasher, data, bounds, WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row + first)), pa.array(key.view("int64")), pa.array(count)],
                ["id", "shingle", "n"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        for first, end, data, bounds in chunks(batch.column("text")):
            sets = element_sets(*shingles(hasher, data, bounds, WIDTH), end - first)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, end - first), sets], ["id", "elements"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the two texts of every pair."""
    hasher = Hasher()
    for batch in batches:
        n = len(batch)
        both = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).take(
            pa.array(np.arange(2 * n).reshape(2, n).T.ravel()))  # the texts of a pair side by side
        shared, total = np.zeros(n), np.zeros(n)
        for first, _, data, bounds in chunks(both, step=2):
            row, key, count = shingles(hasher, data, bounds, WIDTH)
            pair = (row + first) // 2
            total += np.bincount(pair, count, minlength=n)
            order = np.lexsort((key, pair))
            pair, key, count = pair[order], key[order], count[order]
            same = (pair[1:] == pair[:-1]) & (key[1:] == key[:-1])
            shared += np.bincount(pair[1:][same], np.minimum(count[1:], count[:-1])[same], minlength=n)
        similarity = np.divide(shared, total - shared, out=np.zeros(n), where=total > shared)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(similarity)], ["a", "b", "similarity"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every document among its near copies.

    ``docs`` has ``id`` (a whole number) and ``text``; other columns are ignored.
    Returns one row per id: (id, class_id), where a class holds all documents linked
    by chains of texts that are equal or share five-word shingles with a
    similarity of 0.8 or more, and class_id is its smallest id. NULL texts
    are empty; texts without words match only equal ones. Rows that repeat an id are one
    document. An empty table gives an empty result.
    """
    texts = docs.where("id IS NOT NULL").select(
        F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stage(texts.withColumn("copy_key", F.unhex(F.md5("text"))).mapInArrow(
        _sign, "id long, copy_key binary, bands array<long>, size long"), "signed")
    copies = stage(signed.groupBy("copy_key").agg(F.min("id").alias("first_id")), "copies")
    buckets = (signed.join(copies.select(F.col("first_id").alias("id")), "id", "left_semi")
               .select("id", F.explode("bands").alias("key")).where("key != 0"))

    def verify(pairs: DataFrame) -> DataFrame:
        ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
        involved = stage(texts.join(broadcast_within(ids), "id", "left_semi"), "texts").dropDuplicates(["id"])
        both = (pairs.join(involved.toDF("a", "text_a"), "a").join(involved.toDF("b", "text_b"), "b"))
        return (both.mapInArrow(_overlaps, "a long, b long, similarity double")
                .where(F.col("similarity") >= SIMILARITY).select("a", "b"))

    def traits(ids: DataFrame) -> DataFrame:
        """Size and number of shingles that other open texts have too.

        A text with more than a fifth of shingles of its own is not similar to any.
        """
        involved = texts.join(broadcast_within(ids), "id", "left_semi").mapInArrow(
            _list_shingles, "id long, shingle long, n long")
        own = (involved.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("other"), F.max("n").alias("n"))
               .where("id = other").groupBy("id").agg(F.sum("n").alias("own")))
        # Different texts under one id count together, so that neither is ruled out by the other.
        sizes = signed.join(broadcast_within(ids), "id", "left_semi").groupBy("id").agg(
            F.min("size").alias("size"), F.sum("size").alias("total"))
        shared = F.col("total") - F.coalesce("own", F.lit(0))
        return (sizes.join(own, "id", "left").where(shared >= SIMILARITY * F.col("size"))
                .select("id", F.struct("size", shared.alias("shared")).alias("trait"),
                        (shared / F.col("total")).alias("central")))

    def possible(a: Column, b: Column) -> Column:
        most = F.least(a["shared"], b["shared"])
        return most >= SIMILARITY * (a["size"] + b["size"] - most)

    def elements(ids: DataFrame) -> DataFrame:
        """Shingles; those of similar texts differ in a ninth of both sizes at most."""
        sets = (texts.join(broadcast_within(ids), "id", "left_semi").dropDuplicates(["id"])
                .mapInArrow(_shingle_sets, "id long, elements array<long>"))
        # Different texts under one id have no common size, so they may match anything.
        unclear = (signed.join(broadcast_within(ids), "id", "left_semi").groupBy("id")
                   .agg((F.min("copy_key") != F.max("copy_key")).alias("unclear")))
        slack = F.size("elements") * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
        return sets.join(unclear, "id").select("id", "elements", F.when(~F.col("unclear"), slack).alias("slack"))

    labels = matched_classes(buckets, verify, traits, possible, elements)
    first = signed.select("id", "copy_key").join(copies, "copy_key").select("id", "first_id")
    classed = first.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
    return classed.groupBy("id").agg(F.min(F.coalesce("component", "first_id")).alias("class_id"))


def drop_near_copies(docs: DataFrame, id_column: str) -> DataFrame:
    """``docs`` (with a column ``text``) with the first document of every class of near copies.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    classes = stage(near_duplicates(docs.select(F.col(id_column).alias("id"), "text")), "classes")
    copies = classes.where("id != class_id").select(F.col("id").alias(id_column))
    kept = docs.join(broadcast_within(copies), id_column, "left_anti").select(docs.columns)
    repeated = stage(docs.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1")
                     .select(id_column), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_within(repeated)
    return (kept.join(repeated, id_column, "left_anti").select(docs.columns)
            .unionByName(kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column])))
