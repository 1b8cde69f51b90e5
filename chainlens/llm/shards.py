"""Shards of nearly equal size, cut from sampled splitters.

Records are ordered by a hash of their group (for texts: the text itself, so
copies lie side by side). A size-weighted sample of those keys gives quantile
boundaries that cut the order into many ranges of similar volume. The volume of
every range is then measured, ranges that hold too much (one hot group) are
subdivided, and exact running sums inside the ranges place every record. All
steps are DataFrame functions, and no task ever holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.staging import stage


def _unit(*cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a row's own values."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 20)) / F.lit(float(1 << 20))


def _splitters(keyed: DataFrame, total: int, ranges: int, samples: int) -> list[int]:
    """Quantile boundaries of the keys, each record weighted by its size.

    A record of size s appears s / interval times in the sample on average, so
    the sample holds about ``samples`` keys however large the table is.
    """
    copies = F.floor(F.col("size") / F.lit(total / samples) + _unit(F.col("id"), F.lit("sample")))
    drawn = keyed.select("key", copies.alias("copies")).where("copies > 0")
    steps = ", ".join(str(i / ranges) for i in range(1, ranges))
    found = drawn.agg(F.expr(f"percentile(key, array({steps}), copies)").alias("q")).first().q or []
    cuts = [int(q // 1) for q in found]
    # A boundary that repeats marks a key heavier than a range: it gets one of its own.
    heavy = {a + 1 for a, b in zip(cuts, cuts[1:]) if a == b}
    return sorted(set(cuts) | heavy)


def _range_of(key: Column, cuts: list[int]) -> Column:
    """The number of boundaries at or below ``key``, found in two short steps."""
    width = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    heads = F.array(*[F.lit(b[0]) for b in blocks])
    tails = F.array(*[F.array(*[F.lit(c) for c in b]) for b in blocks])
    block = F.size(F.filter(heads, lambda c: c <= key))
    inside = F.size(F.filter(F.element_at(tails, F.greatest(block, F.lit(1))), lambda c: c <= key))
    return F.when(block == 0, F.lit(0)).otherwise((block - 1) * width + inside).cast("int")


def assign_shards(records: DataFrame, shards: int, carry: tuple[str, ...] = (),
                  ranges_per_shard: int = 16, samples_per_range: int = 64,
                  keep_together: float = 0.02) -> DataFrame:
    """Give every record a shard from 0 and a gapless slot inside it.

    ``records`` has ``id``, ``group`` (any type) and ``size`` (a positive
    whole number). Returns (id, size, shard, slot) and the columns named in
    ``carry``, one row per input row; other columns are ignored. Shard volumes differ by at most the largest record
    or ``keep_together`` of a shard, whichever is more: a group of records up to
    that volume stays in one shard, a larger one is split where needed. NULL
    groups form one group. Repeated rows are records of their own, and rows equal
    in id and group take their slots in any order. An empty table gives an empty
    result.
    """
    keyed = stage(records.select(
        "id", F.col("size").cast("long").alias("size"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
        F.shiftright(F.xxhash64("group"), 11).alias("key")), "keyed")
    carried = [F.col("carried")[c].alias(c) for c in carry]
    total = keyed.agg(F.sum("size")).first()[0]
    if not total:
        return keyed.select("id", "size", *carried, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = shards * ranges_per_shard
    cuts = _splitters(keyed, total, ranges, ranges * samples_per_range)
    ranged = keyed.withColumn("range", _range_of(F.col("key"), cuts) if cuts else F.lit(0))

    volumes = {r.range: r.volume for r in
               ranged.groupBy("range").agg(F.sum("size").alias("volume")).collect()}
    fair = total / ranges
    parts = [max(1, round(volumes.get(i, 0) / fair)) for i in range(len(cuts) + 1)]
    cell_of_range = [sum(parts[:i]) for i in range(len(parts))]
    part = F.floor(_unit(F.col("id"), F.lit("part"))
                   * F.element_at(F.array(*map(F.lit, parts)), F.col("range") + 1))
    celled = ranged.select("id", "size", "key", "carried", (
        F.element_at(F.array(*map(F.lit, cell_of_range)), F.col("range") + 1) + part
    ).cast("int").alias("cell"))

    # One row per cell: at most a few times the number of ranges.
    before_cell = (celled.groupBy("cell").agg(F.sum("size").alias("volume"))
                   .withColumn("ahead", F.sum("volume").over(Window.orderBy("cell")) - F.col("volume"))
                   .select("cell", "ahead"))
    in_order = Window.partitionBy("cell").orderBy("key", "id")
    group = Window.partitionBy("cell", "key")
    start = F.col("ahead") + F.col("upto") - F.col("size")
    placed = (celled.withColumn("upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("group_size", F.sum("size").over(group))
              .withColumn("group_end", F.max("upto").over(group))
              .join(F.broadcast(before_cell), "cell"))
    middle = F.when(F.col("group_size") <= keep_together * total / shards,
                    F.col("ahead") + F.col("group_end") - F.col("group_size") / 2
                    ).otherwise(start + F.col("size") / 2)
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(total))).cast("int")
    placed = stage(placed.select("id", "size", "key", "carried", "cell", shard.alias("shard")), "placed")

    before = (placed.groupBy("cell", "shard").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("first_slot", F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n"))
              .select("cell", "shard", "first_slot"))
    number = F.row_number().over(Window.partitionBy("cell", "shard").orderBy("key", "id"))
    return (placed.withColumn("number", number).join(F.broadcast(before), ["cell", "shard"])
            .select("id", "size", *carried, "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot")))


def write_shards(records: DataFrame, id_column: str, assigned: DataFrame, path: str) -> None:
    """Write ``records`` as one folder per shard, rows in slot order.

    ``assigned`` is the result of :func:`assign_shards` for the same, unique ids.
    """
    rows = records.join(assigned.select(F.col("id").alias(id_column), "shard", "slot"), id_column)
    (rows.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
