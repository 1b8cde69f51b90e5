"""Packing of documents into training sequences of several permitted lengths.

Variable-capacity best fit, longest piece first: a piece goes to the open
sequence it leaves with the least room; where none has room, the sequence length
with the least cost per token it can still be filled with is opened. At the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.staging import stage

PACKED_SCHEMA = "id long, start long, length long, sequence_id long, position long, capacity long"


def byte_tokens(text: Column) -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sequence_cost(capacity: int) -> float:
    """Relative cost of one training sequence: linear layers plus attention."""
    return capacity * (1 + capacity / 65_536)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, position in the bin and final bin capacity of every piece.

    No length may exceed the largest capacity. Equal lengths keep their order.
    """
    costs = {c: sequence_cost(c) for c in sorted(capacities)}
    by_room: list[list[int]] = [[] for _ in range(max(capacities) + 1)]
    rooms = 0  # bit r is set while an open bin has r tokens of room
    left = int(lengths.sum())
    bins, at, used = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64"), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in costs if c >= n), key=lambda c: costs[c] / max(1, min(c, left)))
            chosen = len(used)
            used.append(0)
        bins[i], at[i] = chosen, used[chosen]
        used[chosen] += n
        left -= n
        by_room[room - n].append(chosen)
        rooms |= 1 << (room - n)
    sizes = np.array(sorted(capacities))
    return bins, at, sizes[np.searchsorted(sizes, np.array(used, "int64"))][bins]


def pack(records: DataFrame, capacities: tuple[int, ...] = (2048, 4096, 8192),
         group_tokens: int = 32_000_000, group_pieces: int = 200_000) -> DataFrame:
    """Place every record of ``records`` (``id``, ``length``) into sequences.

    Returns one row per piece: (id, start, length, sequence_id, position,
    capacity), where ``start`` is the piece's offset in its record. Records longer
    than the largest capacity are cut into full pieces and a rest, so all tokens
    are kept. NULL and negative lengths count as 0; such records take a place but
    no room. Repeated rows are packed once each. Pieces are dealt evenly to groups
    of about ``group_tokens`` tokens, which are packed independently, so memory
    is bounded and only lengths are shuffled.
    """
    longest = max(capacities)
    length = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = stage(records.select(F.col("id").cast("long").alias("id"), length.alias("total"))
                   .select("id", "total", F.explode(starts).alias("start"))
                   .select("id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length")),
                   "pieces")
    size = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(1, -(-size[0] // group_tokens), -(-size[1] // group_pieces))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "start"], ascending=[False, True, True])
        bins, at, capacity = best_fit(rows["length"].to_numpy(), capacities)
        return rows[["id", "start", "length"]].assign(
            sequence_id=rows["part"].to_numpy() << 32 | bins, position=at, capacity=capacity)

    dealt = pieces.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("long"))
    return dealt.groupBy("part").applyInPandas(pack_group, PACKED_SCHEMA)
