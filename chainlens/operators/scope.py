"""Narrowing fact tables to a wallet, a period and a chain.

One wallet is applied as a literal so the address and time bounds reach the
Parquet scan as pushed filters. Many wallets (a table of report requests) are
applied with joins on the address, the request side broadcast only when its
row count is checked to be small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.periods import start_timestamp

# Largest side, in rows, that a join broadcasts after counting it.
BROADCAST_MAX_ROWS = 2_000_000


def since(df: DataFrame, time_col: str, start: dt.date, date_col: str | None = None) -> DataFrame:
    """Rows whose time is at or after midnight UTC of ``start``.

    With ``date_col`` the same bound is repeated on the date column, which
    prunes date partitions; pass it only when dates are known to be the UTC
    day of their times.
    """
    out = df.where(F.col(time_col) >= F.lit(start_timestamp(start)))
    if date_col:
        out = out.where(F.col(date_col) >= F.lit(start))
    return out


def sent_by(df: DataFrame, wallet: bytes, col: str = "from") -> DataFrame:
    """Rows whose sender column equals ``wallet``."""
    return df.where(F.col(col) == F.lit(wallet))


def involving(df: DataFrame, wallet: bytes, a: str = "from", b: str = "to") -> DataFrame:
    """Rows where ``wallet`` is either party; each row is kept once."""
    w = F.lit(wallet)
    return df.where((F.col(a) == w) | (F.col(b) == w))


def on_chain(df: DataFrame, chain: str = "base") -> DataFrame:
    """Rows of one chain of a multi-chain table (exact, case-sensitive)."""
    return df.where(F.col("blockchain") == chain)


def parties(a: Column, b: Column) -> Column:
    """Distinct non-NULL addresses among two columns, as an array.

    Exploding it gives one row per party, and a row whose parties are equal
    gives one row, not two.
    """
    return F.filter(F.array_distinct(F.array(a, b)), lambda x: x.isNotNull())


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Counting runs a job, so use it for sides that are cheap to count and
    whose size is not bounded by design (a request table); beyond the bound
    the join falls back to a shuffle, where adaptive execution still splits
    skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
