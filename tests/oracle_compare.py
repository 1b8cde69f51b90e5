"""Compare a Spark job's result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("transactions", "traces", "erc20_transfers", "erc721_transfers", "erc1155_single",
          "erc1155_batch", "nft_trades", "prices", "erc20_tokens", "nft_collections",
          "report_requests", "erc20_opening_balances")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str):
    """Return a description of differences, or '' when both agree as multisets."""
    cols, expected = duck(tables_dir, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} duckdb {cols}"
    got = Counter(rows_of(df))
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    if got == want:
        return ""
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return (f"{sum(got.values())} rows vs {sum(want.values())}; only in spark {extra}; "
            f"only in duckdb {missing}")
