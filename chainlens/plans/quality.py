"""Data checks that explain surprising report rows.

Each check names the dirty input it looks for: dates off their UTC day,
exact repeated rows, trades without a transaction or a usable price, price
minutes quoted twice, token symbols shared by several contracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.scope import on_chain
from chainlens.operators.trades import weth_minute_prices
from chainlens.sources.tables import TIME_COLUMNS

RAW_TABLES = ("transactions", "traces", "erc20_transfers", "erc721_transfers", "erc1155_single",
              "erc1155_batch", "nft_trades", "prices", "erc20_tokens", "nft_collections")


def date_consistency(tables) -> DataFrame:
    """Per fact table: rows, and rows whose date is not the UTC day of their time."""
    parts = []
    for name, (tcol, dcol) in TIME_COLUMNS.items():
        df = tables.table(name)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.to_date(tcol) != F.col(dcol), 1)).alias("mismatched")).select(F.lit(name).alias("table_name"), "rows", "mismatched"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_event_rows(tables) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL) and repeats."""
    parts = []
    for name in RAW_TABLES:
        df = tables.table(name)
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                             "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def orphan_trades(tables) -> DataFrame:
    """Base trades whose transaction is missing from transactions."""
    trades = on_chain(tables.nft_trades)
    return trades.join(tables.transactions.select(F.col("hash").alias("tx_hash")), "tx_hash",
                       "left_anti").select("tx_hash", "sub_tx_trade_id", "block_time",
                                           "seller", "buyer")


def missing_price_trades(tables) -> DataFrame:
    """Base trades the ledger cannot value in ETH, with the reason."""
    quotes = weth_minute_prices(tables.prices).groupBy("price_minute").agg(
        F.max((F.col("eth_usd_price") != 0).cast("int")).alias("__usable"))
    trades = on_chain(tables.nft_trades).withColumn(
        "__minute", F.date_trunc("minute", F.col("block_time")))
    joined = trades.join(quotes, F.col("__minute") == F.col("price_minute"), "left")
    reason = (F.when(F.col("price_minute").isNull(), "no_price")
              .when(F.col("__usable") == 0, "zero_price")
              .when(F.col("amount_usd").isNull(), "no_usd"))
    return joined.select("tx_hash", "sub_tx_trade_id", "block_time", reason.alias("reason")) \
                 .where(F.col("reason").isNotNull())


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """(chain, symbol, minute) keys carried by two or more price rows."""
    return (prices.groupBy("blockchain", "symbol", "minute").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.countDistinct("contract_address").alias("contracts"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .where(F.col("price_rows") >= 2))


def ambiguous_symbols(tables) -> DataFrame:
    """Symbols shared by several contracts on one chain (tokens and prices together)."""
    keys = ["blockchain", "symbol", "contract_address"]
    seen = tables.erc20_tokens.select(*keys).unionByName(tables.prices.select(*keys)).distinct()
    listed = tables.erc20_tokens.select("blockchain", "contract_address").distinct() \
        .withColumn("__listed", F.lit(1))
    flagged = seen.join(listed, ["blockchain", "contract_address"], "left")
    return (flagged.groupBy("blockchain", "symbol").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("__listed").alias("listed_contracts"))
        .where(F.col("contracts") >= 2))


def price_coverage_daily(prices: DataFrame) -> DataFrame:
    """Per day between the first and last base WETH quote: minutes with a
    usable price, minutes with only zero prices, minutes quoted twice and
    minutes without a quote. Days without quotes are included."""
    minutes = weth_minute_prices(prices).groupBy("price_minute").agg(
        F.max((F.col("eth_usd_price") > 0).cast("int")).alias("__pos"),
        F.count(F.lit(1)).alias("__rows"))
    daily = minutes.groupBy(F.to_date("price_minute").alias("day")).agg(
        F.sum("__pos").cast("long").alias("priced_minutes"),
        F.sum(1 - F.col("__pos")).cast("long").alias("zero_minutes"),
        F.sum(F.when(F.col("__rows") >= 2, 1).otherwise(0)).cast("long").alias("multi_row_minutes"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(daily, "day", "left")
    zero = F.lit(0).cast("long")
    priced = F.coalesce(F.col("priced_minutes"), zero)
    zeros = F.coalesce(F.col("zero_minutes"), zero)
    return out.select("day", priced.alias("priced_minutes"), zeros.alias("zero_minutes"),
                      F.coalesce(F.col("multi_row_minutes"), zero).alias("multi_row_minutes"),
                      (F.lit(1440) - priced - zeros).cast("long").alias("missing_minutes"))
