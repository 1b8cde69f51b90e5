"""Streaming and merge jobs that keep per-wallet daily tables current.

The sources are the raw table files read as streams in file order (a few
micro-batches for all files there are, or as many files each as the caller says). Rows may arrive days late and may be
re-delivered; late rows still count, because no watermark drops anything:
each micro-batch re-aggregates the days it touched from the stored events
(see :mod:`chainlens.streaming.daily_store`). Progress lives in the stream's
checkpoint folder, so a stopped job resumes where it left off and reaches
the same final table.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.fees import fee_wei
from chainlens.operators.scope import on_chain, parties
from chainlens.operators.trades import (
    usd_to_eth, weth_minute_prices, with_currency, with_minute_price)
from chainlens.sources.tables import SCHEMAS
from chainlens.streaming.daily_store import (
    DailySpec, apply_batch, current, files_per_batch as share_of_backlog, path_exists)

_WALLET_DAY = [T.StructField("wallet", T.BinaryType()), T.StructField("day", T.DateType())]


def gas_spec() -> DailySpec:
    """Per sender and day: distinct transactions and their exact fee sum."""
    def events(batch: DataFrame) -> DataFrame:
        return batch.select("hash", F.col("from").alias("wallet"),
                            F.to_date("block_time").alias("day"),
                            fee_wei(F.col("gas_used"), F.col("gas_price")).alias("fee_wei"))
    return DailySpec(
        events, ["hash"], ["wallet", "day"],
        lambda: [F.count(F.lit(1)).alias("tx_count"), F.sum("fee_wei").alias("fee_wei")],
        T.StructType(_WALLET_DAY + [T.StructField("tx_count", T.LongType()),
                                    T.StructField("fee_wei", T.DecimalType(38, 0))]))


def outflow_spec() -> DailySpec:
    """Per sender and day: distinct outbound ERC-721 and single ERC-1155 events."""
    def events(batch: DataFrame) -> DataFrame:
        return batch.select("src", "evt_tx_hash", "evt_index", F.col("from").alias("wallet"),
                            F.to_date("evt_block_time").alias("day"))
    return DailySpec(
        events, ["src", "evt_tx_hash", "evt_index"], ["wallet", "day"],
        lambda: [F.count(F.lit(1)).alias("nfts_out")],
        T.StructType(_WALLET_DAY + [T.StructField("nfts_out", T.LongType())]))


def activity_spec() -> DailySpec:
    """Per address, day and kind: distinct events where it is sender or recipient."""
    def events(batch: DataFrame) -> DataFrame:
        return batch.select("src", "kind", "k1", "k2", F.to_date("time").alias("day"),
                            F.explode(parties(F.col("from"), F.col("to"))).alias("wallet"))
    return DailySpec(
        events, ["src", "k1", "k2", "wallet"], ["wallet", "day", "kind"],
        lambda: [F.count(F.lit(1)).alias("events")],
        T.StructType(_WALLET_DAY + [T.StructField("kind", T.StringType()),
                                    T.StructField("events", T.LongType())]))


def token_flow_spec() -> DailySpec:
    """Per wallet, token and day: distinct ERC-20 transfer legs in and out.

    Each transfer is two legs, ``in`` for the recipient and ``out`` for the
    sender, so a self-transfer keeps both and nets to zero.
    """
    units = T.DecimalType(38, 0)

    def events(batch: DataFrame) -> DataFrame:
        value = F.col("value").cast(units)
        legs = F.array(F.struct(F.lit("in").alias("leg"), F.col("to").alias("wallet")),
                       F.struct(F.lit("out").alias("leg"), F.col("from").alias("wallet")))
        return (batch.select("evt_tx_hash", "evt_index", "contract_address",
                             F.to_date("evt_block_time").alias("day"), value.alias("value"),
                             F.inline(legs))
                .where(F.col("wallet").isNotNull()))

    def aggregates() -> list:
        is_in = F.col("leg") == "in"
        amount_in = F.try_sum(F.when(is_in, F.col("value")).otherwise(F.lit(0).cast(units)))
        amount_out = F.try_sum(F.when(~is_in, F.col("value")).otherwise(F.lit(0).cast(units)))
        return [F.sum(F.when(is_in, 1).otherwise(0)).cast("long").alias("transfers_in"),
                F.sum(F.when(is_in, 0).otherwise(1)).cast("long").alias("transfers_out"),
                amount_in.alias("amount_in"), amount_out.alias("amount_out"),
                F.try_subtract(amount_in, amount_out).cast(units).alias("net_amount")]

    return DailySpec(
        events, ["evt_tx_hash", "evt_index", "leg"], ["wallet", "contract_address", "day"],
        aggregates,
        T.StructType([T.StructField("wallet", T.BinaryType()),
                      T.StructField("contract_address", T.BinaryType()),
                      T.StructField("day", T.DateType()),
                      T.StructField("transfers_in", T.LongType()),
                      T.StructField("transfers_out", T.LongType()),
                      T.StructField("amount_in", units), T.StructField("amount_out", units),
                      T.StructField("net_amount", units)]))


def read_stream(spark: SparkSession, path: str, name: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the raw files of table ``name`` at ``path`` in file order.

    ``path`` is a folder of Parquet files, or one Parquet file, which is
    streamed as the only match of its folder. Without ``files_per_batch`` the files
    there are make a few micro-batches.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_batch or share_of_backlog(spark, path)))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).parquet(
            hpath.getParent().toString())
    return reader.parquet(path)


def run_daily_stream(source: DataFrame, store: str, spec: DailySpec) -> DataFrame:
    """Process everything available in ``source`` into the store and return
    the current table. Restarting with the same ``store`` resumes from its
    checkpoint."""
    query = (source.writeStream
             .foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, store, spec))
             .option("checkpointLocation", f"{store}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current(source.sparkSession, store, spec)


def stream_daily_gas(spark: SparkSession, transactions_path: str, store: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Per-wallet daily gas kept current from streamed transaction files."""
    return run_daily_stream(read_stream(spark, transactions_path, "transactions",
                                        files_per_batch), store, gas_spec())


def stream_nft_outflow(spark: SparkSession, erc721_path: str, erc1155_single_path: str,
                       store: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-address daily outbound NFT transfers kept current from two streams."""
    cols = ["evt_tx_hash", "evt_index", "from", "evt_block_time"]
    a = read_stream(spark, erc721_path, "erc721_transfers", files_per_batch).select(
        F.lit("erc721_transfers").alias("src"), *cols)
    b = read_stream(spark, erc1155_single_path, "erc1155_single", files_per_batch).select(
        F.lit("erc1155_single").alias("src"), *cols)
    return run_daily_stream(a.unionByName(b), store, outflow_spec())


def stream_token_flows(spark: SparkSession, erc20_path: str, store: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per-wallet daily ERC-20 flows kept current from streamed transfer files.

    The result equals the batch table of
    :func:`chainlens.plans.holdings.token_flows_by_wallet` over every file
    seen so far, whatever order the files came in and however often a row
    was delivered.
    """
    return run_daily_stream(read_stream(spark, erc20_path, "erc20_transfers", files_per_batch),
                            store, token_flow_spec())


# Streamed activity sources: table, kind, time column and event key columns.
ACTIVITY_STREAMS = (
    ("transactions", "tx", "block_time", ("hash", None)),
    ("traces", "internal", "block_time", ("tx_hash", "trace_address")),
    ("erc20_transfers", "erc20", "evt_block_time", ("evt_tx_hash", "evt_index")),
    ("erc721_transfers", "erc721", "evt_block_time", ("evt_tx_hash", "evt_index")),
    ("erc1155_single", "erc1155", "evt_block_time", ("evt_tx_hash", "evt_index")),
    ("erc1155_batch", "erc1155", "evt_block_time", ("evt_tx_hash", "evt_index")),
)


def stream_activity_counts(spark: SparkSession, paths: dict[str, str], store: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Per-address daily activity by kind kept current from six streams.

    ``paths`` maps each table name of ``ACTIVITY_STREAMS`` to its files.
    """
    parts = []
    for name, kind, tcol, (k1, k2) in ACTIVITY_STREAMS:
        s = read_stream(spark, paths[name], name, files_per_batch)
        if name == "traces":
            s = s.where(F.col("success"))
        k2col = F.col(k2).cast("string") if k2 else F.lit("")
        parts.append(s.select(F.lit(name).alias("src"), F.lit(kind).alias("kind"),
                              F.col(k1).alias("k1"), k2col.alias("k2"),
                              F.col(tcol).alias("time"), "from", "to"))
    return run_daily_stream(reduce(DataFrame.unionByName, parts), store, activity_spec())


# --- merge runs over batches of files ----------------------------------------

def run_version() -> int:
    """A version for a merge run, later than every earlier run of the store.

    Runs are numbered by the driver's clock in microseconds and are expected
    to run one after another; a batch of files processed twice simply runs
    twice, which changes nothing.
    """
    return time.time_ns() // 1000


def merge_daily_gas(spark: SparkSession, batch_paths: Sequence[str], store: str) -> DataFrame:
    """Upsert one batch of transaction files into the stored per-wallet daily
    gas table and return the current table. Late rows update earlier days;
    re-running a batch leaves the table as it was."""
    batch = spark.read.schema(SCHEMAS["transactions"]).parquet(*batch_paths)
    apply_batch(batch, run_version(), store, gas_spec())
    return current(spark, store, gas_spec())


# --- row-level valuation stream ----------------------------------------------

TRADE_KEY = ["blockchain", "tx_hash", "sub_tx_trade_id"]
VALUATION_COLUMNS = ["tx_hash", "sub_tx_trade_id", "block_time", "amount_usd", "eth_usd_price",
                     "amount_eth", "original_currency"]


def _value_batch(batch: DataFrame, version: int, store: str, prices: DataFrame,
                 tokens: DataFrame) -> None:
    spark = batch.sparkSession
    trades = on_chain(batch).dropDuplicates(TRADE_KEY)
    if path_exists(spark, f"{store}/valued"):
        done = (spark.read.parquet(f"{store}/valued").where(F.col("version") < version)
                .select(*TRADE_KEY).distinct())
        trades = trades.join(done, TRADE_KEY, "left_anti")
    quotes = weth_minute_prices(prices)
    valued = with_currency(with_minute_price(trades, quotes), tokens)
    out = valued.select(
        *TRADE_KEY, "block_time", "amount_usd", "eth_usd_price",
        usd_to_eth(F.col("amount_usd"), F.col("eth_usd_price")).alias("amount_eth"),
        "original_currency", "price_contract", F.lit(version).cast("long").alias("version"))
    out.write.mode("append").parquet(f"{store}/valued")


def stream_trade_valuation(spark: SparkSession, trades_path: str, prices: DataFrame,
                           tokens: DataFrame, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Value each distinct base trade once as trades stream in, against the
    minute price and token tables, and return all valued rows so far.

    A trade already valued in an earlier batch is skipped. A batch replayed
    after a failure may append its rows again under the same version; reading
    keeps one row per trade, quote contract and version, which removes the
    replay and keeps a trade's rows for distinct quotes of its minute.
    """
    source = read_stream(spark, trades_path, "nft_trades", files_per_batch)
    query = (source.writeStream
             .foreachBatch(lambda b, bid: _value_batch(b, bid, store, prices, tokens))
             .option("checkpointLocation", f"{store}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{store}/valued"):
        schema = T.StructType([T.StructField(c, SCHEMAS["nft_trades"][c].dataType)
                               for c in VALUATION_COLUMNS[:4]] + [
            T.StructField("eth_usd_price", T.DoubleType()),
            T.StructField("amount_eth", T.DoubleType()),
            T.StructField("original_currency", T.StringType())])
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(f"{store}/valued")
    return stored.dropDuplicates([*TRADE_KEY, "price_contract", "version"]).select(
        *VALUATION_COLUMNS)

