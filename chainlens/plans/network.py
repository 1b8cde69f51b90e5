"""Chain-wide daily statistics, market volumes and approximate counts.

The approximate queries use mergeable sketches (HyperLogLog for distinct
counts, Greenwald-Khanna quantiles via ``percentile_approx``), so each task
keeps a fixed-size summary per group however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.addresses import address_text, explorer_link, marketplace_link
from chainlens.functions.fees import fee_wei, wei_to_eth, wei_to_eth_6dp
from chainlens.operators.scope import on_chain, parties
from chainlens.plans.reports import named
from chainlens.plans.wallets import _directed_parties

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative error; small sets are kept exactly in the sketch's list mode.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
HOT_COLLECTION_SHARE = 0.01


def transaction_fees(transactions: DataFrame) -> DataFrame:
    """Fee of every transaction: exact wei, ETH as a double and rounded to 6dp."""
    wei = fee_wei(F.col("gas_used"), F.col("gas_price"))
    return transactions.select("hash", "from", "block_date", wei.alias("fee_wei"),
                               wei_to_eth(wei).alias("fee_eth"),
                               wei_to_eth_6dp(wei).alias("fee_eth_6dp"))


def fee_overflow_rows(transactions: DataFrame) -> DataFrame:
    """Transactions whose exact fee in wei exceeds the signed 64-bit range."""
    wei = fee_wei(F.col("gas_used"), F.col("gas_price"))
    return transactions.where(wei > F.lit(2**63 - 1).cast("decimal(38,0)")).select(
        "hash", "from", "block_time", wei.alias("fee_wei"))


def chain_daily_gas(transactions: DataFrame) -> DataFrame:
    """Network-wide daily rows, distinct senders, exact fees and failures."""
    return transactions.groupBy(F.to_date("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_rows"), F.countDistinct("from").alias("senders"),
        F.sum(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("fee_wei"),
        F.sum(F.when(~F.col("success"), 1).otherwise(0)).cast("long").alias("failed_rows"),
    ).select("day", "tx_rows", "senders", "fee_wei", wei_to_eth_6dp(F.col("fee_wei")).alias("fee_eth"),
             "failed_rows")


def gas_price_daily_stats(transactions: DataFrame) -> DataFrame:
    """Daily min, mean and max gas price and counts of zero and unknown prices."""
    price = F.col("gas_price")
    return transactions.groupBy(F.to_date("block_time").alias("day")).agg(
        F.min(price).alias("min_gas_price"), F.avg(price).alias("mean_gas_price"),
        F.max(price).alias("max_gas_price"),
        F.sum(F.when(price == 0, 1).otherwise(0)).cast("long").alias("zero_price_rows"),
        F.sum(F.when(price.isNull(), 1).otherwise(0)).cast("long").alias("null_price_rows"))


def collection_daily_volume(trades: DataFrame) -> DataFrame:
    """Daily trades, items, USD volume and distinct traders per base collection."""
    return on_chain(trades).groupBy("nft_contract_address", F.col("block_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trade_rows"), F.sum("number_of_items").alias("items"),
        F.sum("amount_usd").alias("usd_volume"), F.countDistinct("buyer").alias("buyers"),
        F.countDistinct("seller").alias("sellers"),
        F.sum(F.when(F.col("seller") == F.col("buyer"), 1).otherwise(0)).cast("long")
        .alias("self_trade_rows"))


def collection_daily_prices(trades: DataFrame, collections: DataFrame) -> DataFrame:
    """Per base collection and UTC day: sales, items and the lowest (floor),
    mean and highest USD price per item, with the USD volume.

    Each trade counts once however often its row repeats. The price of a
    trade is its USD amount over its number of items; trades without a USD
    amount or with no items count as sales but carry no price. All measures
    are plain aggregates combined map-side, so a collection with a third of
    all trades is a few partial rows per task.
    """
    rows = (on_chain(trades)
            .select("tx_hash", "sub_tx_trade_id", "block_time", "nft_contract_address",
                    "number_of_items", "amount_usd")
            .distinct())
    per_item = F.try_divide(F.col("amount_usd"), F.nullif(F.col("number_of_items"), F.lit(0))
                            .cast("double"))
    daily = rows.groupBy("nft_contract_address", F.to_date("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("number_of_items").cast("long").alias("items"),
        F.min(per_item).alias("floor_usd"), F.avg(per_item).alias("mean_usd"),
        F.max(per_item).alias("top_usd"), F.sum("amount_usd").alias("usd_volume"))
    return named(daily, collections).select(
        "nft_contract_address", "collection_name", "day", "sales", "items", "floor_usd",
        "mean_usd", "top_usd", "usd_volume")


def marketplace_daily_share(trades: DataFrame) -> DataFrame:
    """Each marketplace's share of base NFT trades and USD volume per UTC day.

    Trades count once however often their row repeats. Shares divide by the
    day's totals over all marketplaces (NULL where the day's volume is zero
    or unknown). The totals come from a window over the day on the
    aggregated rows, at most one per marketplace, so no raw row is moved
    twice.
    """
    rows = (on_chain(trades)
            .select("tx_hash", "sub_tx_trade_id", "block_time", "project", "amount_usd")
            .distinct())
    daily = rows.groupBy(F.to_date("block_time").alias("day"), "project").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("amount_usd").alias("usd_volume"))
    per_day = Window.partitionBy("day")
    trade_share = F.col("trades") / F.sum("trades").over(per_day)
    volume_share = F.col("usd_volume") / F.nullif(F.sum("usd_volume").over(per_day),
                                                  F.lit(0.0))
    return daily.select("day", "project", "trades", "usd_volume",
                        trade_share.alias("trade_share"), volume_share.alias("volume_share"))


def marketplace_daily_volume(trades: DataFrame) -> DataFrame:
    """Daily trades, USD volume and distinct traders per chain and marketplace.

    Each trade is seen once per party (seller and buyer); the first view
    carries the row count and volume, both views feed the distinct count.
    """
    views = trades.select("blockchain", "project", F.col("block_date").alias("day"), "amount_usd",
                          F.posexplode(F.array("seller", "buyer")).alias("__pos", "__addr"))
    first = F.col("__pos") == 0
    return views.groupBy("blockchain", "project", "day").agg(
        F.sum(F.when(first, 1).otherwise(0)).cast("long").alias("trade_rows"),
        F.sum(F.when(first, F.col("amount_usd"))).alias("usd_volume"),
        F.countDistinct("__addr").alias("traders"))


def bundle_transactions(trades: DataFrame) -> DataFrame:
    """Transactions holding more than one base trade row."""
    return (on_chain(trades).groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("trade_rows"),
        F.countDistinct("sub_tx_trade_id").alias("distinct_trades"),
        F.countDistinct("buyer").alias("buyers"), F.countDistinct("seller").alias("sellers"),
        F.sum("amount_usd").alias("usd_total"))
        .where(F.col("trade_rows") >= 2))


def collection_links(collections: DataFrame) -> DataFrame:
    """Text form and marketplace and explorer links of every base collection."""
    contracts = on_chain(collections).select("contract_address").distinct()
    c = F.col("contract_address")
    return contracts.select("contract_address", address_text(c).alias("contract_text"),
                            marketplace_link(c).alias("opensea_link"),
                            explorer_link(c).alias("basescan_link"))


def _hll(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_daily_active_wallets(transactions: DataFrame) -> DataFrame:
    """Estimated distinct addresses (sender or recipient) per day."""
    ev = transactions.select(F.to_date("block_time").alias("day"),
                             F.explode(parties(F.col("from"), F.col("to"))).alias("addr"))
    return ev.groupBy("day").agg(_hll("addr").alias("active_wallets_est"))


def approx_gas_price_percentiles(transactions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price per day."""
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per = (transactions.where(F.col("gas_price").isNotNull())
           .groupBy(F.to_date("block_time").alias("day")).agg(q.alias("q")))
    return per.select("day", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_wallet_counterparties(transactions: DataFrame) -> DataFrame:
    """Estimated distinct counterparties of every address in transactions."""
    ends = transactions.select(F.explode(parties(F.col("from"), F.col("to"))).alias("wallet"))
    partners = _directed_parties(transactions).groupBy("wallet").agg(
        _hll("other").alias("counterparties_est"))
    return ends.distinct().join(partners, "wallet", "left").select(
        "wallet", F.coalesce(F.col("counterparties_est"), F.lit(0)).cast("long")
        .alias("counterparties_est"))


def approx_hot_collections(trades: DataFrame, share: float = HOT_COLLECTION_SHARE) -> DataFrame:
    """Collections carrying at least ``share`` of all base trade rows.

    Per-collection counts are combined map-side, so each task sends one row
    per collection; the total row count is taken first and applied as a
    literal threshold.
    """
    base = on_chain(trades)
    total = base.count()
    counts = base.groupBy("nft_contract_address").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))
