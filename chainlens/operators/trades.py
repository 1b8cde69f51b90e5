"""NFT trade operators: sides, valuation in ETH, gas of trading transactions.

A marketplace trade row names a seller and a buyer. Wallet reports look at a
trade from one side: the seller sees a SELL, the buyer a BUY, and a wallet
trading with itself sees only the SELL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.fees import fee_wei, wei_to_eth
from chainlens.operators.scope import on_chain

CHAIN = "base"
ETH_PRICE_SYMBOL = "WETH"
NATIVE_CURRENCY_LABEL = "ETH"


def trade_sides(trades: DataFrame) -> DataFrame:
    """One row per trade and side: ``wallet`` and ``direction`` prepended.

    The seller gets a SELL row; the buyer a BUY row unless it is the seller
    too. The table is read once: both sides come from one ``explode``.
    """
    sell = F.struct(F.col("seller").alias("wallet"), F.lit("SELL").alias("direction"))
    buy = F.struct(F.col("buyer").alias("wallet"), F.lit("BUY").alias("direction"))
    sides = F.when(F.col("buyer") == F.col("seller"), F.array(sell)).otherwise(
        F.array(sell, buy))
    return trades.select(F.inline(sides), "*")


def weth_minute_prices(prices: DataFrame, chain: str = CHAIN) -> DataFrame:
    """(price_minute, eth_usd_price, price_contract) rows of the chain's WETH
    quotes, as stored.

    A minute quoted by several contracts under the symbol keeps every row;
    callers that join on the minute get one row per quote.
    """
    return (on_chain(prices, chain)
            .where(F.col("symbol") == ETH_PRICE_SYMBOL)
            .select(F.col("minute").alias("price_minute"), F.col("price").alias("eth_usd_price"),
                    F.col("contract_address").alias("price_contract")))


def with_minute_price(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join each trade to the WETH quotes of its exact minute.

    No nearby minute is used: a minute without a quote gives a NULL price.
    ``prices`` is the output of :func:`weth_minute_prices`.
    """
    t = trades.withColumn("__minute", F.date_trunc("minute", F.col("block_time")))
    return t.join(prices, F.col("__minute") == F.col("price_minute"), "left").drop(
        "__minute", "price_minute")


def with_currency(trades: DataFrame, tokens: DataFrame, chain: str = CHAIN) -> DataFrame:
    """Add ``original_currency``: the chain's token symbol, or 'ETH' if unlisted."""
    tok = on_chain(tokens, chain).select(
        F.col("contract_address").alias("__ccy"), F.col("symbol").alias("__symbol"))
    joined = trades.join(tok, F.col("currency_contract") == F.col("__ccy"), "left")
    return joined.withColumn(
        "original_currency", F.coalesce(F.col("__symbol"), F.lit(NATIVE_CURRENCY_LABEL))
    ).drop("__ccy", "__symbol")


def usd_to_eth(usd: Column, price: Column) -> Column:
    """USD amount over the ETH price; NULL when either is NULL or the price is 0."""
    return F.try_divide(usd, F.nullif(price, F.lit(0.0)))


def signed_amount(amount: Column, direction: Column) -> Column:
    """Positive for sells, negative for buys; a zero stays +0.0."""
    return F.when(direction == "SELL", amount).otherwise(F.lit(0.0) - amount)


def transaction_gas(transactions: DataFrame) -> DataFrame:
    """(hash, from, block_time, gas_eth) of transactions; gas_eth is a double."""
    return transactions.select(
        "hash", "from", F.col("block_time").alias("tx_time"),
        wei_to_eth(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("gas_eth"))
