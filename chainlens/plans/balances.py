"""What wallets own in fungible tokens: balances day by day and monthly statements.

Transfers are first summed per wallet, token and day, combined map-side, so the running
balance of a pair sees one row per day however busy the wallet or token is.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.addresses import ZERO_ADDRESS
from chainlens.functions.wide import by_part, narrow, wide
from chainlens.operators.scope import broadcast_if_small, on_chain
from chainlens.plans.holdings import distinct_events

PAIR = ["wallet", "contract_address"]


def wallet_token_balances(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """End-of-day ERC-20 balance of every wallet and token, from its opening balance on.

    An ``opening`` row states the balance at the end of its ``balance_date``; transfers up to and
    including that day are part of it. Pairs without one start from nothing. There is a row for the
    ``balance_date`` and for every later day with a transfer to or from the wallet, transfers of 0 and to itself
    included; in between a balance stays as it was. Repeated transfers count once. Balances are exact and
    can be negative where transfers are missing; one of more than 38 digits is NULL, and later ones that fit
    again are not. The all-zero address holds nothing.
    """
    value = wide(F.col("value"))
    # Parts are negated, not the value itself: Spark rounds a negated decimal to 34 digits.
    legs = F.array(F.struct(F.col("to").alias("wallet"), value.alias("change")),
                   F.struct(F.col("from").alias("wallet"), by_part(operator.neg, value).alias("change")))
    moved = (distinct_events(transfers, "contract_address", "evt_block_time", "from", "to", "value")
             .select("contract_address", F.to_date("evt_block_time").alias("day"), F.inline(legs))
             .groupBy(*PAIR, "day").agg(by_part(F.sum, F.col("change")).alias("change"))
             .withColumn("opened", F.lit(None).cast("date")))
    opened = opening.select(*PAIR, F.col("balance_date").alias("day"), wide(F.col("balance")).alias("change"),
                            F.col("balance_date").alias("opened"))
    pair = Window.partitionBy(*PAIR)
    counted = (moved.unionByName(opened).where(F.col("wallet") != F.lit(ZERO_ADDRESS))
               .withColumn("start", F.max("opened").over(pair))
               .where("start IS NULL OR day > start OR opened IS NOT NULL"))
    balance = by_part(lambda part: F.sum(part).over(pair.orderBy("day")), F.col("change"))
    return counted.select(*PAIR, "day", balance.alias("balance")).select(*PAIR, "day", narrow(F.col("balance")).alias("balance"))


def month_end_prices(prices: DataFrame, last_month: Column) -> DataFrame:
    """(contract_address, month, price, decimals): the latest base price above 0 at the end of each month.

    A price stays in force until a month with a newer one, up to ``last_month``; months are first days.
    """
    latest = (on_chain(prices).where("price > 0")
              .groupBy("contract_address", F.trunc("minute", "month").alias("since"))
              .agg(F.max(F.struct("minute", "price", "decimals")).alias("quote")))
    until = F.coalesce(F.add_months(F.lead("since").over(Window.partitionBy("contract_address").orderBy("since")), -1), last_month)
    return latest.withColumn("until", until).where("since <= until").select(
        "contract_address", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month"), "quote.price", "quote.decimals")


def month_end_portfolios(transfers: DataFrame, opening: DataFrame, prices: DataFrame) -> DataFrame:
    """What every wallet's fungible tokens were worth in USD at the end of each month.

    The months run from the first to the last transfer of the table, also for wallets without any in a month. A
    token is held if its balance is above 0 (and known: at most 38 digits). It is valued at its contract's latest base price above 0 up to
    then, however old; ``unpriced_tokens`` have none and add nothing, and ``usd_value`` is NULL if that is true of all.
    """
    first, last = transfers.agg(F.trunc(F.min("evt_block_time"), "month"), F.trunc(F.max("evt_block_time"), "month")).first()
    first, last = (F.lit(month).cast("date") for month in (first, last))
    following = F.lead("day").over(Window.partitionBy(*PAIR).orderBy("day"))
    # A balance counts at the month ends from its own day up to the day before the next one.
    held = (wallet_token_balances(transfers, opening)
            .withColumn("since", F.greatest(F.trunc("day", "month"), first))
            .withColumn("until", F.coalesce(F.add_months(F.trunc(following, "month"), -1), last))
            .where("balance > 0 AND since <= until")
            .select(*PAIR, "balance", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month")))
    quotes = broadcast_if_small(month_end_prices(prices, last))
    valued = held.join(quotes, ["contract_address", "month"], "left")
    worth = F.col("balance").cast("double") / F.pow(F.lit(10.0), F.col("decimals")) * F.col("price")
    return valued.groupBy("wallet", F.last_day("month").alias("month_end")).agg(
        F.count(F.lit(1)).alias("tokens_held"), F.count_if(F.col("price").isNull()).alias("unpriced_tokens"),
        F.sum(worth).alias("usd_value"))
