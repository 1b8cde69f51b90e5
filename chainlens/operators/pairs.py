"""Realized profit from NFT round trips: buy-then-sell pairs and FIFO matching.

Two pairings are offered.

*Every pair*: each BUY of a token is paired with each strictly later SELL of
that token by the same wallet. Totals over those pairs are computed without
building them: for every SELL, running sums give the number of earlier BUYs,
how many of them have an amount and the sum of those amounts, so a token
bought b times and sold s times costs b + s rows, not b * s.

*FIFO*: each SELL takes the oldest earlier BUY still unmatched. With +1 per
BUY and -1 per SELL, a SELL finds the queue empty exactly when the running
sum drops below its previous minimum; the k-th matched SELL takes the k-th
BUY, so matching is an equi-join on (token, k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.windows import running_sums

TOKEN = ["nft_contract_address", "token_id"]
FIFO_GROUP = ["wallet", *TOKEN]

# Amounts below this are added up exactly, so that equal purchases and sales leave no residue.
# Larger ones are whole numbers or nearly so and are added up as doubles, which hold any amount.
EXACT_BELOW = 1e10
AMOUNT = "decimal(28,18)"
TOTAL = "decimal(38,17)"


def _pair_stats(sides: DataFrame, keys: list[str], amount_col: str, own: str) -> DataFrame:
    """Per row of direction ``own``, the totals over its pairs; see :func:`sell_pair_stats`.

    A SELL has its pairs before it and a BUY after it, so BUYs are summed up with the clock running backwards.
    """
    is_other = F.col("direction") != own
    amount = F.col(amount_col)
    clock = F.col("block_time") if own == "SELL" else F.timestamp_micros(-F.unix_micros("block_time"))
    ev = sides.select(
        *keys, *TOKEN, "block_time", clock.alias("__clock"), "direction", amount.alias("__amt"),
        F.when(is_other, F.lit(1)).alias("__other"),
        F.when(is_other & amount.isNotNull(), F.lit(1)).alias("__other_nn"),
        F.when(is_other & (F.abs(amount) < EXACT_BELOW), amount).cast(AMOUNT).alias("__other_amt"),
        F.when(is_other & (F.abs(amount) >= EXACT_BELOW), amount).cast("double").alias("__other_large"))
    ev = running_sums(ev, [*keys, *TOKEN], "__clock",
                      {"__pairs": "__other", "__nn": "__other_nn",
                       "__sum_amt": "__other_amt", "__sum_large": "__other_large"}, strict=True)
    nn = F.coalesce(F.col("__nn"), F.lit(0))
    small = F.abs(F.col("__amt")) < EXACT_BELOW
    mine = F.when(small, F.col("__amt")).otherwise(0.0).cast(AMOUNT) * nn.cast("decimal(9,0)")
    others = F.coalesce("__sum_amt", F.lit(0))
    mine_large = F.when(small, 0.0).otherwise(F.col("__amt") * nn)
    others_large = F.coalesce(F.col("__sum_large"), F.lit(0.0))
    exact, large = (mine - others, mine_large - others_large) if own == "SELL" else (others - mine, others_large - mine_large)
    priced = F.when(F.col("__amt").isNotNull(), nn).otherwise(F.lit(0))
    return ev.where(F.col("direction") == own).select(
        *keys, *TOKEN, "block_time", F.coalesce(F.col("__pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.when(priced > 0, exact.cast(TOTAL)).alias("exact_profit"), F.when(priced > 0, large).alias("large_profit"),
        priced.cast("long").alias("priced_pairs"))


def sell_pair_stats(sides: DataFrame, keys: Sequence[str] = ("wallet",),
                    amount_col: str = "amount_original") -> DataFrame:
    """Per SELL row, the totals over its pairs with earlier BUYs of the token.

    ``sides`` has ``direction``, ``block_time``, the token columns, ``keys``
    and ``amount_col``. Output, one row per SELL: keys, token columns,
    ``sell_time``, ``pairs`` (earlier BUYs), ``priced_pairs`` (how many of them
    have both amounts) and the sum of sell - buy over those, NULL if there are none,
    in two parts: ``exact_profit`` and ``large_profit`` of the large amounts.
    """
    return _pair_stats(sides, list(keys), amount_col, "SELL").withColumnRenamed("block_time", "sell_time")


def buy_pair_stats(sides: DataFrame, keys: Sequence[str] = ("wallet",),
                   amount_col: str = "amount_original") -> DataFrame:
    """The same pairs per BUY: one row for each BUY with later SELLs of the token.

    ``buy_time`` is its own time and ``sell_time`` that of the last of these SELLs.
    """
    group = [*keys, *TOKEN]
    buys = _pair_stats(sides, list(keys), amount_col, "BUY").withColumnRenamed("block_time", "buy_time")
    last = sides.where(F.col("direction") == "SELL").groupBy(*group).agg(F.max("block_time").alias("sell_time"))
    return buys.where(F.col("pairs") > 0).join(last, group)


def daily_pair_stats(buys: DataFrame, group: Sequence[str]) -> DataFrame:
    """Sum :func:`buy_pair_stats` rows per ``group`` and ``day`` of the BUY, ready for :func:`pair_totals`."""
    return buys.groupBy(*group, F.to_date("buy_time").alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("pairs", "exact_profit", "large_profit")], F.max("sell_time").alias("sell_time"))


def total_profit() -> Column:
    """The summed profit of :func:`sell_pair_stats` rows; NULL when no pair has both amounts."""
    return F.sum("exact_profit").cast("double") + F.sum("large_profit")


def pair_totals(stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Sum :func:`sell_pair_stats` or :func:`daily_pair_stats` rows per ``group``; groups without pairs vanish.

    ``total_profit_eth`` is NULL when no pair has both amounts;
    ``last_sale_time`` is the latest SELL that closed a pair.
    """
    return (stats.where(F.col("pairs") > 0)
            .groupBy(*group)
            .agg(total_profit().alias("total_profit_eth"),
                 F.sum("pairs").alias("items_sold"),
                 F.max("sell_time").alias("last_sale_time")))


def all_pairs(sides: DataFrame) -> DataFrame:
    """Every (BUY, later SELL) pair of the same token and wallet, as rows.

    The output is inherently one row per pair; the join is an equi-join on
    wallet and token with the time order as a residual condition.
    """
    cols = ["wallet", *TOKEN, "block_time", "tx_hash", "amount_original"]
    buys = sides.where(F.col("direction") == "BUY").select(*cols)
    sells = sides.where(F.col("direction") == "SELL").select(*cols)
    b, s = buys.alias("b"), sells.alias("s")
    cond = [F.col(f"b.{c}") == F.col(f"s.{c}") for c in ["wallet", *TOKEN]]
    cond.append(F.col("s.block_time") > F.col("b.block_time"))
    return b.join(s, cond, "inner").select(
        F.col("b.wallet").alias("wallet"),
        F.col("b.nft_contract_address").alias("nft_contract_address"),
        F.col("b.token_id").alias("token_id"),
        F.col("b.block_time").alias("buy_time"), F.col("s.block_time").alias("sell_time"),
        F.col("b.tx_hash").alias("buy_tx_hash"), F.col("s.tx_hash").alias("sell_tx_hash"),
        F.col("b.amount_original").alias("buy_amount"),
        F.col("s.amount_original").alias("sell_amount"),
        (F.col("s.amount_original") - F.col("b.amount_original")).alias("profit"))


def _queue_places(sides: DataFrame, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """SELLs and BUYs with ``__rank``: the k-th matched SELL of a wallet and token takes its k-th BUY.

    ``__rank`` is NULL for SELLs that find nothing; BUYs keep the columns ``carry`` too.

    ``sides`` holds distinct side rows (wallet, direction, token columns,
    block_time, tx_hash, sub_tx_trade_id, amount_original). Order within a
    token: time, SELLs before BUYs at equal times, then tx_hash and
    sub_tx_trade_id. The running sums are split by day so one busy token
    does not land in a single task.
    """
    group = FIFO_GROUP
    day = F.to_date("block_time")
    is_sell = F.col("direction") == "SELL"
    order = [F.col("block_time"), F.when(is_sell, 0).otherwise(1), F.col("tx_hash"),
             F.col("sub_tx_trade_id"), F.col("amount_original"), F.col("amount_usd")]
    ev = sides.select(*group, "direction", "block_time", "tx_hash", "sub_tx_trade_id",
                      "amount_original", "amount_usd", *carry, day.alias("__day"),
                      F.when(is_sell, -1).otherwise(1).alias("__delta"),
                      F.when(is_sell, 0).otherwise(1).alias("__b"),
                      F.when(is_sell, 1).otherwise(0).alias("__s"))
    in_day = Window.partitionBy(*group, "__day").orderBy(*order)
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.select("*", F.sum("__delta").over(upto).alias("__lp"),
                   F.sum("__b").over(upto).alias("__lb"), F.sum("__s").over(upto).alias("__ls"))
    ev = ev.select("*", F.min("__lp").over(before).alias("__lmin_prev"))
    daily = ev.groupBy(*group, "__day").agg(
        F.sum("__delta").alias("__dd"), F.sum("__b").alias("__db"),
        F.sum("__s").alias("__ds"), F.min("__lp").alias("__dmin"))
    earlier = Window.partitionBy(*group).orderBy("__day").rowsBetween(
        Window.unboundedPreceding, -1)
    daily = daily.select("*", F.coalesce(F.sum("__dd").over(earlier), F.lit(0)).alias("__pb"),
                         F.coalesce(F.sum("__db").over(earlier), F.lit(0)).alias("__bb"),
                         F.coalesce(F.sum("__ds").over(earlier), F.lit(0)).alias("__sb"))
    daily = daily.select(*group, "__day", "__pb", "__bb", "__sb",
                         F.min(F.col("__pb") + F.col("__dmin")).over(earlier).alias("__mb"))
    ev = ev.join(daily, on=[*group, "__day"], how="inner")
    prefix = F.col("__pb") + F.col("__lp")
    min_prev = F.least(F.lit(0), F.col("__mb"), F.col("__pb") + F.col("__lmin_prev"))
    ev = ev.select("*", prefix.alias("__p"), min_prev.alias("__m_prev"))
    unmatched_upto = -F.least(F.col("__m_prev"), F.col("__p"))
    sells = ev.where(is_sell).select(
        *group, F.col("block_time").alias("sell_time"), F.col("tx_hash").alias("sell_tx_hash"),
        F.col("sub_tx_trade_id").alias("sell_sub_tx_trade_id"),
        F.col("amount_original").alias("sell_amount"),
        F.when(F.col("__p") >= F.col("__m_prev"),
               F.col("__sb") + F.col("__ls") - unmatched_upto).alias("__rank"))
    buys = ev.where(~is_sell).select(
        *group, (F.col("__bb") + F.col("__lb")).alias("__rank"), "tx_hash", "sub_tx_trade_id", "block_time",
        "amount_original", "amount_usd", *carry)
    return sells, buys


def fifo_matches(sides: DataFrame) -> DataFrame:
    """Match each SELL to the oldest unmatched earlier BUY of the same token; see :func:`_queue_places`."""
    group = FIFO_GROUP
    sells, buys = _queue_places(sides)
    buys = buys.select(*group, "__rank", F.col("block_time").alias("buy_time"), F.col("amount_original").alias("buy_amount"))
    matched = sells.join(buys, on=[*group, "__rank"], how="left")
    return matched.select(
        *group, "sell_time", "sell_tx_hash", "sell_sub_tx_trade_id", "buy_time", "buy_amount",
        "sell_amount", (F.col("sell_amount") - F.col("buy_amount")).alias("profit"))


def fifo_open_buys(sides: DataFrame) -> DataFrame:
    """The BUYs that no SELL has taken, with their ``number_of_items``."""
    sells, buys = _queue_places(sides, ["number_of_items"])
    return buys.join(sells.where("__rank IS NOT NULL").select(*FIFO_GROUP, "__rank"), [*FIFO_GROUP, "__rank"], "left_anti").drop("__rank")
