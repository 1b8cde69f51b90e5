"""The NFT cash-flow ledger: each trade side valued in ETH, less own gas.

Rows come from :func:`chainlens.operators.trades.trade_sides`, narrowed to the
wallets and period of interest, with ``__start`` (timestamp of the period's
start) and any scope key columns. The fee of a transaction counts for a
trade only when the wallet itself sent that transaction within the period.

Many periods of the same wallets come as a table, the ``scope``. Trades are then valued, shuffled and
summed up within their day once per wallet. The finished rows are repeated for every period they belong to
only at the very end, where they are not shuffled any more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.scope import broadcast_if_small
from chainlens.operators.trades import (
    signed_amount, transaction_gas, usd_to_eth, weth_minute_prices, with_currency,
    with_minute_price)
from chainlens.operators.windows import running_sums

LEDGER_COLUMNS = ["day", "time", "marketplace", "direction", "amount_eth", "gas_eth_spent",
                  "net_eth_flow", "daily_eth_pnl", "cumulative_eth_pnl", "nft_contract_address",
                  "token_id", "original_currency", "tx_hash"]


def asof_minute_prices(minutes: DataFrame, prices: DataFrame) -> DataFrame:
    """For each distinct ``__minute`` of ``minutes``, the WETH quotes (price > 0)
    of the latest quoted minute at or before it, however far back.

    The search runs per UTC day: a window over that day's quoted and asked
    minutes finds the latest quote in the day, and a one-row-per-day table
    carries the latest quoted minute of all earlier days for the rest.
    Returns (__minute, eth_usd_price), one row per quote.
    """
    quotes = weth_minute_prices(prices).where(F.col("eth_usd_price") > 0)
    quoted = quotes.select(F.col("price_minute").alias("m")).distinct()
    asked = minutes.select(F.col("__minute").alias("m")).distinct()
    u = (quoted.select("m", F.col("m").alias("q"), F.lit(0).alias("asked"))
         .unionByName(asked.select("m", F.lit(None).cast("timestamp").alias("q"),
                                   F.lit(1).alias("asked"))))
    u = u.withColumn("day", F.to_date("m"))
    in_day = Window.partitionBy("day").orderBy("m", "asked").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    u = u.select("*", F.last("q", ignorenulls=True).over(in_day).alias("same_day"))
    days = u.groupBy("day").agg(F.max("q").alias("day_latest"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("day_latest").over(earlier).alias("before_day"))
    found = (u.where(F.col("asked") == 1).join(days, "day")
             .select(F.col("m").alias("__minute"),
                     F.coalesce("same_day", "before_day").alias("__quote_minute")))
    return found.join(quotes, F.col("__quote_minute") == F.col("price_minute")).select(
        "__minute", "eth_usd_price")


def _own_gas(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``gas_eth``, one row per transaction of the wallet that holds the trade and is not before ``__start``."""
    gas = transaction_gas(transactions).alias("g")
    cond = ((F.col("tx_hash") == F.col("g.hash")) & (F.col("wallet") == F.col("g.from"))
            & (F.col("g.tx_time") >= F.col("__start")))
    return rows.join(gas, cond, "left")


def _own_gas_by_start(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """The same for periods that start on any day, after looking up each wallet's transactions once.

    A transaction can be older than its trade, and then its fee counts only in periods that hold both. Such a
    day of a wallet is returned once for each range of starts, ``__after < start <= __until``, that see the same fees.
    """
    sent = transaction_gas(transactions).groupBy(F.col("hash").alias("__hash"), F.col("from").alias("__from")).agg(
        F.collect_list(F.struct("tx_time", "gas_eth")).alias("__sent"))
    rows = rows.join(sent, (F.col("tx_hash") == F.col("__hash")) & (F.col("wallet") == F.col("__from")), "left")
    rows = rows.withColumn("__day", F.to_date("block_time"))
    times = F.coalesce(F.transform("__sent", lambda t: t["tx_time"]), F.array().cast("array<timestamp>"))
    if "__times" in rows.columns:
        times = F.concat(times, "__times")
    older = F.filter(F.transform(times, lambda t: F.to_date(t)), lambda d: d < F.col("__day"))
    days = F.collect_set(F.when(F.size(older) > 0, older)).over(Window.partitionBy("wallet", "__day"))
    rows = rows.withColumn("__untils", F.concat(F.array_sort(F.array_distinct(F.flatten(days))), F.array("__day")))
    rows = rows.select("*", F.inline(F.transform("__untils", lambda until, i: F.struct(
        F.get("__untils", i - 1).alias("__after"), until.alias("__until")))))
    rows = rows.withColumn("__start", F.to_timestamp("__until"))
    return rows.select("*", F.inline_outer(F.filter("__sent", lambda t: t["tx_time"] >= F.col("__start"))))


def ledger_rows(sides: DataFrame, prices: DataFrame, tokens: DataFrame,
                transactions: DataFrame, keys: Sequence[str] = (),
                split_fee: bool = False, asof_price: bool = False,
                any_start: bool = False) -> DataFrame:
    """Value each side row and attach its own gas.

    ``split_fee`` divides a transaction's fee among the wallet's trade rows in
    it instead of charging it in full to each; ``asof_price`` uses the latest
    non-zero quote at or before the trade's minute instead of that minute's.
    Every matching price, token and transaction row yields its own row.
    With ``any_start`` the sides have no ``__start``; the rows then serve every period that starts
    at midnight and go to :func:`with_ledger_totals` with a ``scope``.
    """
    keys = [*keys, *(["__day", "__after", "__until"] if any_start else [])]
    rows = sides
    if split_fee:
        rows = rows.withColumn(
            "__times", F.collect_list("block_time").over(Window.partitionBy("wallet", "tx_hash")))
    if asof_price:
        rows = rows.withColumn("__minute", F.date_trunc("minute", F.col("block_time")))
        rows = rows.join(asof_minute_prices(rows, prices), "__minute", "left").drop("__minute")
    else:
        rows = with_minute_price(rows, weth_minute_prices(prices))
    rows = with_currency(rows, tokens)
    rows = _own_gas_by_start(rows, transactions) if any_start else _own_gas(rows, transactions)
    gas_eth = F.coalesce(F.col("gas_eth"), F.lit(0.0))
    if split_fee:
        gas_eth = gas_eth / F.size(F.filter("__times", lambda t: t >= F.col("__start")))
    amount = signed_amount(usd_to_eth(F.col("amount_usd"), F.col("eth_usd_price")),
                           F.col("direction"))
    return rows.select(
        *keys, "wallet",
        F.col("block_date").alias("day"), F.col("block_time").alias("time"),
        F.col("project").alias("marketplace"), "direction",
        amount.alias("amount_eth"), gas_eth.alias("gas_eth_spent"),
        (amount - gas_eth).alias("net_eth_flow"),
        "nft_contract_address", "token_id", "original_currency", "tx_hash")


def _with_totals_by_period(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """The totals for every period of ``scope``: those of earlier days come from a small table of days per period."""
    so_far = Window.partitionBy("wallet", "__day", "__until").orderBy("time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    net = F.col("net_eth_flow")
    days = rows.groupBy("wallet", "__day", "__after", "__until", F.col("day").alias("__date")).agg(
        F.sum(net).alias("__sum"), F.count(net).alias("__n"))
    start = F.col("__start")
    days = days.join(broadcast_if_small(scope.select("wallet", "__start").distinct()), "wallet").where(
        (start <= F.col("__until")) & (F.col("__after").isNull() | (start > F.col("__after"))))
    earlier = Window.partitionBy("wallet", "__start").orderBy(F.unix_date("__day")).rangeBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("wallet").alias("__w"), F.col("__day").alias("__d"), F.col("__until").alias("__u"), "__date", "__start",
        F.sum("__sum").over(earlier).alias("__sum_before"), F.sum("__n").over(earlier).alias("__n_before"),
        F.sum("__sum").over(Window.partitionBy("wallet", "__start", "__date")).alias("daily_eth_pnl"))
    rows = rows.select("*", F.sum(net).over(so_far).alias("__sum"), F.count(net).over(so_far).alias("__n"))
    rows = rows.join(days, (F.col("wallet") == F.col("__w")) & (F.col("__day") == F.col("__d"))
                     & (F.col("__until") == F.col("__u")) & F.col("day").eqNullSafe(F.col("__date")))
    total = F.coalesce("__sum_before", F.lit(0.0)) + F.coalesce("__sum", F.lit(0.0))
    counted = F.coalesce("__n_before", F.lit(0)) + F.col("__n") > 0
    return rows.withColumn("cumulative_eth_pnl", F.when(counted, total)).join(broadcast_if_small(scope), ["wallet", "__start"])


def with_ledger_totals(rows: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Add the day's net total and the running net total by time.

    Both skip NULL nets and are NULL when every net in range is NULL; rows
    with equal times share one running total.

    With ``scope``, a table of periods (``wallet``, their first day ``__start`` and any further columns), rows of
    any start are returned for each of its rows that they belong to, with that period's totals.
    """
    if scope is not None:
        return _with_totals_by_period(rows, scope)
    rows = rows.withColumn("daily_eth_pnl", F.sum("net_eth_flow").over(Window.partitionBy("day")))
    return running_sums(rows, [], "time", {"cumulative_eth_pnl": "net_eth_flow"})
