"""The five wallet reports, for one wallet, one period and one day.

Each takes the source DataFrames and the parameters a user types: a wallet
address (40 hex digits, optional ``0x``/``0X``), a period label and the day
the period is measured from (``as_of``, default today in UTC). The wallet and
the period start are applied as literals, so they reach the Parquet scans as
pushed filters. A wallet without matching rows gives an empty table.

=================  ===========================================================
gas_spend          daily and running ETH fees of transactions the wallet sent
activity_counts    daily and running counts of transactions, successful traces
                   and ERC-20/721/1155 transfers touching the wallet
nft_outflow        daily and running count of NFT transfer rows leaving it
trade_ledger       one row per NFT trade on base: side, ETH value at the trade
                   minute's WETH price, own gas, net flow, day and running net
top_collections    collections ranked by profit of buy-then-sell pairs
=================  ===========================================================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.addresses import explorer_link, marketplace_link, parse_wallet
from chainlens.functions.fees import fee_wei, wei_to_eth_6dp
from chainlens.functions.periods import calendar_start, fixed_start, start_timestamp, today_utc
from chainlens.operators.activity import KINDS, activity_sources, kind_counts, tagged_union
from chainlens.operators.ledger import LEDGER_COLUMNS, ledger_rows, with_ledger_totals
from chainlens.operators.pairs import pair_totals, sell_pair_stats
from chainlens.operators.scope import involving, on_chain, sent_by, since
from chainlens.operators.series import day_label, newest_first, running_totals, utc_day
from chainlens.operators.trades import trade_sides, usd_to_eth, weth_minute_prices, with_minute_price

UNKNOWN_COLLECTION = "Unknown Collection"

GAS_COLUMNS = ["date", "daily_gas_eth", "cumulative_gas_eth"]
ACTIVITY_DAILY = ["tx_count", "internal_count", "erc20_transfer_count", "erc721_transfer_count",
                  "erc1155_transfer_count"]
ACTIVITY_CUM = ["cum_tx", "cum_internal", "cum_erc20", "cum_erc721", "cum_erc1155"]
ACTIVITY_COLUMNS = ["date", *ACTIVITY_DAILY, *ACTIVITY_CUM, "daily_total", "cum_total"]
OUTFLOW_COLUMNS = ["date", "nfts_sold_daily", "nfts_sold_total"]
TOP_COLUMNS = ["collection_name", "total_profit_eth", "items_sold", "last_sale_time",
               "opensea_link", "basescan_link"]


def _scope(wallet: str, period: str | None, as_of: dt.date | None, rule) -> tuple[bytes, dt.date]:
    return parse_wallet(wallet), rule(period, as_of or today_utc())


def _date_col(tables_dates_checked: bool, name: str) -> str | None:
    return name if tables_dates_checked else None


# --- gas -------------------------------------------------------------------

def daily_fee_columns(daily: DataFrame, partition_cols=()) -> DataFrame:
    """From (…, day, fee_wei) rows: add the running wei sum and the ETH columns."""
    run = running_totals(daily, "day", {"__cum_wei": F.col("fee_wei")}, partition_cols)
    return run.select(
        *partition_cols, "day", day_label(F.col("day")).alias("date"),
        wei_to_eth_6dp(F.col("fee_wei")).alias("daily_gas_eth"),
        wei_to_eth_6dp(F.col("__cum_wei")).alias("cumulative_gas_eth"))


def gas_spend(transactions: DataFrame, wallet: str, period: str = "Past Month",
              as_of: dt.date | None = None, dates_checked: bool = False) -> DataFrame:
    """Daily and running ETH gas fees the wallet paid from the period's start.

    The fee is gas_used x gas_price of every transaction the wallet sent,
    failed ones included; sums are exact in wei and rounded half-up to six
    decimals only for display, so the running total can differ from adding
    the rounded days. Newest day first.
    """
    w, start = _scope(wallet, period, as_of, calendar_start)
    tx = since(sent_by(transactions, w), "block_time", start,
               _date_col(dates_checked, "block_date"))
    daily = tx.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.sum(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("fee_wei"))
    return newest_first(daily_fee_columns(daily), "day").select(*GAS_COLUMNS)


# --- activity --------------------------------------------------------------

def activity_columns(daily: DataFrame, partition_cols=()) -> DataFrame:
    """From per-day kind counts (named as in ACTIVITY_DAILY): add totals and
    running sums over one shared window."""
    daily = daily.withColumn("daily_total", sum(F.col(c) for c in ACTIVITY_DAILY))
    cum = dict(zip(ACTIVITY_CUM, [F.col(c) for c in ACTIVITY_DAILY]))
    cum["cum_total"] = F.col("daily_total")
    run = running_totals(daily, "day", cum, partition_cols)
    return run.select(*partition_cols, "day", day_label(F.col("day")).alias("date"),
                      *ACTIVITY_DAILY, *[F.col(c).cast("long").alias(c) for c in ACTIVITY_CUM],
                      "daily_total", F.col("cum_total").cast("long").alias("cum_total"))


def activity_counts(tables, wallet: str, period: str = "Past Month",
                    as_of: dt.date | None = None) -> DataFrame:
    """Daily and running counts of the wallet's activity by kind, with totals.

    A row counts once when the wallet is its sender or recipient (or both).
    Kinds: transactions, successful traces, ERC-20, ERC-721 and ERC-1155
    transfers (single and batch rows alike). Repeated rows count again.
    Newest day first.
    """
    w, start = _scope(wallet, period, as_of, calendar_start)
    parts = []
    for kind, df, tcol in activity_sources(tables):
        dcol = tcol.replace("time", "date") if tables.dates_checked else None
        rows = since(involving(df, w), tcol, start, dcol)
        parts.append(rows.select(utc_day(F.col(tcol)).alias("day"), F.lit(kind).alias("kind")))
    names = dict(zip(KINDS, ACTIVITY_DAILY))
    daily = tagged_union(parts).groupBy("day").agg(*kind_counts("kind", names))
    return newest_first(activity_columns(daily), "day").select(*ACTIVITY_COLUMNS)


# --- NFT outflow -----------------------------------------------------------

def outflow_columns(daily: DataFrame, partition_cols=()) -> DataFrame:
    run = running_totals(daily, "day", {"nfts_sold_total": F.col("nfts_sold_daily")},
                         partition_cols)
    return run.select(*partition_cols, "day", day_label(F.col("day")).alias("date"),
                      "nfts_sold_daily", F.col("nfts_sold_total").cast("long").alias("nfts_sold_total"))


def nft_outflow(tables, wallet: str, period: str = "Past Month",
                as_of: dt.date | None = None) -> DataFrame:
    """Daily and running count of ERC-721 and single ERC-1155 transfer rows
    the wallet sent, from the period's start.

    Every outbound row counts once whatever its quantity: sales, gifts,
    burns, self-transfers and repeated rows alike. Batch transfers are not
    counted. Newest day first.
    """
    w, start = _scope(wallet, period, as_of, calendar_start)
    dcol = "evt_block_date" if tables.dates_checked else None
    parts = [since(sent_by(df, w), "evt_block_time", start, dcol)
             .select(utc_day(F.col("evt_block_time")).alias("day"))
             for df in (tables.erc721_transfers, tables.erc1155_single)]
    daily = tagged_union(parts).groupBy("day").agg(F.count(F.lit(1)).alias("nfts_sold_daily"))
    return newest_first(outflow_columns(daily), "day").select(*OUTFLOW_COLUMNS)


# --- trade ledger ----------------------------------------------------------

def wallet_sides(trades: DataFrame, wallet: bytes, start: dt.date, dates_checked: bool = False) -> DataFrame:
    """The wallet's side rows of base trades from ``start`` on, with ``__start``."""
    rows = since(on_chain(involving(trades, wallet, "seller", "buyer")), "block_time", start,
                 _date_col(dates_checked, "block_date"))
    return (trade_sides(rows).where(F.col("wallet") == F.lit(wallet))
            .withColumn("__start", F.lit(start_timestamp(start))))


def trade_ledger(tables, wallet: str, period: str = "Past Month",
                 as_of: dt.date | None = None, split_fee: bool = False,
                 asof_price: bool = False) -> DataFrame:
    """One row per NFT trade of the wallet on base, newest first.

    direction is SELL when the wallet sold (also to itself), else BUY;
    amount_eth is the USD amount over the WETH price of the trade's minute,
    negative for buys and NULL without a usable price; gas_eth_spent is the
    fee of the trade's transaction when the wallet sent it in the period
    (charged in full to each trade in it), else 0. daily_eth_pnl and
    cumulative_eth_pnl sum net_eth_flow over the day and over all trades up
    to this time; NULL nets are skipped. Amounts in any currency go through
    USD, and an unsold purchase shows as an outflow: this is cash flow, not
    matched profit.

    ``split_fee`` and ``asof_price`` select the two variants described in
    :func:`chainlens.operators.ledger.ledger_rows`.
    """
    w, start = _scope(wallet, period, as_of, calendar_start)
    sides = wallet_sides(tables.nft_trades, w, start, tables.dates_checked)
    prices = tables.prices
    if not asof_price:
        prices = prices.where(F.col("minute") >= F.lit(start_timestamp(start)))
    txs = since(sent_by(tables.transactions, w), "block_time", start,
                _date_col(tables.dates_checked, "block_date"))
    rows = ledger_rows(sides, prices, tables.erc20_tokens, txs,
                       split_fee=split_fee, asof_price=asof_price)
    ledger = with_ledger_totals(rows)
    return ledger.orderBy(F.col("time").desc(), "tx_hash", "nft_contract_address",
                          "token_id").select(*LEDGER_COLUMNS)


# --- top collections -------------------------------------------------------

def collection_names(collections: DataFrame, chain: str = "base") -> DataFrame:
    """(nft_contract_address, collection_name) of the chain's listed collections."""
    return on_chain(collections, chain).select(
        F.col("contract_address").alias("nft_contract_address"),
        F.col("name").alias("__name"))


def named(totals: DataFrame, collections: DataFrame) -> DataFrame:
    """Left-join collection names; unlisted or unnamed ones read 'Unknown Collection'."""
    return totals.join(collection_names(collections), "nft_contract_address", "left").withColumn(
        "collection_name", F.coalesce(F.col("__name"), F.lit(UNKNOWN_COLLECTION))).drop("__name")


def with_links(df: DataFrame) -> DataFrame:
    return df.withColumn("opensea_link", marketplace_link(F.col("nft_contract_address"))) \
             .withColumn("basescan_link", explorer_link(F.col("nft_contract_address")))


def top_collections(tables, wallet: str, period: str = "Past Month",
                    as_of: dt.date | None = None, top_n: int = 10,
                    in_eth: bool = False) -> DataFrame:
    """The wallet's collections ranked by realized profit, best first.

    Each BUY of a token in the period is paired with every strictly later
    SELL of it (so buy, sell, buy, sell gives three pairs); profit is sell
    amount minus buy amount in the trade's own currency, unconverted, and
    items_sold counts pairs. Collections whose total is above zero are
    ranked by total, then contract, and the first ``top_n`` are kept, with
    marketplace and explorer links. Periods use the fixed-day rule.

    With ``in_eth`` every amount is first converted to ETH through its USD
    value and the WETH price of its minute (each quote of that minute
    yielding its own pairs).
    """
    if top_n is None or top_n < 0:
        raise ValueError(f"top_n must be a non-negative integer, got {top_n!r}")
    w, start = _scope(wallet, period, as_of, fixed_start)
    sides = wallet_sides(tables.nft_trades, w, start, tables.dates_checked)
    amount_col = "amount_original"
    if in_eth:
        sides = with_minute_price(sides, weth_minute_prices(tables.prices)).withColumn(
            "amount_eth", usd_to_eth(F.col("amount_usd"), F.col("eth_usd_price")))
        amount_col = "amount_eth"
    totals = pair_totals(sell_pair_stats(sides, [], amount_col), ["nft_contract_address"])
    ranked = (named(totals, tables.nft_collections)
              .where(F.col("total_profit_eth") > 0)
              .orderBy(F.col("total_profit_eth").desc(), "nft_contract_address")
              .limit(top_n))
    return with_links(ranked).select(*TOP_COLUMNS)


def wallet_dashboard(tables, wallet: str, period: str = "Past Month",
                     as_of: dt.date | None = None, top_n: int = 10) -> dict[str, DataFrame]:
    """The five reports for one wallet and period, keyed by report name."""
    parse_wallet(wallet)
    return {
        "gas_spend": gas_spend(tables.transactions, wallet, period, as_of, tables.dates_checked),
        "activity_counts": activity_counts(tables, wallet, period, as_of),
        "nft_outflow": nft_outflow(tables, wallet, period, as_of),
        "trade_ledger": trade_ledger(tables, wallet, period, as_of),
        "top_collections": top_collections(tables, wallet, period, as_of, top_n),
    }
