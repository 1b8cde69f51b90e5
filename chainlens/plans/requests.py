"""Reports for a whole table of report requests at once.

A request names a wallet (as typed), a period label, an ``as_of`` day (NULL
meaning today) and, for the ranking, ``top_n``. Requests are validated
column-wise; every valid request is then answered alone, also when several
name the same wallet, and the results carry its ``request_id``.

The plans are built for many requests over large tables. Fact rows are first
narrowed to the requested wallets (a semi-join against a broadcast set whose
size is checked) and, for the daily reports, pre-aggregated per wallet and
day before meeting the requests. A wallet that holds a large share of the
rows thus becomes a few hundred daily rows before any request join, and
requests sharing a wallet reuse the same aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.addresses import wallet_from_text
from chainlens.functions.fees import fee_wei, wei_to_eth_6dp
from chainlens.functions.periods import (
    PERIOD_LABELS, calendar_start_col, fixed_start_col, today_utc)
from chainlens.operators.activity import KINDS, activity_sources, kind_counts, tagged_union
from chainlens.operators.ledger import LEDGER_COLUMNS, ledger_rows, with_ledger_totals
from chainlens.operators.pairs import buy_pair_stats, daily_pair_stats, pair_totals
from chainlens.operators.scope import broadcast_if_small, on_chain, parties, since
from chainlens.operators.trades import trade_sides
from chainlens.plans.reports import (
    ACTIVITY_COLUMNS, ACTIVITY_DAILY, GAS_COLUMNS, OUTFLOW_COLUMNS, TOP_COLUMNS,
    activity_columns, daily_fee_columns, named, outflow_columns, with_links)

VALIDATION_COLUMNS = ["request_id", "wallet", "valid", "as_of_used", "calendar_start",
                      "fixed_start", "top_n_ok"]


def _parsed(requests: DataFrame, today: dt.date | None) -> DataFrame:
    today = today or today_utc()
    wallet = wallet_from_text(F.col("wallet_text"))
    as_of = F.coalesce(F.col("as_of"), F.lit(today))
    return requests.select(
        "request_id", wallet.alias("wallet"), wallet.isNotNull().alias("valid"),
        as_of.alias("as_of_used"),
        calendar_start_col(F.col("period"), as_of).alias("calendar_start"),
        fixed_start_col(F.col("period"), as_of).alias("fixed_start"),
        (F.col("top_n").isNotNull() & (F.col("top_n") >= 0)).alias("top_n_ok"), "top_n")


def request_validation(requests: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Parse every request; invalid ones stay visible with ``valid`` false.

    The wallet text loses surrounding spaces and tabs and one leading
    ``0x``/``0X``; the rest must be exactly 40 hex digits. ``as_of_used`` is
    ``as_of`` or ``today``; both period starts follow from the label.
    """
    return _parsed(requests, today).select(*VALIDATION_COLUMNS)


def valid_requests(requests: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Valid requests with their parsed wallet, starts and ``top_n``."""
    return _parsed(requests, today).where("valid")


def _wallet_set(scope: DataFrame) -> DataFrame:
    """Distinct requested wallets (column ``__w``), broadcast when few."""
    return broadcast_if_small(scope.select(F.col("wallet").alias("__w")).distinct())


def _requested(df: DataFrame, col: str, wallets: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is one of the requested wallets."""
    return df.join(wallets, F.col(col) == F.col("__w"), "left_semi")


def _first_start(scope: DataFrame, start_col: str) -> dt.date | None:
    """The earliest start any request asks for; no report reads older rows."""
    return scope.agg(F.min(start_col)).first()[0]


def _recent(tables, df: DataFrame, time_col: str, start: dt.date | None) -> DataFrame:
    """Rows from ``start`` on, pruned by date partition too where the tables' dates are checked."""
    if start is None:
        return df
    return since(df, time_col, start, time_col.replace("time", "date") if tables.dates_checked else None)


# --- daily reports ---------------------------------------------------------

def daily_fees(transactions: DataFrame) -> DataFrame:
    """(wallet, day, tx_rows, fee_wei) per sender and UTC day; exact wei sums."""
    return transactions.groupBy(F.col("from").alias("wallet"),
                                F.to_date("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.sum(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("fee_wei"))


def gas_spend_by_request(tables, requests: DataFrame, today: dt.date | None = None) -> DataFrame:
    """The daily gas report for every valid request, prefixed by request_id."""
    scope = valid_requests(requests, today).select("request_id", "wallet", "calendar_start")
    recent = _recent(tables, tables.transactions, "block_time", _first_start(scope, "calendar_start"))
    fees = daily_fees(_requested(recent, "from", _wallet_set(scope)))
    per = scope.join(fees, "wallet").where(F.col("day") >= F.col("calendar_start"))
    out = daily_fee_columns(per.select("request_id", "day", "fee_wei"), ["request_id"])
    return out.select("request_id", *GAS_COLUMNS)


def daily_kind_counts(tables, wallets: DataFrame | None = None, start: dt.date | None = None) -> DataFrame:
    """(wallet, day, one count per kind) over all activity sources, from ``start`` on.

    Each source row counts once for each distinct non-NULL party.
    """
    parts = []
    for kind, df, tcol in activity_sources(tables):
        ev = _recent(tables, df, tcol, start).select(F.explode(parties(F.col("from"), F.col("to"))).alias("wallet"),
                       F.to_date(tcol).alias("day"), F.lit(kind).alias("kind"))
        parts.append(ev if wallets is None else _requested(ev, "wallet", wallets))
    return tagged_union(parts).groupBy("wallet", "day").agg(
        *kind_counts("kind", dict(zip(KINDS, ACTIVITY_DAILY))))


def activity_counts_by_request(tables, requests: DataFrame,
                               today: dt.date | None = None) -> DataFrame:
    """The daily activity-count report for every valid request."""
    scope = valid_requests(requests, today).select("request_id", "wallet", "calendar_start")
    daily = daily_kind_counts(tables, _wallet_set(scope), _first_start(scope, "calendar_start"))
    per = scope.join(daily, "wallet").where(F.col("day") >= F.col("calendar_start"))
    out = activity_columns(per.select("request_id", "day", *ACTIVITY_DAILY), ["request_id"])
    return out.select("request_id", *ACTIVITY_COLUMNS)


def daily_outflow(tables, wallets: DataFrame | None = None, start: dt.date | None = None) -> DataFrame:
    """(wallet, day, nfts_sold_daily): outbound ERC-721 and single ERC-1155 rows."""
    parts = [_recent(tables, df, "evt_block_time", start)
             .select(F.col("from").alias("wallet"), F.to_date("evt_block_time").alias("day"))
             for df in (tables.erc721_transfers, tables.erc1155_single)]
    rows = tagged_union(parts)
    if wallets is not None:
        rows = _requested(rows, "wallet", wallets)
    return rows.groupBy("wallet", "day").agg(F.count(F.lit(1)).alias("nfts_sold_daily"))


def nft_outflow_by_request(tables, requests: DataFrame,
                           today: dt.date | None = None) -> DataFrame:
    """The daily NFT outflow report for every valid request."""
    scope = valid_requests(requests, today).select("request_id", "wallet", "calendar_start")
    daily = daily_outflow(tables, _wallet_set(scope), _first_start(scope, "calendar_start"))
    per = scope.join(daily, "wallet").where(F.col("day") >= F.col("calendar_start"))
    out = outflow_columns(per.select("request_id", "day", "nfts_sold_daily"), ["request_id"])
    return out.select("request_id", *OUTFLOW_COLUMNS)


def period_gas_totals(tables, requests: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Per valid request, the wallet's gas in each of the five standard periods.

    The request's own label is ignored; each total is the exact wei sum from
    that label's calendar start on, rounded half-up to six decimals, 0 when
    nothing was sent.
    """
    scope = valid_requests(requests, today).select("request_id", "wallet", "as_of_used")
    fees = daily_fees(_requested(tables.transactions, "from", _wallet_set(scope)))
    per = scope.join(fees.select("wallet", "day", "fee_wei"), "wallet", "left")
    names = ["week_gas_eth", "month_gas_eth", "three_months_gas_eth", "year_gas_eth",
             "all_time_gas_eth"]
    aggs = []
    for label, name in zip(PERIOD_LABELS, names):
        start = calendar_start_col(F.lit(label), F.col("as_of_used"))
        total = F.sum(F.when(F.col("day") >= start, F.col("fee_wei")))
        aggs.append(wei_to_eth_6dp(F.coalesce(total, F.lit(0).cast("decimal(38,0)"))).alias(name))
    return per.groupBy("request_id").agg(*aggs)


# --- trades ----------------------------------------------------------------

def _wallet_sides(tables, wallets: DataFrame, first: dt.date | None) -> DataFrame:
    """Side rows of the requested wallets' base trades from ``first`` on."""
    return _requested(trade_sides(on_chain(_recent(tables, tables.nft_trades, "block_time", first))), "wallet", wallets)


def trade_ledger_by_request(tables, requests: DataFrame, today: dt.date | None = None,
                            split_fee: bool = False, asof_price: bool = False) -> DataFrame:
    """The per-trade ledger for every valid request; totals are per request.

    Trades are valued and shuffled once per wallet and repeated for its requests
    only in the finished table. Running totals are split by day, so a very
    active wallet neither lands in one task nor touches other requests' rows.
    """
    scope = valid_requests(requests, today).select("request_id", "wallet", "calendar_start")
    wallets = _wallet_set(scope)
    first = _first_start(scope, "calendar_start")
    sides = _wallet_sides(tables, wallets, first)
    txs = _requested(_recent(tables, tables.transactions, "block_time", first), "from", wallets)
    txs = txs.join(sides.select("tx_hash").distinct(), F.col("hash") == F.col("tx_hash"),
                   "left_semi")
    rows = ledger_rows(sides, tables.prices, tables.erc20_tokens, txs,
                       split_fee=split_fee, asof_price=asof_price, any_start=True)
    periods = scope.withColumnRenamed("calendar_start", "__start")
    return with_ledger_totals(rows, periods).select("request_id", *LEDGER_COLUMNS)


def top_collections_by_request(tables, requests: DataFrame,
                               today: dt.date | None = None) -> DataFrame:
    """The collection ranking for every valid request with a usable top_n.

    ``rank`` is the position 1, 2, ... by total profit descending, then
    contract ascending; ranks above the request's top_n are dropped.

    A pair lies in a period if its BUY does. So pairs are totalled once per wallet, collection and
    day of the BUY, and a period adds up its days. Requests for the same period share one ranking.
    """
    scope = (valid_requests(requests, today).where("top_n_ok")
             .select("request_id", "wallet", "fixed_start", "top_n"))
    sides = _wallet_sides(tables, _wallet_set(scope), _first_start(scope, "fixed_start"))
    collection = ["wallet", "nft_contract_address"]
    daily = daily_pair_stats(buy_pair_stats(sides).repartition(*collection), collection)
    periods = broadcast_if_small(scope.select("wallet", "fixed_start").distinct())
    per = daily.join(periods, "wallet").where(F.col("day") >= F.col("fixed_start"))
    totals = pair_totals(per, [*collection, "fixed_start"])
    positive = named(totals.where(F.col("total_profit_eth") > 0), tables.nft_collections)
    order = Window.partitionBy("wallet", "fixed_start").orderBy(F.col("total_profit_eth").desc(),
                                                                "nft_contract_address")
    ranked = positive.withColumn("rank", F.row_number().over(order))
    kept = ranked.join(broadcast_if_small(scope), ["wallet", "fixed_start"]).where(F.col("rank") <= F.col("top_n"))
    return with_links(kept).select("request_id", "rank", *TOP_COLUMNS)
