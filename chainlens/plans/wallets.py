"""Per-wallet tables over whole chain tables, for every wallet at once.

These are the all-wallet forms of the reports (daily fees, outflow and
activity per address), the row-level tables behind them (activity events,
trade sides, valuation, gas payers, buy/sell pairs) and wallet rankings.
Every aggregate is grouped by wallet (and day), so Spark combines partial
aggregates before the shuffle and a busy wallet shrinks to one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.fees import fee_wei, wei_to_eth, wei_to_eth_6dp
from chainlens.functions.periods import ALL_TIME_FLOOR, calendar_start, start_timestamp, today_utc
from chainlens.operators.activity import activity_events
from chainlens.operators.ledger import ledger_rows
from chainlens.operators.pairs import all_pairs, fifo_matches, fifo_open_buys, pair_totals, sell_pair_stats, total_profit
from chainlens.operators.scope import on_chain, since
from chainlens.operators.windows import next_rows
from chainlens.operators.trades import (
    trade_sides, usd_to_eth, weth_minute_prices, with_currency, with_minute_price)
from chainlens.functions.addresses import DEAD_ADDRESS, ZERO_ADDRESS
from chainlens.plans.reports import named
from chainlens.plans.requests import daily_fees, daily_kind_counts, daily_outflow


def daily_gas_by_sender(transactions: DataFrame) -> DataFrame:
    """Exact daily and running fees in wei for every sender over the whole table."""
    daily = daily_fees(transactions)
    run = Window.partitionBy("wallet").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("wallet", "day", "tx_rows", "fee_wei",
                        F.sum("fee_wei").over(run).alias("cumulative_fee_wei"))


def daily_nft_outflow_by_sender(tables) -> DataFrame:
    """Daily and running count of outbound single NFT transfers per sender,
    including the all-zero sender of mints."""
    daily = daily_outflow(tables).withColumnRenamed("nfts_sold_daily", "nfts_out")
    run = Window.partitionBy("wallet").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("wallet", "day", "nfts_out",
                        F.sum("nfts_out").over(run).cast("long").alias("nfts_out_total"))


def daily_activity_by_wallet(tables) -> DataFrame:
    """Daily activity counts by kind for every address, whole history."""
    names = ["tx_count", "internal_count", "erc20_count", "erc721_count", "erc1155_count"]
    daily = daily_kind_counts(tables)
    src = ["tx_count", "internal_count", "erc20_transfer_count", "erc721_transfer_count",
           "erc1155_transfer_count"]
    out = daily.select("wallet", "day", *[F.col(s).alias(n) for s, n in zip(src, names)])
    return out.withColumn("daily_total", sum(F.col(n) for n in names))


def wallet_first_seen(tables) -> DataFrame:
    """First and last activity of every address, and on how many UTC days it was active.

    Activity is any row of the activity report's sources (transactions,
    successful traces, ERC-20, ERC-721 and ERC-1155 transfers) naming the
    address as sender or recipient; ``activity_rows`` counts such rows,
    repeats included. Rows are first combined per address and day, so the
    busiest address reaches the final shuffle as one row per day.
    """
    ev = activity_events(tables)
    daily = ev.groupBy("wallet", "day").agg(
        F.min("time").alias("__first"), F.max("time").alias("__last"),
        F.count(F.lit(1)).alias("__rows"))
    return daily.groupBy("wallet").agg(
        F.min("__first").alias("first_time"), F.max("__last").alias("last_time"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("__rows").cast("long").alias("activity_rows"))


def wallet_reactivations(tables, min_idle_days: int = 30) -> DataFrame:
    """Days on which an address became active again after at least
    ``min_idle_days`` days without any activity.

    Activity is the same as in :func:`wallet_first_seen`. Each row gives the
    day, the previous active day, the idle days in between and the activity
    rows of the day. Rows are reduced to one per address and day
    (map-side combined) before the window, so the busiest address reaches it
    as one row per active day.
    """
    daily = activity_events(tables).groupBy("wallet", "day").agg(
        F.count(F.lit(1)).alias("activity_rows"))
    before = F.lag("day").over(Window.partitionBy("wallet").orderBy("day"))
    gaps = daily.select("wallet", "day", before.alias("previous_day"), "activity_rows")
    idle = F.datediff(F.col("day"), F.col("previous_day")) - 1
    return gaps.select("wallet", "day", "previous_day", idle.alias("idle_days"),
                       "activity_rows").where(F.col("idle_days") >= F.lit(min_idle_days))


def wallet_activity_events(tables) -> DataFrame:
    """Every activity row of every wallet, tagged by kind and direction."""
    return activity_events(tables)


def base_trade_sides(trades: DataFrame) -> DataFrame:
    """SELL and BUY rows of every base trade (a self-trade gives only SELL)."""
    cols = ["wallet", "direction", "block_time", "block_date", "tx_hash", "sub_tx_trade_id",
            "project", "nft_contract_address", "token_id", "currency_contract",
            "amount_original", "amount_usd"]
    return trade_sides(on_chain(trades)).select(*cols)


def trade_valuation(tables) -> DataFrame:
    """Every base trade valued in ETH at the WETH price of its exact minute.

    One row per trade and matching quote and token row; ``amount_eth`` is
    unsigned and NULL without a usable price or USD amount.
    """
    trades = on_chain(tables.nft_trades).select(
        "tx_hash", "sub_tx_trade_id", "block_time", "amount_usd", "currency_contract")
    valued = with_currency(with_minute_price(trades, weth_minute_prices(tables.prices)),
                           tables.erc20_tokens)
    return valued.select("tx_hash", "sub_tx_trade_id", "block_time", "amount_usd",
                         "eth_usd_price",
                         usd_to_eth(F.col("amount_usd"), F.col("eth_usd_price")).alias("amount_eth"),
                         "original_currency")


def trade_gas_payers(tables) -> DataFrame:
    """Who paid the gas of each transaction holding base trades, and how much.

    One row per transactions row whose hash holds base trades. The payer is
    the sender; its role is 'seller' if it sold in one of the trades, else
    'buyer' if it bought, else 'other'.
    """
    trades = on_chain(tables.nft_trades).select("tx_hash", "seller", "buyer")
    counts = trades.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("trade_rows"))
    txs = tables.transactions.join(counts.select("tx_hash"),
                                   F.col("hash") == F.col("tx_hash"), "left_semi").select(
        F.col("hash").alias("tx_hash"), F.col("from").alias("payer"),
        wei_to_eth(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("gas_eth"))
    payers = txs.select("tx_hash", "payer").distinct()
    roles = payers.join(trades, "tx_hash").groupBy("tx_hash", "payer").agg(
        F.max((F.col("seller") == F.col("payer")).cast("int")).alias("__sold"),
        F.max((F.col("buyer") == F.col("payer")).cast("int")).alias("__bought"))
    role = (F.when(F.col("__sold") == 1, "seller").when(F.col("__bought") == 1, "buyer")
            .otherwise("other"))
    return (txs.join(roles, ["tx_hash", "payer"]).join(counts, "tx_hash")
            .select("tx_hash", "payer", "trade_rows", role.alias("payer_role"), "gas_eth"))


def buy_sell_pairs(trades: DataFrame) -> DataFrame:
    """Every purchase paired with each later sale of the same token by the
    same wallet, all times; repeated rows pair again."""
    return all_pairs(trade_sides(on_chain(trades)))


def _floor_stats(trades: DataFrame) -> DataFrame:
    sides = trade_sides(since(on_chain(trades), "block_time", ALL_TIME_FLOOR))
    return sell_pair_stats(sides, ["wallet"])


def collection_profit_summary(tables) -> DataFrame:
    """Realized profit per wallet and collection from buy-then-sell pairs
    since the floor date, losses kept, named like the ranking."""
    totals = pair_totals(_floor_stats(tables.nft_trades), ["wallet", "nft_contract_address"])
    return named(totals, tables.nft_collections).select(
        "wallet", "nft_contract_address", "collection_name", "total_profit_eth",
        "items_sold", "last_sale_time")


def top_profitable_wallets(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` wallets with the highest realized pair profit since the floor."""
    if n is None or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    stats = _floor_stats(trades).where(F.col("pairs") > 0)
    per = stats.groupBy("wallet").agg(total_profit().alias("total_profit"),
                                      F.sum("pairs").alias("items_sold"))
    top = (per.where(F.col("total_profit").isNotNull())
           .orderBy(F.col("total_profit").desc(), "wallet").limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("total_profit").desc(), "wallet"))
    return top.select(rank.alias("rank"), "wallet", "total_profit", "items_sold")


def fifo_realized_pnl(trades: DataFrame) -> DataFrame:
    """Profit per sale, each sale matched to the oldest unmatched earlier
    purchase of the token by the same wallet (exact repeated rows once)."""
    return fifo_matches(trade_sides(on_chain(trades).distinct()))


def open_nft_positions(trades: DataFrame) -> DataFrame:
    """Every NFT purchase that no sale has used up, with its cost and its value today.

    Purchases are used up in the order of :func:`fifo_realized_pnl`. ``floor_usd`` is the lowest price per item
    on the latest day on which the collection had a trade with a price; ``unrealized_usd`` values the purchase at
    it, less the cost. Both are NULL where a price is missing. NFTs that left the wallet by a transfer still count.
    """
    rows = on_chain(trades).distinct()
    floors = (rows.where("amount_usd > 0 AND number_of_items > 0")
              .groupBy("nft_contract_address", F.to_date("block_time").alias("day"))
              .agg(F.min(F.col("amount_usd") / F.col("number_of_items")).alias("floor"))
              .groupBy("nft_contract_address").agg(F.max_by("floor", "day").alias("floor_usd")))
    held = fifo_open_buys(trade_sides(rows)).join(floors, "nft_contract_address", "left")
    return held.select("tx_hash", "sub_tx_trade_id", "wallet", "nft_contract_address", "token_id", F.col("block_time").alias("bought_at"),
                       F.col("amount_usd").alias("cost_usd"), "floor_usd",
                       (F.col("floor_usd") * F.col("number_of_items") - F.col("amount_usd")).alias("unrealized_usd"))


def nft_outflow_by_reason(tables) -> DataFrame:
    """Why NFTs left each wallet, per UTC day: sold, moved to itself, burnt or given away.

    ERC-721 and single ERC-1155 transfers count once each, under the first reason that fits, whatever
    their quantity; mints are left out. A transfer is a sale if a base trade of the same transaction has its sender as
    seller of the same token.
    """
    moves = [df.select("evt_tx_hash", "evt_index", "contract_address", F.col(token).alias("token_id"), "from", "to",
                       F.to_date("evt_block_time").alias("day")).distinct()
             for df, token in ((tables.erc721_transfers, "token_id"), (tables.erc1155_single, "id"))]
    left = moves[0].unionByName(moves[1]).where(F.col("from") != F.lit(ZERO_ADDRESS))
    sales = on_chain(tables.nft_trades).select(
        F.col("tx_hash").alias("evt_tx_hash"), F.col("nft_contract_address").alias("contract_address"), "token_id",
        F.col("seller").alias("from"), F.lit(True).alias("traded")).distinct()
    reason = (F.when(F.col("traded"), "sold").when(F.col("from") == F.col("to"), "self_moved")
              .when(F.col("to").isin(F.lit(ZERO_ADDRESS), F.lit(DEAD_ADDRESS)), "burnt").otherwise("given"))
    named_moves = left.join(sales, ["evt_tx_hash", "contract_address", "token_id", "from"], "left").withColumn("reason", reason)
    return named_moves.groupBy(F.col("from").alias("wallet"), "day").agg(
        *[F.count_if(F.col("reason") == name).alias(name) for name in ("sold", "self_moved", "burnt", "given")])


def nft_holding_periods(trades: DataFrame, quick_flip_hours: float = 24.0) -> DataFrame:
    """How long each wallet held the NFTs it sold, from FIFO-matched sales.

    Every sale of :func:`fifo_realized_pnl` that found an earlier purchase
    is one holding, from that purchase to the sale. Per wallet:
    ``matched_sales`` and ``unmatched_sales`` (sales with nothing bought
    before, such as mints or transfers in), the mean, shortest and longest
    holding in hours, ``quick_flips`` (holdings shorter than
    ``quick_flip_hours``) and ``realized_profit``, the sum of sell minus buy
    amounts over matched sales with both amounts (unconverted, NULL if none).
    """
    m = fifo_realized_pnl(trades)
    matched = F.col("buy_time").isNotNull()
    hours = F.when(matched, (F.unix_micros("sell_time") - F.unix_micros("buy_time"))
                   / F.lit(3_600_000_000.0))
    return m.groupBy("wallet").agg(
        F.count(hours).alias("matched_sales"),
        F.sum(F.when(matched, 0).otherwise(1)).cast("long").alias("unmatched_sales"),
        F.avg(hours).alias("avg_hold_hours"),
        F.min(hours).alias("min_hold_hours"),
        F.max(hours).alias("max_hold_hours"),
        F.sum(F.when(hours < F.lit(quick_flip_hours), 1).otherwise(0)).cast("long")
        .alias("quick_flips"),
        F.sum("profit").alias("realized_profit"))


def failed_gas_by_wallet(transactions: DataFrame) -> DataFrame:
    """Gas fees every sender paid for transactions that failed.

    Failed transactions still pay their fee. Per sender: distinct
    transactions and failed ones, the exact fee sums in wei for both, the
    failed fee rounded to six ETH decimals and the failed share of all fees
    (NULL when the sender paid nothing). A repeated transaction row counts
    once; only ``success = false`` counts as failed.
    """
    tx = transactions.select("hash", "from", "gas_used", "gas_price", "success").distinct()
    fee = fee_wei(F.col("gas_used"), F.col("gas_price"))
    failed = F.col("success") == F.lit(False)
    per = tx.groupBy(F.col("from").alias("wallet")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("failed_transactions"),
        F.sum(fee).alias("fee_wei"),
        F.coalesce(F.sum(F.when(failed, fee)), F.lit(0).cast("decimal(38,0)"))
        .alias("failed_fee_wei"))
    share = F.col("failed_fee_wei").cast("double") / F.nullif(
        F.col("fee_wei").cast("double"), F.lit(0.0))
    return per.select("wallet", "transactions", "failed_transactions", "fee_wei",
                      "failed_fee_wei", wei_to_eth_6dp(F.col("failed_fee_wei"))
                      .alias("failed_gas_eth"), share.alias("failed_fee_share"))


def wallet_pnl_summary(tables) -> DataFrame:
    """Lifetime ('All Time') NFT cash flow of every trading wallet, as the
    trade ledger totals it."""
    start = ALL_TIME_FLOOR
    sides = trade_sides(since(on_chain(tables.nft_trades), "block_time", start)).withColumn(
        "__start", F.lit(start_timestamp(start)))
    txs = tables.transactions.join(sides.select("tx_hash").distinct(),
                                   F.col("hash") == F.col("tx_hash"), "left_semi")
    rows = ledger_rows(sides, tables.prices, tables.erc20_tokens, txs)
    return rows.groupBy("wallet").agg(
        F.sum(F.when(F.col("direction") == "BUY", 1).otherwise(0)).cast("long").alias("buy_rows"),
        F.sum(F.when(F.col("direction") == "SELL", 1).otherwise(0)).cast("long").alias("sell_rows"),
        F.sum(F.when(F.col("amount_eth").isNull(), 1).otherwise(0)).cast("long").alias("unpriced_rows"),
        F.sum("gas_eth_spent").alias("gas_eth"),
        F.sum("net_eth_flow").alias("net_eth"))


def top_gas_spenders(transactions: DataFrame, period: str = "All Time",
                     as_of: dt.date | None = None, n: int = 10) -> DataFrame:
    """The ``n`` senders that paid the most gas from the period's start."""
    if n is None or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    start = calendar_start(period, as_of or today_utc())
    per = since(transactions, "block_time", start).groupBy(F.col("from").alias("wallet")).agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.sum(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("fee"))
    top = per.where(F.col("fee").isNotNull()).orderBy(F.col("fee").desc(), "wallet").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("fee").desc(), "wallet"))
    return top.select(rank.alias("rank"), "wallet", "tx_rows",
                      wei_to_eth_6dp(F.col("fee")).alias("fee_eth"))


def selling_streaks(tables) -> DataFrame:
    """Longest run of consecutive days on which each address sent out NFTs.

    Active days are numbered per address; consecutive days share
    ``day - number``, which labels each run (gaps and islands).
    """
    days = daily_outflow(tables).select("wallet", "day")
    by_day = Window.partitionBy("wallet").orderBy("day")
    runs = days.withColumn("__run", F.date_sub(F.col("day"), F.row_number().over(by_day)))
    runs = runs.groupBy("wallet", "__run").agg(
        F.count(F.lit(1)).alias("__len"), F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"))
    best = Window.partitionBy("wallet").orderBy(F.col("__len").desc(), "streak_start")
    total = Window.partitionBy("wallet")
    ranked = runs.select("*", F.row_number().over(best).alias("__pos"),
                         F.sum("__len").over(total).alias("active_days"))
    return ranked.where(F.col("__pos") == 1).select(
        "wallet", F.col("active_days").cast("long").alias("active_days"),
        F.col("__len").cast("long").alias("longest_streak_days"), "streak_start", "streak_end")


def self_trades(trades: DataFrame) -> DataFrame:
    """Wallets that traded NFTs with themselves on base."""
    rows = on_chain(trades).where(F.col("seller") == F.col("buyer"))
    return rows.groupBy(F.col("seller").alias("wallet")).agg(
        F.count(F.lit(1)).alias("self_trade_rows"), F.sum("amount_usd").alias("usd_volume"),
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"))


ROUND_TRIP_COLUMNS = ["nft_contract_address", "token_id", "seller", "buyer", "project",
                      "block_time", "tx_hash", "amount_usd", "return_project", "return_time",
                      "return_tx_hash", "return_amount_usd", "hours_apart"]


def round_trip_trades(trades: DataFrame) -> DataFrame:
    """Base NFT trades that the token's very next trade reverses.

    A sells a token to B and the next trade of that token (by time, block,
    transaction hash, trade id) is B selling it back to A: the token ends
    where it started and both sides show volume, a wash-trading signal
    beside self-trades (which are left out here). Each row is the outgoing
    trade with the returning one beside it and the hours between them.
    Repeated trade rows count once; the next trade is found with a day-split
    window, so a heavily traded token is not ordered in one task.
    """
    rows = (on_chain(trades)
            .select("tx_hash", "sub_tx_trade_id", "block_time", "block_number", "project",
                    "nft_contract_address", "token_id", "seller", "buyer", "amount_usd")
            .distinct())
    carry = ["seller", "buyer", "project", "block_time", "tx_hash", "amount_usd"]
    paired = next_rows(rows, ["nft_contract_address", "token_id"], "block_time",
                       ["block_number", "tx_hash", "sub_tx_trade_id"], carry, prefix="__n_")
    back = ((F.col("seller") != F.col("buyer")) & (F.col("__n_seller") == F.col("buyer"))
            & (F.col("__n_buyer") == F.col("seller")))
    hours = (F.unix_micros("__n_block_time") - F.unix_micros("block_time")) / F.lit(3.6e9)
    return paired.where(back).select(
        "nft_contract_address", "token_id", "seller", "buyer", "project", "block_time",
        "tx_hash", "amount_usd", F.col("__n_project").alias("return_project"),
        F.col("__n_block_time").alias("return_time"),
        F.col("__n_tx_hash").alias("return_tx_hash"),
        F.col("__n_amount_usd").alias("return_amount_usd"), hours.alias("hours_apart"))


def _directed_parties(transactions: DataFrame) -> DataFrame:
    """(wallet, other) both ways for every transaction with two distinct parties."""
    tx = transactions.where(F.col("to").isNotNull() & (F.col("from") != F.col("to")))
    return tx.select(F.explode(F.array(
        F.struct(F.col("from").alias("wallet"), F.col("to").alias("other")),
        F.struct(F.col("to").alias("wallet"), F.col("from").alias("other")))).alias("p")
    ).select("p.wallet", "p.other")


def wallet_counterparties(transactions: DataFrame) -> DataFrame:
    """Rows sent and received and the exact number of distinct counterparties
    of every address in transactions."""
    ends = transactions.select(F.explode(F.array(
        F.struct(F.col("from").alias("wallet"), F.lit(1).alias("s"), F.lit(0).alias("r")),
        F.struct(F.col("to").alias("wallet"), F.lit(0).alias("s"), F.lit(1).alias("r")))).alias("e")
    ).select("e.*").where(F.col("wallet").isNotNull())
    counts = ends.groupBy("wallet").agg(F.sum("s").cast("long").alias("sent_rows"),
                                        F.sum("r").cast("long").alias("received_rows"))
    partners = (_directed_parties(transactions).distinct().groupBy("wallet")
                .agg(F.count(F.lit(1)).alias("counterparties")))
    return counts.join(partners, "wallet", "left").select(
        "wallet", "sent_rows", "received_rows",
        F.coalesce(F.col("counterparties"), F.lit(0)).cast("long").alias("counterparties"))


def linked_trader_groups(trades: DataFrame) -> DataFrame:
    """Wallets connected through chains of base NFT trades with each other.

    Every seller and buyer is a node and each trade between two different
    wallets an edge; group_id is the smallest address of the component.
    """
    from chainlens.operators.graph import connected_components

    base = on_chain(trades)
    nodes = base.select(F.explode(F.array("seller", "buyer")).alias("node"))
    edges = base.select(F.col("seller").alias("src"), F.col("buyer").alias("dst"))
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("wallet"), F.col("component").alias("group_id"),
                        F.col("component_size").alias("group_size"))


FIRST_SALE_COLUMNS = ["nft_contract_address", "token_id", "minter", "mint_time", "sale_time",
                      "sale_tx_hash", "seller", "buyer", "amount_usd", "hours_to_sale",
                      "sold_by_minter"]

# The all-zero address ERC-721 tokens are minted from.
_MINT_SOURCE = bytes(20)


def first_sales_after_mint(erc721: DataFrame, trades: DataFrame) -> DataFrame:
    """Every minted ERC-721 token with its first base marketplace sale.

    A mint is a transfer from the all-zero address; a token's mint is its
    first in chain order (block, log index, hash). Its first sale is the
    earliest base trade of the token (by time, block, hash, trade id) in the
    mint's block or later. ``sold_by_minter`` marks flips by the wallet that
    minted; unsold tokens keep NULL sale columns. Each token has one mint
    row, so the join to trades is one-to-one per trade, and both minimums
    combine map-side before their shuffles.
    """
    mints = (erc721.where(F.col("from") == F.lit(_MINT_SOURCE))
             .groupBy(F.col("contract_address").alias("nft_contract_address"), "token_id")
             .agg(F.min(F.struct("evt_block_number", "evt_index", "evt_tx_hash",
                                 "evt_block_time", "to")).alias("__mint")))
    rows = (on_chain(trades)
            .select("tx_hash", "sub_tx_trade_id", "block_time", "block_number",
                    "nft_contract_address", "token_id", "seller", "buyer", "amount_usd")
            .distinct())
    after = rows.join(mints.select("nft_contract_address", "token_id",
                                   F.col("__mint.evt_block_number").alias("__mint_block")),
                      ["nft_contract_address", "token_id"]).where(
        F.col("block_number") >= F.col("__mint_block"))
    first = after.groupBy("nft_contract_address", "token_id").agg(F.min(F.struct(
        "block_time", "block_number", "tx_hash", "sub_tx_trade_id", "seller", "buyer",
        "amount_usd")).alias("__sale"))
    out = mints.join(first, ["nft_contract_address", "token_id"], "left")
    hours = ((F.unix_micros(F.col("__sale.block_time"))
              - F.unix_micros(F.col("__mint.evt_block_time"))) / F.lit(3.6e9))
    return out.select(
        "nft_contract_address", "token_id", F.col("__mint.to").alias("minter"),
        F.col("__mint.evt_block_time").alias("mint_time"),
        F.col("__sale.block_time").alias("sale_time"),
        F.col("__sale.tx_hash").alias("sale_tx_hash"), F.col("__sale.seller").alias("seller"),
        F.col("__sale.buyer").alias("buyer"), F.col("__sale.amount_usd").alias("amount_usd"),
        hours.alias("hours_to_sale"),
        F.when(F.col("__sale").isNotNull(), F.col("__sale.seller") == F.col("__mint.to"))
        .alias("sold_by_minter"))
