"""Holdings: where fungible tokens flow and who holds each NFT collection now.

* ``token_flows_by_wallet``: per wallet, token and UTC day, the ERC-20 units
  received, sent and the net, with transfer counts;
* ``collection_holders``: per NFT collection, how many addresses hold at
  least one of its tokens after the last known transfer;
* ``daily_collection_holders``: per NFT collection and UTC day, how many
  addresses hold at least one of its tokens at the end of that day;
* ``eth_flows_by_wallet``: per wallet and UTC day, native ETH received,
  sent and paid in fees by transactions;
* ``token_daily_activity``: per ERC-20 token and UTC day, transfers,
  senders, receivers and the units moved, minted and burnt;
* ``wallet_nft_holdings``: per wallet and NFT collection, the tokens and
  units held now;
* ``wallet_floor_value``: per wallet, current holdings valued at each
  collection's latest floor price;
* ``collection_supply_daily``: per NFT collection and UTC day, the units
  minted and burnt and the supply they leave;
* ``collection_holder_concentration``: per NFT collection, the units held,
  the largest holding, its share and the Herfindahl index of holdings.

They count money and ownership, so a repeated event row (same transaction
hash and log index) counts once: repeats are dropped before anything is
summed. NFT units are added up exactly however many there are; a result of more
than 38 digits is NULL. Every aggregate is grouped on a high-cardinality key and combined
map-side before its shuffle, so a hot wallet, token or collection shrinks to
a few partial rows per task instead of landing whole in one task.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.addresses import DEAD_ADDRESS, ZERO_ADDRESS
from chainlens.functions.fees import fee_wei
from chainlens.functions.wide import as_double, by_part, is_positive, narrow, settled, wide, wide_from_digits
from chainlens.operators.trades import CHAIN
from chainlens.plans.network import collection_daily_prices
from chainlens.plans.reports import named

EVENT_KEY = ["evt_tx_hash", "evt_index"]

FLOW_COLUMNS = ["wallet", "contract_address", "day", "transfers_in", "transfers_out",
                "amount_in", "amount_out", "net_amount"]
HOLDER_COLUMNS = ["nft_contract_address", "collection_name", "holders"]
DAILY_HOLDER_COLUMNS = ["nft_contract_address", "collection_name", "day", "holders",
                        "holder_change"]
CONCENTRATION_COLUMNS = ["nft_contract_address", "collection_name", "holders", "units_held",
                         "largest_holding", "largest_share", "hhi"]

_UNITS = "decimal(38,0)"


def distinct_events(df: DataFrame, *cols: str) -> DataFrame:
    """``cols`` of each transfer event once, repeated rows dropped.

    Repeats of an event (same transaction hash and log index) are equal in
    every column, so a distinct over the key and the needed columns keeps
    exactly one; unlike keeping a first row per key it hash-aggregates, with
    map-side combining, even though the columns are binary.
    """
    return df.select(*EVENT_KEY, *cols).distinct()


def token_flows_by_wallet(erc20: DataFrame) -> DataFrame:
    """Daily ERC-20 units received and sent per wallet and token.

    Each distinct transfer is one outgoing leg for ``from`` and one incoming
    leg for ``to``; a self-transfer is both, so it nets to zero. Amounts are
    exact sums in the token's base units (``decimal(38,0)``); a day's sum that
    would not fit 38 digits is NULL rather than wrong. The all-zero address
    appears as the sender of mints and the receiver of burns.
    """
    ev = distinct_events(erc20, "contract_address", "evt_block_time", "from", "to", "value")
    value = F.col("value").cast(_UNITS)
    zero = F.lit(0).cast(_UNITS)
    legs = F.array(
        F.struct(F.col("to").alias("wallet"), F.lit(1).alias("n_in"), F.lit(0).alias("n_out"),
                 value.alias("amt_in"), zero.alias("amt_out")),
        F.struct(F.col("from").alias("wallet"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out"),
                 zero.alias("amt_in"), value.alias("amt_out")))
    rows = ev.select("contract_address", F.to_date("evt_block_time").alias("day"),
                     F.inline(legs)).where(F.col("wallet").isNotNull())
    daily = rows.groupBy("wallet", "contract_address", "day").agg(
        F.sum("n_in").cast("long").alias("transfers_in"),
        F.sum("n_out").cast("long").alias("transfers_out"),
        F.try_sum("amt_in").alias("amount_in"),
        F.try_sum("amt_out").alias("amount_out"))
    net = F.try_subtract(F.col("amount_in"), F.col("amount_out")).cast(_UNITS)
    return daily.select("wallet", "contract_address", "day", "transfers_in", "transfers_out",
                        "amount_in", "amount_out", net.alias("net_amount"))


def erc721_owners(erc721: DataFrame) -> DataFrame:
    """(contract_address, token_id, holder): the recipient of each token's last transfer.

    Chain order is block number, then log index, then transaction hash, so
    the answer does not depend on the order in which rows arrived. A maximum
    is unchanged by repeated rows, so no separate pass drops them.
    """
    last = (erc721
            .groupBy("contract_address", "token_id")
            .agg(F.max(F.struct("evt_block_number", "evt_index", "evt_tx_hash", "to"))
                 .alias("__last")))
    return last.select("contract_address", "token_id", F.col("__last.to").alias("holder"))


def erc1155_movements(single: DataFrame, batch: DataFrame, *extra: str) -> DataFrame:
    """(contract_address, id, from, to, value, *extra): one row per token id moved, ``value`` a wide number.

    Batch rows carry parallel comma-separated ``ids`` and ``values``; they are
    zipped and exploded in the JVM. A value that is not a whole number, or an
    id without a value, moves nothing. ``extra`` names event columns carried
    along unchanged (such as ``evt_block_time``).
    """
    s = distinct_events(single, "contract_address", "id", "from", "to", "value", *extra).select(
        "contract_address", "id", "from", "to", wide(F.col("value")).alias("value"),
        *extra)
    pairs = F.arrays_zip(F.split(F.col("ids"), ",").alias("id"),
                         F.split(F.col("values"), ",").alias("value"))
    b = (distinct_events(batch, "contract_address", "from", "to", "ids", "values", *extra)
         .select("contract_address", "from", "to", *extra, F.explode(pairs).alias("__p"))
         .select("contract_address", F.trim(F.col("__p.id")).alias("id"), "from", "to",
                 wide_from_digits(F.trim(F.col("__p.value"))).alias("value"), *extra))
    return s.unionByName(b).where(F.col("id").isNotNull())


def erc1155_balances(single: DataFrame, batch: DataFrame) -> DataFrame:
    """(contract_address, id, holder, balance) from all known ERC-1155 movements; balances are wide numbers."""
    legs = F.array(
        F.struct(F.col("to").alias("holder"), F.col("value").alias("delta")),
        F.struct(F.col("from").alias("holder"), by_part(operator.neg, F.col("value")).alias("delta")))
    rows = erc1155_movements(single, batch).select("contract_address", "id", F.inline(legs))
    return (rows.where(F.col("holder").isNotNull())
            .groupBy("contract_address", "id", "holder")
            .agg(by_part(F.sum, F.col("delta")).alias("balance")))


def held_units(erc721: DataFrame, single: DataFrame, batch: DataFrame) -> DataFrame:
    """(contract_address, holder, units) rows, one per token (or token id) held; ``units`` is a wide number.

    A holder is the owner of an ERC-721 token (1 unit), or an address whose
    ERC-1155 balance of an id is above zero (that many units). Burn addresses
    hold nothing; ``holder`` is NULL and ``units`` 0 where a token is burnt or
    a balance is spent, so its collection still shows.
    """
    owners = erc721_owners(erc721).select("contract_address", "holder",
                                          wide(F.lit(1)).alias("units"))
    balances = erc1155_balances(single, batch)
    positive, none = is_positive(F.col("balance")), wide(F.lit(0))
    held = balances.select("contract_address", F.when(positive, F.col("holder")).alias("holder"),
                           F.when(positive, F.col("balance")).otherwise(none).alias("units"))
    live = ~F.col("holder").isin(F.lit(ZERO_ADDRESS), F.lit(DEAD_ADDRESS))
    return owners.unionByName(held).select(
        "contract_address", F.when(live, F.col("holder")).alias("holder"),
        F.when(live, F.col("units")).otherwise(none).alias("units"))


def current_holdings(erc721: DataFrame, single: DataFrame, batch: DataFrame) -> DataFrame:
    """(contract_address, holder) rows of :func:`held_units`."""
    return held_units(erc721, single, batch).select("contract_address", "holder")


def collection_holders(tables) -> DataFrame:
    """Current number of distinct holders of every collection seen in transfers.

    Ownership comes from ERC-721 transfers and from single and batch ERC-1155
    transfers; a collection whose tokens are all burnt shows 0. Names come
    from the base collection list ('Unknown Collection' when unlisted).
    """
    holdings = current_holdings(tables.erc721_transfers, tables.erc1155_single,
                                tables.erc1155_batch)
    pairs = holdings.distinct()
    counts = pairs.groupBy(F.col("contract_address").alias("nft_contract_address")).agg(
        F.count("holder").alias("holders"))
    return named(counts, tables.nft_collections).select(*HOLDER_COLUMNS)


def collection_holder_concentration(tables) -> DataFrame:
    """How concentrated the current holdings of every collection are.

    Per collection: ``holders``, ``units_held`` (ERC-721 tokens plus ERC-1155
    units), ``largest_holding`` (units of the biggest holder),
    ``largest_share`` (that over ``units_held``) and ``hhi``, the sum of the
    squared shares of all holders (1.0 when one address holds everything,
    near 0 when holdings are spread). All are plain aggregates, so a
    collection with millions of holders is never ranked inside one task.
    Collections with nothing held show 0 holders and NULL shares.
    """
    units = held_units(tables.erc721_transfers, tables.erc1155_single, tables.erc1155_batch)
    per = (units.groupBy("contract_address", "holder").agg(by_part(F.sum, F.col("units")).alias("units"))
           .withColumn("units", F.when(F.col("holder").isNotNull(), settled(F.col("units")))))
    u = as_double(F.col("units"))
    agg = per.groupBy(F.col("contract_address").alias("nft_contract_address")).agg(
        F.count("holder").alias("holders"),
        by_part(lambda part: F.coalesce(F.sum(part), F.lit(0)), F.col("units")).alias("__held"),
        F.max("units").alias("__largest"), F.sum(u * u).alias("__sq"))
    total = F.nullif(as_double(F.col("__held")), F.lit(0.0))
    out = agg.select(
        "nft_contract_address", "holders", narrow(F.col("__held")).alias("units_held"),
        narrow(F.col("__largest")).alias("largest_holding"),
        (as_double(F.col("__largest")) / total).alias("largest_share"),
        (F.col("__sq") / (total * total)).alias("hhi"))
    return named(out, tables.nft_collections).select(*CONCENTRATION_COLUMNS)


def _turns(before: Column, after: Column) -> Column:
    """+1 where a count turns positive, -1 where it stops being positive, else 0."""
    return (F.when((before <= 0) & (after > 0), 1)
            .when((before > 0) & (after <= 0), -1)
            .otherwise(0))


def _last_transfer_day(tables) -> Column:
    """Scalar subquery: the latest UTC day of an NFT transfer that moves a token.

    The same rows as the holder series counts (every ERC-721 transfer, ERC-1155
    rows with an id), read straight from the scans so the maximum needs no
    shuffle beyond combining one partial per task.
    """
    day = F.to_date("evt_block_time").alias("day")
    days = (tables.erc721_transfers.select(day)
            .unionByName(tables.erc1155_single.where(F.col("id").isNotNull()).select(day))
            .unionByName(tables.erc1155_batch.where(F.col("ids").isNotNull()).select(day)))
    return days.agg(F.max("day")).scalar()


def daily_collection_holders(tables) -> DataFrame:
    """Holders of every NFT collection at the end of each UTC day.

    The count on day D is what ``collection_holders`` returns over the
    transfers of days up to D: an ERC-721 token belongs to the recipient of
    its latest transfer so far in chain order, an ERC-1155 id to every
    address whose balance so far is above zero, burn addresses hold nothing.
    Each collection has one row per day from its first transfer to the last
    transfer day of the tables, with ``holder_change`` the net change that
    day.

    Every table is first reduced to one row per key and day (token, id and
    holder, holder, collection), combined map-side, and the running windows
    then see at most one row per day of their key, so a hot collection or
    token never lands whole in one task. Only the final daily series is
    expanded, after names are joined to the far smaller change rows.
    """
    day = F.to_date("evt_block_time").alias("day")
    tip = F.struct("evt_block_number", "evt_index", "evt_tx_hash", "to")
    last_of_day = (tables.erc721_transfers
                   .groupBy("contract_address", "token_id", day)
                   .agg(F.max(tip).alias("__last")))
    token = Window.partitionBy("contract_address", "token_id").orderBy("day")
    owners = last_of_day.select(
        "contract_address", "token_id", "day",
        F.max("__last").over(token.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .getField("to").alias("owner"))
    handovers = (owners.select("contract_address", "day", "owner",
                               F.lag("owner").over(token).alias("before"))
                 .where(~F.col("owner").eqNullSafe(F.col("before")))
                 .select("contract_address", "day", F.inline(F.array(
                     F.struct(F.col("owner").alias("holder"), F.lit(1).alias("delta")),
                     F.struct(F.col("before").alias("holder"), F.lit(-1).alias("delta"))))))

    legs = F.array(
        F.struct(F.col("to").alias("holder"), F.col("value").alias("delta")),
        F.struct(F.col("from").alias("holder"), by_part(operator.neg, F.col("value")).alias("delta")))
    moved = (erc1155_movements(tables.erc1155_single, tables.erc1155_batch, "evt_block_time")
             .select("contract_address", "id", day, F.inline(legs))
             .where(F.col("holder").isNotNull())
             .groupBy("contract_address", "id", "holder", "day")
             .agg(by_part(F.sum, F.col("delta")).alias("delta")))
    balance_window = (Window.partitionBy("contract_address", "id", "holder").orderBy("day")
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balance = by_part(lambda part: F.sum(part).over(balance_window), F.col("delta"))
    balances = moved.select("contract_address", "holder", "day", F.col("delta"),
                            balance.alias("__after"))
    before = by_part(operator.sub, F.col("__after"), F.col("delta"))
    spent_or_filled = balances.select(
        "contract_address", "holder", "day",
        _turns(is_positive(before).cast("int"), is_positive(F.col("__after")).cast("int"))
        .alias("delta")).where(F.col("delta") != 0)

    live = F.col("holder").isNotNull() & ~F.col("holder").isin(F.lit(ZERO_ADDRESS),
                                                               F.lit(DEAD_ADDRESS))
    positions = (handovers.unionByName(spent_or_filled).where(live)
                 .groupBy("contract_address", "holder", "day")
                 .agg(F.sum("delta").alias("delta")))
    holder_window = (Window.partitionBy("contract_address", "holder").orderBy("day")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = F.sum("delta").over(holder_window)
    holder_turns = (positions.select("contract_address", "day", held.alias("__after"), "delta")
                    .select("contract_address", "day",
                            _turns(F.col("__after") - F.col("delta"), F.col("__after"))
                            .alias("change"))
                    .where(F.col("change") != 0))

    seen = (last_of_day.select("contract_address", "day")
            .unionByName(moved.select("contract_address", "day")))
    first_days = seen.groupBy("contract_address").agg(F.min("day").alias("day"))
    last_day = _last_transfer_day(tables)
    changes = (holder_turns
               .unionByName(first_days.select("contract_address", "day", F.lit(0).alias("change")))
               .groupBy(F.col("contract_address").alias("nft_contract_address"), "day")
               .agg(F.sum("change").cast("long").alias("holder_change")))
    series = Window.partitionBy("nft_contract_address").orderBy("day")
    spans = changes.select(
        "nft_contract_address", F.col("day").alias("__from"), "holder_change",
        F.sum("holder_change").over(series.rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)).alias("holders"),
        F.coalesce(F.date_sub(F.lead("day").over(series), 1), last_day).alias("__to"))
    out = named(spans, tables.nft_collections).select(
        "nft_contract_address", "collection_name", "holders", "holder_change", "__from",
        F.explode(F.sequence("__from", "__to")).alias("day"))
    return out.select(
        "nft_contract_address", "collection_name", "day", "holders",
        F.when(F.col("day") == F.col("__from"), F.col("holder_change"))
        .otherwise(F.lit(0).cast("long")).alias("holder_change"))


SUPPLY_COLUMNS = ["nft_contract_address", "collection_name", "day", "minted", "burnt",
                  "supply"]


def collection_supply_daily(tables) -> DataFrame:
    """Units of every NFT collection minted and burnt per UTC day, and the
    supply they leave.

    A mint is a transfer from the all-zero address, a burn one to the
    all-zero or the 0x…dead address; an ERC-721 transfer moves one unit, an
    ERC-1155 transfer its value (batch rows per id). ``supply`` is all mints
    minus all burns up to and including the day, counted from the first
    transfer in the tables. Only days with a mint or a burn have a row.
    Repeated events count once. Rows are summed per collection and day
    (combined map-side) before the running window, which then sees at most
    one row per day of a collection.
    """
    day = F.to_date("evt_block_time").alias("day")
    t721 = distinct_events(tables.erc721_transfers, "contract_address", "evt_block_time",
                           "from", "to").select("contract_address", day, "from", "to",
                                                wide(F.lit(1)).alias("units"))
    t1155 = erc1155_movements(tables.erc1155_single, tables.erc1155_batch,
                              "evt_block_time").select(
        "contract_address", day, "from", "to", F.col("value").alias("units"))
    burn = F.col("to").isin(F.lit(ZERO_ADDRESS), F.lit(DEAD_ADDRESS))
    mint = F.col("from") == F.lit(ZERO_ADDRESS)
    moves = t721.unionByName(t1155).where(mint | burn)
    daily = moves.groupBy(F.col("contract_address").alias("nft_contract_address"), "day").agg(
        *[by_part(lambda part: F.coalesce(F.sum(F.when(kind, part)), F.lit(0)), F.col("units")).alias(name)
          for name, kind in (("minted", mint), ("burnt", burn))])
    upto = (Window.partitionBy("nft_contract_address").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    supply = by_part(lambda minted, burnt: F.sum(minted - burnt).over(upto), F.col("minted"), F.col("burnt"))
    out = daily.withColumn("supply", supply).select("nft_contract_address", "day", *[
        narrow(F.col(name)).alias(name) for name in ("minted", "burnt", "supply")])
    return named(out, tables.nft_collections).select(*SUPPLY_COLUMNS)


WALLET_HOLDING_COLUMNS = ["wallet", "nft_contract_address", "collection_name", "tokens_held",
                          "units_held"]


def _units_by_wallet(tables) -> DataFrame:
    """(wallet, nft_contract_address, tokens_held, units), ``units`` a wide number."""
    units = held_units(tables.erc721_transfers, tables.erc1155_single, tables.erc1155_batch)
    return (units.where(F.col("holder").isNotNull())
            .groupBy(F.col("holder").alias("wallet"),
                     F.col("contract_address").alias("nft_contract_address"))
            .agg(F.count(F.lit(1)).alias("tokens_held"), by_part(F.sum, F.col("units")).alias("units")))


def wallet_nft_holdings(tables) -> DataFrame:
    """What every wallet holds now, per NFT collection.

    The same ownership as ``collection_holders``: ERC-721 tokens by their
    latest transfer in chain order and ERC-1155 ids with a positive balance;
    burn addresses hold nothing. ``tokens_held`` counts distinct tokens (or
    ids), ``units_held`` adds ERC-1155 amounts. Rows are grouped per wallet
    and collection with map-side combining, so a wallet holding a third of a
    collection is a few partial rows per task.
    """
    per = _units_by_wallet(tables).withColumn("units_held", narrow(F.col("units")))
    return named(per, tables.nft_collections).select(*WALLET_HOLDING_COLUMNS)


def _sum_or_zero(amount: Column) -> Column:
    """Exact sum: 0 where there is nothing to add, NULL where the sum does not fit."""
    return F.when(F.count(amount) == 0, F.lit(0).cast(_UNITS)).otherwise(F.try_sum(amount))


TOKEN_ACTIVITY_COLUMNS = ["contract_address", "symbol", "day", "transfers", "senders",
                          "receivers", "amount_raw", "amount", "minted_raw", "burnt_raw"]


def token_daily_activity(erc20: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per ERC-20 token and UTC day: distinct transfers, senders and
    receivers, base units moved, minted (from the all-zero address) and
    burnt (to the all-zero or 0x…dead address).

    ``amount`` is ``amount_raw`` over 10^decimals from the base token list
    (NULL for unlisted tokens, ``symbol`` then NULL too). Raw sums are exact
    ``decimal(38,0)``, NULL if a day's sum would not fit. Repeated events
    count once. The distinct counts are planned as a second aggregation
    level keyed by the address, so a hot token-day spreads by sender and
    receiver instead of landing in one task.
    """
    ev = distinct_events(erc20, "contract_address", "evt_block_time", "from", "to", "value")
    value = F.col("value").cast(_UNITS)
    burn = F.col("to").isin(F.lit(ZERO_ADDRESS), F.lit(DEAD_ADDRESS))
    mint = F.col("from") == F.lit(ZERO_ADDRESS)
    daily = ev.groupBy("contract_address", F.to_date("evt_block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.countDistinct("from").alias("senders"), F.countDistinct("to").alias("receivers"),
        F.try_sum(value).alias("amount_raw"),
        _sum_or_zero(F.when(mint, value)).alias("minted_raw"),
        _sum_or_zero(F.when(burn, value)).alias("burnt_raw"))
    listed = (tokens.where(F.col("blockchain") == F.lit(CHAIN))
              .select("contract_address", "symbol", "decimals").distinct())
    out = daily.join(listed, "contract_address", "left")
    amount = F.col("amount_raw").cast("double") / F.pow(F.lit(10.0), F.col("decimals"))
    return out.select("contract_address", "symbol", "day", "transfers", "senders", "receivers",
                      "amount_raw", amount.alias("amount"), "minted_raw", "burnt_raw")


ETH_FLOW_COLUMNS = ["wallet", "day", "transactions_in", "transactions_out", "received_wei",
                    "sent_wei", "fee_wei", "net_wei"]


def eth_flows_by_wallet(transactions: DataFrame) -> DataFrame:
    """Daily native ETH received, sent and paid in fees per wallet, in wei.

    The ETH side of ``token_flows_by_wallet``: each distinct transaction is
    an outgoing leg for ``from`` and, when it succeeded and has a recipient,
    an incoming leg for ``to``. Only successful transactions move their
    value; every sent transaction pays its fee (gas used times gas price).
    ``net_wei`` is received minus sent minus fees. The tables carry no value
    on internal calls, so ETH moved by contracts inside a transaction is not
    seen. Sums are exact ``decimal(38,0)``, NULL where a day's sum would not
    fit; repeated transaction rows count once.
    """
    tx = transactions.select("hash", "block_time", "from", "to", "value", "gas_used",
                             "gas_price", "success").distinct()
    ok = F.col("success") == F.lit(True)
    moved = F.when(ok, F.col("value").cast(_UNITS)).otherwise(F.lit(0).cast(_UNITS))
    zero = F.lit(0).cast(_UNITS)
    legs = F.array(
        F.struct(F.col("from").alias("wallet"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out"),
                 zero.alias("amt_in"), moved.alias("amt_out"),
                 fee_wei(F.col("gas_used"), F.col("gas_price")).alias("fee")),
        F.struct(F.when(ok, F.col("to")).alias("wallet"), F.lit(1).alias("n_in"),
                 F.lit(0).alias("n_out"), moved.alias("amt_in"), zero.alias("amt_out"),
                 zero.alias("fee")))
    rows = tx.select(F.to_date("block_time").alias("day"), F.inline(legs)).where(
        F.col("wallet").isNotNull())
    daily = rows.groupBy("wallet", "day").agg(
        F.sum("n_in").cast("long").alias("transactions_in"),
        F.sum("n_out").cast("long").alias("transactions_out"),
        F.try_sum("amt_in").alias("received_wei"), F.try_sum("amt_out").alias("sent_wei"),
        _sum_or_zero(F.col("fee")).alias("fee_wei"))
    net = F.try_subtract(F.try_subtract(F.col("received_wei"), F.col("sent_wei")),
                         F.col("fee_wei")).cast(_UNITS)
    return daily.select("wallet", "day", "transactions_in", "transactions_out", "received_wei",
                        "sent_wei", "fee_wei", net.alias("net_wei"))


FLOOR_VALUE_COLUMNS = ["wallet", "collections_held", "units_held", "priced_units",
                       "floor_value_usd"]


def wallet_floor_value(tables) -> DataFrame:
    """Estimated NFT holdings value of every wallet at collection floor prices.

    Each collection's price is the floor (lowest USD price per item) of its
    latest base trading day that had a priced trade; a wallet's value is the
    sum over its current holdings (``wallet_nft_holdings``) of units held
    times that floor. Units of collections never priced are counted in
    ``units_held`` but not in ``priced_units`` or the value. The latest
    floors are one row per collection, joined to the holdings on the
    collection, and the sums are combined map-side per wallet.
    """
    prices = collection_daily_prices(tables.nft_trades, tables.nft_collections)
    latest = (prices.where(F.col("floor_usd").isNotNull())
              .groupBy("nft_contract_address")
              .agg(F.max(F.struct("day", "floor_usd")).getField("floor_usd").alias("__floor")))
    held = _units_by_wallet(tables).join(latest, "nft_contract_address", "left")
    priced = F.col("__floor").isNotNull()
    return held.groupBy("wallet").agg(
        F.count(F.lit(1)).alias("collections_held"),
        narrow(by_part(F.sum, F.col("units"))).alias("units_held"),
        narrow(by_part(lambda part: F.coalesce(F.sum(F.when(priced, part)), F.lit(0)), F.col("units"))).alias("priced_units"),
        F.coalesce(F.sum(as_double(F.col("units")) * F.col("__floor")), F.lit(0.0)).alias("floor_value_usd"))
