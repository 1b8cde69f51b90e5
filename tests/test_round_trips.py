"""The next row of a key across day boundaries, round-trip trades, daily
collection prices, first sales after mint and marketplace shares.

All rows here are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from chainlens.operators.windows import next_rows
from chainlens.plans import wallets
from tests import golden as g


def test_next_rows_match_sorted_lists(spark):
    rnd = random.Random(7)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", "c"])
        # Few distinct times, so many rows tie on time and need the tiebreak; days have gaps.
        t = start + dt.timedelta(days=rnd.choice([0, 0, 1, 4, 9]), hours=rnd.choice([0, 23]))
        rows.append((key, t, i, f"v{i}"))
    schema = T.StructType([T.StructField("k", T.StringType()),
                           T.StructField("t", T.TimestampType()),
                           T.StructField("b", T.LongType()),
                           T.StructField("v", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    got = {(r["k"], r["b"]): (r["next_v"], r["next_b"])
           for r in next_rows(df, ["k"], "t", ["b"], ["v", "b"]).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for here, after in zip(ordered, ordered[1:] + [None]):
            want[(key, here[2])] = (after[3], after[2]) if after else (None, None)
    assert got == want


def test_round_trips_follow_each_token_across_days(spark):
    trades = g.trade_rows()
    trades.append(dict(trades[3]))  # a repeated copy of t4
    t = g.golden_tables(spark, trades=trades)
    got = {(r["tx_hash"], r["return_tx_hash"]): (r["seller"], r["buyer"], r["hours_apart"])
           for r in wallets.round_trip_trades(t.nft_trades).collect()}
    # C1 token 1: X->W (t2), W->X (t4), X->W (t5), W->Y (t6); the ethereum trade in
    # between is another chain. C2 token 9 goes X->W and comes back a week later.
    # The self-trade (t8) and the onward sales (t3->t7, t10->t11) are not round trips.
    assert set(got) == {(g.H(3), g.H(4)), (g.H(4), g.H(5)), (g.H(2), g.H(11))}
    assert got[(g.H(3), g.H(4))][:2] == (g.X, g.W)
    assert got[(g.H(3), g.H(4))][2] == pytest.approx(24 + 59.5 / 60)
    assert got[(g.H(4), g.H(5))] == (g.W, g.X, pytest.approx(22.0))
    assert got[(g.H(2), g.H(11))][2] == pytest.approx(7 * 24 + 10)


def test_collection_daily_prices_count_each_trade_once(spark):
    from chainlens.plans import network
    trades = g.trade_rows()
    trades.append(dict(trades[1]))  # a repeated copy of t2
    bulk = dict(trades[2], sub_tx_trade_id=99, number_of_items=4, amount_usd=400.0)
    empty = dict(trades[2], sub_tx_trade_id=98, number_of_items=0, amount_usd=50.0)
    trades += [bulk, empty]
    t = g.golden_tables(spark, trades=trades)
    got = {(r["nft_contract_address"], r["day"]): r
           for r in network.collection_daily_prices(t.nft_trades, t.nft_collections).collect()}
    day1 = got[(g.C1, dt.date(2024, 3, 1))]
    assert (day1["collection_name"], day1["sales"], day1["floor_usd"]) == ("Alpha", 1, 2000.0)
    c3 = got[(g.C3, dt.date(2024, 3, 1))]
    # t3 (1000 USD), four items for 400 USD, and a trade with no items that has no price.
    assert (c3["sales"], c3["items"], c3["floor_usd"], c3["top_usd"]) == (3, 5, 100.0, 1000.0)
    assert c3["mean_usd"] == pytest.approx(550.0) and c3["usd_volume"] == pytest.approx(1450.0)
    c1 = got[(g.C1, dt.date(2024, 3, 3))]
    assert (c1["sales"], c1["floor_usd"], c1["top_usd"]) == (2, 3000.0, 7500.0)
    assert (g.C1, dt.date(2024, 3, 2)) in got and got[(g.C1, dt.date(2024, 3, 2))]["sales"] == 1


def test_first_sale_after_mint_skips_earlier_trades_and_later_mints(spark):
    from chainlens.sources.tables import tables_from_frames

    def mint(i, contract, token, to, time, block, frm=bytes(20)):
        t = g.ts(time)
        return dict(contract_address=contract, evt_tx_hash=g.H(100 + i), evt_index=i,
                    evt_block_number=block, evt_block_time=t, evt_block_date=t.date(),
                    token_id=token, to=to, **{"from": frm})

    erc721 = [
        mint(1, g.C1, "1", g.X, "2024-03-01 00:00:00", 1),      # before t2 (block 1) and t4
        mint(2, g.C1, "1", g.W, "2024-03-05 00:00:00", 50),     # a second mint is ignored
        mint(3, g.C4, "6", g.X, "2024-03-08 09:00:00", 9),      # sold in t10, same block
        mint(4, g.C3, "2", g.Y, "2024-03-05 00:00:00", 100),    # minted after its trades
        mint(5, g.C2, "9", g.W, "2024-02-29 00:00:00", 0, frm=g.X),  # not a mint
    ]
    t = g.golden_tables(spark)
    t = tables_from_frames(spark, {"erc721_transfers": g.frame(spark, "erc721_transfers", erc721),
                                   "nft_trades": t.nft_trades})
    got = {(r["nft_contract_address"], r["token_id"]): r
           for r in wallets.first_sales_after_mint(t.erc721_transfers, t.nft_trades).collect()}
    assert set(got) == {(g.C1, "1"), (g.C4, "6"), (g.C3, "2")}
    c1 = got[(g.C1, "1")]
    assert (c1["minter"], c1["sale_tx_hash"], c1["seller"], c1["sold_by_minter"]) == \
        (g.X, g.H(3), g.X, True)
    assert c1["hours_to_sale"] == pytest.approx(10 + 0.5 / 60)
    c4 = got[(g.C4, "6")]
    assert (c4["sale_tx_hash"], c4["sold_by_minter"], c4["hours_to_sale"]) == (g.H(12), True, 1.0)
    c3 = got[(g.C3, "2")]
    assert (c3["sale_time"], c3["sold_by_minter"], c3["hours_to_sale"]) == (None, None, None)


def test_marketplace_daily_share_splits_each_day(spark):
    from chainlens.plans import network
    trades = g.trade_rows()
    trades[5]["project"] = "market_b"           # t6, beside t5 on March 3
    trades.append(dict(trades[4]))              # a repeated copy of t5
    t = g.golden_tables(spark, trades=trades)
    got = {(r["day"], r["project"]): (r["trades"], r["trade_share"], r["volume_share"])
           for r in network.marketplace_daily_share(t.nft_trades).collect()}
    day = dt.date(2024, 3, 3)
    assert got[(day, "market_a")] == (1, 0.5, pytest.approx(3000 / 10500))
    assert got[(day, "market_b")] == (1, 0.5, pytest.approx(7500 / 10500))
    # The ethereum trade on March 2 is another chain.
    assert got[(dt.date(2024, 3, 2), "market_a")] == (1, 1.0, 1.0)
