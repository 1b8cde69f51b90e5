"""FIFO matching and pair totals against plain Python on the same rows."""

import os
from collections import defaultdict, deque
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chainlens.operators.pairs import buy_pair_stats, daily_pair_stats, fifo_matches, pair_totals, sell_pair_stats
from chainlens.operators.trades import trade_sides
from chainlens.plans import reports, wallets
from chainlens.sources.tables import load_tables
from tests import golden as g


def fifo_by_hand(rows):
    """rows: dicts of distinct side rows. Returns {(wallet, hash, sub): (buy_time, buy_amount)}."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r["wallet"], r["nft_contract_address"], r["token_id"])].append(r)
    out = {}
    for events in groups.values():
        events.sort(key=lambda r: (r["block_time"], 0 if r["direction"] == "SELL" else 1,
                                   r["tx_hash"], r["sub_tx_trade_id"]))
        queue = deque()
        for r in events:
            if r["direction"] == "BUY":
                queue.append(r)
            else:
                b = queue.popleft() if queue else None
                out[(r["wallet"], r["tx_hash"], r["sub_tx_trade_id"])] = (
                    (b["block_time"], b["amount_original"]) if b else (None, None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fifo_matches_python_queue(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    got = wallets.fifo_realized_pnl(t.nft_trades).collect()
    sides = trade_sides(t.nft_trades.where(F.col("blockchain") == "base").distinct()).collect()
    want = fifo_by_hand([r.asDict() for r in sides])
    assert len(got) == len(want)
    for r in got:
        exp = want[(r["wallet"], r["sell_tx_hash"], r["sell_sub_tx_trade_id"])]
        assert (r["buy_time"], r["buy_amount"]) == exp


def test_fifo_queue_empties_and_refills(spark):
    # Invented round trips of one token: sell with nothing bought, then
    # buy, buy, sell, sell, sell, buy, sell.
    seq = ["SELL", "BUY", "BUY", "SELL", "SELL", "SELL", "BUY", "SELL"]
    trades = []
    for i, side in enumerate(seq):
        seller, buyer = (g.W, g.X) if side == "SELL" else (g.X, g.W)
        trades.append(("t", "base", f"2024-03-{10 + i:02d} 10:00:00", 500 + i, g.C1, "7",
                       seller, buyer, g.NATIVE, float(i + 1), 100.0))
    t = g.golden_tables(spark, trades=g.trade_rows(trades))
    out = fifo_matches(trade_sides(t.nft_trades).where(F.col("wallet") == F.lit(g.W)))
    got = sorted((r["sell_amount"], r["buy_amount"]) for r in out.collect())
    assert got == [(1.0, None), (4.0, 2.0), (5.0, 3.0), (6.0, None), (8.0, 7.0)]


def test_pair_totals_match_explicit_pairs(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    sides = trade_sides(t.nft_trades.where(F.col("blockchain") == "base"))
    fast = pair_totals(sell_pair_stats(sides, ["wallet"]), ["wallet", "nft_contract_address"])
    pairs = wallets.buy_sell_pairs(t.nft_trades)
    slow = pairs.groupBy("wallet", "nft_contract_address").agg(
        F.sum("profit").alias("p"), F.count(F.lit(1)).alias("n"), F.max("sell_time").alias("m"))
    a = {(r[0], r[1]): (r[2], r[3], r[4]) for r in fast.collect()}
    b = {(r[0], r[1]): (r[2], r[3], r[4]) for r in slow.collect()}
    assert a.keys() == b.keys()
    for k in a:
        pa, na, ma = a[k]
        pb, nb, mb = b[k]
        assert (na, ma) == (nb, mb)
        assert (pa is None and pb is None) or abs(pa - pb) <= 1e-9 * max(1.0, abs(pb))

    by_buy = pair_totals(daily_pair_stats(buy_pair_stats(sides), ["wallet", "nft_contract_address"]), ["wallet", "nft_contract_address"])
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in by_buy.collect()} == a


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holding_periods_match_python_queue(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    sides = trade_sides(t.nft_trades.where(F.col("blockchain") == "base").distinct()).collect()
    rows = [r.asDict() for r in sides]
    matched = fifo_by_hand(rows)
    sells = {(r["wallet"], r["tx_hash"], r["sub_tx_trade_id"]): r for r in rows
             if r["direction"] == "SELL"}
    want = defaultdict(lambda: {"hours": [], "unmatched": 0, "profit": None})
    for key, (buy_time, buy_amount) in matched.items():
        sell = sells[key]
        acc = want[key[0]]
        if buy_time is None:
            acc["unmatched"] += 1
            continue
        acc["hours"].append((sell["block_time"] - buy_time).total_seconds() / 3600)
        if buy_amount is not None and sell["amount_original"] is not None:
            acc["profit"] = (acc["profit"] or 0.0) + sell["amount_original"] - buy_amount
    got = wallets.nft_holding_periods(t.nft_trades).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["wallet"]]
        hours = w["hours"]
        assert r["matched_sales"] == len(hours)
        assert r["unmatched_sales"] == w["unmatched"]
        assert r["quick_flips"] == sum(h < 24 for h in hours)
        if hours:
            assert r["min_hold_hours"] == pytest.approx(min(hours))
            assert r["max_hold_hours"] == pytest.approx(max(hours))
            assert r["avg_hold_hours"] == pytest.approx(sum(hours) / len(hours))
        else:
            assert r["avg_hold_hours"] is None
        if w["profit"] is None:
            assert r["realized_profit"] is None
        else:
            assert r["realized_profit"] == pytest.approx(w["profit"])


def round_trips(collection, bought, sold):
    """Trades of one wallet that buys a token at each price of ``bought``, then sells it at each of ``sold``."""
    trades = [("t", "base", f"2024-03-{i + 1:02d} 10:00:00", i, collection, "7",
               *((g.X, g.W) if i < len(bought) else (g.W, g.X)), g.NATIVE, amount, 100.0)
              for i, amount in enumerate(bought + sold)]
    return trades


def test_profit_of_equal_purchases_and_sales_is_exactly_zero(spark):
    even = round_trips(g.C1, [0.1] * 6, [0.1])
    t = g.golden_tables(spark, trades=g.trade_rows(even))
    assert reports.top_collections(t, g.WALLET_TEXT, "Past Month", g.AS_OF, 10).count() == 0
    summary = {r["wallet"]: r for r in wallets.collection_profit_summary(t).collect()}
    assert summary[g.W]["total_profit_eth"] == 0.0 and summary[g.W]["items_sold"] == 6


def test_equal_profits_rank_by_contract(spark):
    # 0.3 - 0.1 and 0.7 - 0.5 are both 0.2, though not as doubles.
    trades = round_trips(g.C2, [0.1], [0.3]) + round_trips(g.C1, [0.5], [0.7])
    t = g.golden_tables(spark, trades=g.trade_rows(trades))
    top = reports.top_collections(t, g.WALLET_TEXT, "Past Month", g.AS_OF, 10).collect()
    assert [r["total_profit_eth"] for r in top] == [0.2, 0.2]
    assert [g.C1.hex() in r["opensea_link"] for r in top] == [True, False]


def test_every_purchase_pairs_with_each_later_sale(spark):
    trades = round_trips(g.C1, [1.0, 2.0], [5.0, 4.0])
    t = g.golden_tables(spark, trades=g.trade_rows(trades))
    pairs = [r for r in wallets.buy_sell_pairs(t.nft_trades).collect() if r["wallet"] == g.W]
    assert sorted(r["profit"] for r in pairs) == [2.0, 3.0, 3.0, 4.0]
    best = wallets.top_profitable_wallets(t.nft_trades, 1).collect()[0]
    assert (best["wallet"], best["total_profit"], best["items_sold"]) == (g.W, 12.0, 4)


def test_profits_of_huge_amounts(spark):
    # Sums of such amounts pass 10^20 on one day and on the way from day to day.
    cases = {g.C1: ([1.0, 3e20], [1e20]), g.C2: ([6e19, 6e19], [2.5e20]), g.C3: ([1e300, 2.0], [1e300, 3.0])}
    t = g.golden_tables(spark, trades=g.trade_rows([x for c, (b, s) in cases.items() for x in round_trips(c, b, s)]))
    found = {bytes(r["nft_contract_address"]): r for r in wallets.collection_profit_summary(t).collect() if r["wallet"] == g.W}
    for contract, (buys, sells) in cases.items():
        assert found[contract]["total_profit_eth"] == pytest.approx(float(sum(Fraction(s) - Fraction(b) for b in buys for s in sells))), contract
        assert found[contract]["items_sold"] == len(buys) * len(sells)
    top = reports.top_collections(t, g.WALLET_TEXT, "Past Month", g.AS_OF, 10).collect()
    assert g.C2.hex() in top[0]["opensea_link"] and g.C1.hex() not in str(top)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_positions_are_what_the_queue_keeps(spark, data_dir, folder):
    trades = load_tables(spark, os.path.join(data_dir, folder)).nft_trades
    rows = trades.where(F.col("blockchain") == "base").distinct()
    sides = trade_sides(rows).collect()
    queues, floors = defaultdict(deque), defaultdict(dict)
    for r in sorted(sides, key=lambda r: (r["block_time"], r["direction"] != "SELL", r["tx_hash"], r["sub_tx_trade_id"])):
        queue = queues[r["wallet"], r["nft_contract_address"], r["token_id"]]
        if r["direction"] == "BUY":
            queue.append(r)
        elif queue:
            queue.popleft()
        if r["amount_usd"] and r["number_of_items"] > 0:
            days = floors[r["nft_contract_address"]]
            day = r["block_time"].date()
            days[day] = min(days.get(day, float("inf")), r["amount_usd"] / r["number_of_items"])
    expected = {}
    for (wallet, contract, token), queue in queues.items():
        floor = floors[contract][max(floors[contract])] if floors[contract] else None
        for r in queue:
            gain = None if floor is None or r["amount_usd"] is None else pytest.approx(floor * r["number_of_items"] - r["amount_usd"])
            expected[r["tx_hash"], r["sub_tx_trade_id"]] = (wallet, contract, token, r["block_time"], r["amount_usd"], floor, gain)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in wallets.open_nft_positions(trades).collect()}
    assert found == expected and len(found) > 10
