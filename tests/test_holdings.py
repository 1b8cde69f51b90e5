"""Token flows, holders, holder concentration, failed gas and first-seen days
on small invented rows.

All rows here are made up for the tests. Each case carries the awkward rows
the jobs must handle: repeated events, self-transfers, rows arriving out of
chain order, burns, malformed batch values and failed traces.
"""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlens.plans import holdings, wallets
from chainlens.sources.tables import load_tables, tables_from_frames
from tests import golden as g

DEAD = holdings.DEAD_ADDRESS
ZERO = holdings.ZERO_ADDRESS


def transfer(i, contract, frm, to, time, block, **extra):
    t = g.ts(time)
    row = dict(contract_address=contract, evt_tx_hash=g.H(i), evt_index=i % 7,
               evt_block_number=block, evt_block_time=t, evt_block_date=t.date(),
               **{"from": frm, "to": to})
    row.update(extra)
    return row


def bundle(spark, **rows):
    return tables_from_frames(spark, {name: g.frame(spark, name, r) for name, r in rows.items()})


def test_token_flows_count_repeats_once_and_net_self_transfers(spark):
    W, X = g.W, g.X
    rows = [
        transfer(1, g.USDC, X, W, "2024-03-01 23:59:59", 10, value=Decimal(500)),
        transfer(1, g.USDC, X, W, "2024-03-01 23:59:59", 10, value=Decimal(500)),  # repeat
        transfer(2, g.USDC, W, X, "2024-03-02 00:00:00", 11, value=Decimal(120)),
        transfer(3, g.USDC, W, W, "2024-03-02 08:00:00", 12, value=Decimal(7)),     # to itself
        transfer(4, g.WETH, ZERO, W, "2024-03-02 09:00:00", 13,
                 value=Decimal(10) ** 30),                                         # mint
    ]
    t = bundle(spark, erc20_transfers=rows)
    got = {(r["wallet"], r["contract_address"], r["day"]):
           (r["transfers_in"], r["transfers_out"], r["amount_in"], r["amount_out"], r["net_amount"])
           for r in holdings.token_flows_by_wallet(t.erc20_transfers).collect()}
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert got == {
        (W, g.USDC, d1): (1, 0, 500, 0, 500),
        (X, g.USDC, d1): (0, 1, 0, 500, -500),
        (W, g.USDC, d2): (1, 2, 7, 127, -120),
        (X, g.USDC, d2): (1, 0, 120, 0, 120),
        (W, g.WETH, d2): (1, 0, 10 ** 30, 0, 10 ** 30),
        (ZERO, g.WETH, d2): (0, 1, 0, 10 ** 30, -(10 ** 30)),
    }


def test_collection_holders_follow_chain_order_burns_and_balances(spark):
    W, X, Y = g.W, g.X, g.Y
    erc721 = [
        # Token 1 of C1 goes W -> X -> Y; the last move arrives first.
        transfer(12, g.C1, X, Y, "2024-03-03 10:00:00", 30, token_id="1"),
        transfer(10, g.C1, ZERO, W, "2024-03-01 10:00:00", 10, token_id="1"),
        transfer(11, g.C1, W, X, "2024-03-02 10:00:00", 20, token_id="1"),
        # Token 2 of C1 stays with Y, its mint repeated.
        transfer(13, g.C1, ZERO, Y, "2024-03-01 11:00:00", 11, token_id="2"),
        transfer(13, g.C1, ZERO, Y, "2024-03-01 11:00:00", 11, token_id="2"),
        # The only token of C2 is burnt.
        transfer(14, g.C2, ZERO, W, "2024-03-01 12:00:00", 12, token_id="9"),
        transfer(15, g.C2, W, DEAD, "2024-03-04 12:00:00", 40, token_id="9"),
    ]
    single = [
        transfer(20, g.C3, ZERO, W, "2024-03-01 10:00:00", 10, operator=W, id="5", value=3),
        transfer(20, g.C3, ZERO, W, "2024-03-01 10:00:00", 10, operator=W, id="5", value=3),
        transfer(21, g.C3, W, X, "2024-03-02 10:00:00", 20, operator=W, id="5", value=3),
    ]
    batch = [
        # Y gets ids 6 and 7; the third pair has a value that is not a number.
        transfer(30, g.C3, ZERO, Y, "2024-03-01 10:00:00", 10, operator=Y,
                 ids="6, 7,8", values="1,2,x"),
        transfer(31, g.C3, Y, X, "2024-03-02 10:00:00", 20, operator=Y, ids="6", values="1"),
    ]
    collections = [dict(blockchain="base", contract_address=g.C1, name="Alpha", standard="erc721")]
    t = bundle(spark, erc721_transfers=erc721, erc1155_single=single, erc1155_batch=batch,
               nft_collections=collections)
    got = {r["nft_contract_address"]: (r["collection_name"], r["holders"])
           for r in holdings.collection_holders(t).collect()}
    # C1: Y holds both tokens. C2: burnt. C3: X holds id 5 and id 6, Y holds id 7.
    assert got == {g.C1: ("Alpha", 1), g.C2: ("Unknown Collection", 0),
                   g.C3: ("Unknown Collection", 2)}


def test_concentration_weighs_units_and_skips_burnt_holdings(spark):
    W, X, Y = g.W, g.X, g.Y
    erc721 = [transfer(1, g.C1, ZERO, W, "2024-03-01 10:00:00", 1, token_id="1"),
              transfer(2, g.C1, ZERO, W, "2024-03-01 10:00:00", 1, token_id="2"),
              transfer(3, g.C1, ZERO, X, "2024-03-01 10:00:00", 1, token_id="3"),
              transfer(4, g.C2, ZERO, W, "2024-03-01 10:00:00", 1, token_id="1"),
              transfer(5, g.C2, W, DEAD, "2024-03-02 10:00:00", 2, token_id="1")]
    single = [transfer(6, g.C3, ZERO, Y, "2024-03-01 10:00:00", 1, operator=Y, id="1", value=9),
              transfer(7, g.C3, ZERO, X, "2024-03-01 10:00:00", 1, operator=X, id="2", value=1)]
    t = bundle(spark, erc721_transfers=erc721, erc1155_single=single)
    got = {r["nft_contract_address"]: (r["holders"], r["units_held"], r["largest_holding"],
                                       r["largest_share"], r["hhi"])
           for r in holdings.collection_holder_concentration(t).collect()}
    assert got[g.C1][:3] == (2, 3, 2)
    assert got[g.C1][3] == pytest.approx(2 / 3) and got[g.C1][4] == pytest.approx(5 / 9)
    assert got[g.C2] == (0, 0, None, None, None)
    assert got[g.C3][:3] == (2, 10, 9)
    assert got[g.C3][4] == pytest.approx(0.82)


def test_failed_gas_counts_each_transaction_once(spark):
    W, X = g.W, g.X

    def tx(i, sender, success, gas_price):
        t = g.ts("2024-03-01 10:00:00")
        return dict(hash=g.H(i), block_number=i, block_time=t, block_date=t.date(), nonce=i,
                    **{"from": sender, "to": X}, value=Decimal(0), gas_limit=50000,
                    gas_used=40000, gas_price=gas_price, success=success, type="legacy")

    rows = [tx(1, W, True, 10 ** 9), tx(2, W, False, 3 * 10 ** 9), tx(2, W, False, 3 * 10 ** 9),
            tx(3, X, True, 0), tx(4, X, None, 5)]
    t = bundle(spark, transactions=rows)
    got = {r["wallet"]: r.asDict() for r in wallets.failed_gas_by_wallet(t.transactions).collect()}
    w = got[W]
    assert (w["transactions"], w["failed_transactions"]) == (2, 1)
    assert (w["fee_wei"], w["failed_fee_wei"]) == (160_000 * 10 ** 9, 120_000 * 10 ** 9)
    assert w["failed_gas_eth"] == Decimal("0.000120") and w["failed_fee_share"] == 0.75
    x = got[X]
    assert (x["transactions"], x["failed_transactions"], x["failed_fee_wei"]) == (2, 0, 0)
    assert x["failed_fee_share"] == 0.0


def test_first_seen_skips_failed_traces_and_counts_self_sends_once(spark):
    W, X = g.W, g.X
    txs = [dict(hash=g.H(1), block_number=1, block_time=g.ts("2024-03-01 10:00:00"),
                block_date=dt.date(2024, 3, 1), nonce=0, **{"from": W, "to": W},
                value=Decimal(0), gas_limit=21000, gas_used=21000, gas_price=1,
                success=True, type="legacy")]
    traces = [dict(tx_hash=g.H(2), block_number=2, block_time=g.ts("2024-02-01 10:00:00"),
                   block_date=dt.date(2024, 2, 1), trace_address="", call_type="call",
                   **{"from": X, "to": W}, gas_used=1, success=False),
              dict(tx_hash=g.H(3), block_number=3, block_time=g.ts("2024-03-05 23:00:00"),
                   block_date=dt.date(2024, 3, 5), trace_address="0", call_type="call",
                   **{"from": X, "to": None}, gas_used=1, success=True)]
    t = bundle(spark, transactions=txs, traces=traces)
    got = {r["wallet"]: (r["first_day"], r["last_day"], r["active_days"], r["activity_rows"])
           for r in wallets.wallet_first_seen(t).collect()}
    assert got == {W: (dt.date(2024, 3, 1), dt.date(2024, 3, 1), 1, 1),
                   X: (dt.date(2024, 3, 5), dt.date(2024, 3, 5), 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_token_flows_match_python_ledger(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    events = {(r["evt_tx_hash"], r["evt_index"]): r for r in t.erc20_transfers.collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in events.values():
        day = r["evt_block_time"].astimezone(dt.timezone.utc).date() \
            if r["evt_block_time"].tzinfo else r["evt_block_time"].date()
        for who, i in ((r["to"], 0), (r["from"], 1)):
            if who is not None:
                acc = want[(who, r["contract_address"], day)]
                acc[i] += 1
                acc[2 + i] += r["value"]
    got = holdings.token_flows_by_wallet(t.erc20_transfers).collect()
    assert len(got) == len(want)
    for r in got:
        n_in, n_out, a_in, a_out = want[(r["wallet"], r["contract_address"], r["day"])]
        assert (r["transfers_in"], r["transfers_out"], r["amount_in"], r["amount_out"]) == \
            (n_in, n_out, a_in, a_out)
        assert r["net_amount"] == a_in - a_out
    total = holdings.token_flows_by_wallet(t.erc20_transfers).agg(F.sum("net_amount")).first()[0]
    assert total == 0


def test_daily_holders_follow_chain_order_and_fill_every_day(spark):
    W, X, Y = g.W, g.X, g.Y
    erc721 = [
        # Token 1 of C1 goes W -> X -> Y, rows out of order.
        transfer(12, g.C1, X, Y, "2024-03-03 10:00:00", 30, token_id="1"),
        transfer(10, g.C1, ZERO, W, "2024-03-01 10:00:00", 10, token_id="1"),
        transfer(11, g.C1, W, X, "2024-03-02 10:00:00", 20, token_id="1"),
        # Token 2 of C1 is minted to Y (repeated). A row with an earlier block but a
        # later day must not take it from Y; on the last day Y passes it to X.
        transfer(13, g.C1, ZERO, Y, "2024-03-01 11:00:00", 11, token_id="2"),
        transfer(13, g.C1, ZERO, Y, "2024-03-01 11:00:00", 11, token_id="2"),
        transfer(16, g.C1, ZERO, W, "2024-03-03 09:00:00", 5, token_id="2"),
        transfer(17, g.C1, Y, X, "2024-03-04 08:00:00", 41, token_id="2"),
        # The only token of C2 is burnt on the last day.
        transfer(14, g.C2, ZERO, W, "2024-03-01 12:00:00", 12, token_id="9"),
        transfer(15, g.C2, W, DEAD, "2024-03-04 12:00:00", 40, token_id="9"),
    ]
    single = [
        transfer(20, g.C3, ZERO, W, "2024-03-01 10:00:00", 10, operator=W, id="5", value=3),
        transfer(20, g.C3, ZERO, W, "2024-03-01 10:00:00", 10, operator=W, id="5", value=3),
        transfer(21, g.C3, W, X, "2024-03-02 10:00:00", 20, operator=W, id="5", value=3),
    ]
    batch = [
        transfer(30, g.C3, ZERO, Y, "2024-03-01 10:00:00", 10, operator=Y,
                 ids="6, 7,8", values="1,2,x"),
        transfer(31, g.C3, Y, X, "2024-03-02 10:00:00", 20, operator=Y, ids="6", values="1"),
    ]
    collections = [dict(blockchain="base", contract_address=g.C1, name="Alpha", standard="erc721")]
    t = bundle(spark, erc721_transfers=erc721, erc1155_single=single, erc1155_batch=batch,
               nft_collections=collections)
    got = {(r["nft_contract_address"], r["day"].day): (r["collection_name"], r["holders"],
                                                      r["holder_change"])
           for r in holdings.daily_collection_holders(t).collect()}
    alpha, unknown = "Alpha", "Unknown Collection"
    assert got == {
        # C1: {W, Y}, {X, Y}, {Y}, {X, Y}.
        (g.C1, 1): (alpha, 2, 2), (g.C1, 2): (alpha, 2, 0),
        (g.C1, 3): (alpha, 1, -1), (g.C1, 4): (alpha, 2, 1),
        (g.C2, 1): (unknown, 1, 1), (g.C2, 2): (unknown, 1, 0),
        (g.C2, 3): (unknown, 1, 0), (g.C2, 4): (unknown, 0, -1),
        # C3: W (id 5) and Y (ids 6, 7); then X (ids 5, 6) and Y (id 7).
        (g.C3, 1): (unknown, 2, 2), (g.C3, 2): (unknown, 2, 0),
        (g.C3, 3): (unknown, 2, 0), (g.C3, 4): (unknown, 2, 0),
    }


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def _holders_by_day(t):
    """Holders of every collection at the end of every day, recomputed from scratch per day."""
    e721 = {(r["evt_tx_hash"], r["evt_index"]): r for r in t.erc721_transfers.collect()}
    moves = []
    for r in {(r["evt_tx_hash"], r["evt_index"]): r for r in t.erc1155_single.collect()}.values():
        if r["id"] is not None:
            moves.append((r["contract_address"], r["id"], r["from"], r["to"], r["value"],
                          _utc_day(r["evt_block_time"])))
    for r in {(r["evt_tx_hash"], r["evt_index"]): r for r in t.erc1155_batch.collect()}.values():
        if r["ids"] is None:
            continue
        values = (r["values"] or "").split(",") if r["values"] is not None else []
        for k, token in enumerate(r["ids"].split(",")):
            v = values[k].strip() if k < len(values) else None
            moves.append((r["contract_address"], token.strip(), r["from"], r["to"],
                          int(v) if v is not None and v.lstrip("-").isdigit() else None,
                          _utc_day(r["evt_block_time"])))
    days = sorted({_utc_day(r["evt_block_time"]) for r in e721.values()} | {m[5] for m in moves})
    first = {}
    for r in e721.values():
        d = _utc_day(r["evt_block_time"])
        first[r["contract_address"]] = min(first.get(r["contract_address"], d), d)
    for m in moves:
        first[m[0]] = min(first.get(m[0], m[5]), m[5])
    burn = {ZERO, DEAD, None}
    want = {}
    for day in days:
        last = {}
        for r in e721.values():
            if _utc_day(r["evt_block_time"]) <= day:
                key = (r["contract_address"], r["token_id"])
                order = (r["evt_block_number"], r["evt_index"], r["evt_tx_hash"], r["to"] or b"")
                if key not in last or order > last[key][0]:
                    last[key] = (order, r["to"])
        held = defaultdict(set)
        for (contract, _), (_, owner) in last.items():
            if owner not in burn:
                held[contract].add(owner)
        balance = defaultdict(int)
        for contract, token, frm, to, value, d in moves:
            if d <= day and value is not None:
                balance[(contract, token, to)] += value
                balance[(contract, token, frm)] -= value
        for (contract, _, who), units in balance.items():
            if units > 0 and who not in burn:
                held[contract].add(who)
        for contract, d in first.items():
            if d <= day:
                want[(contract, day)] = len(held[contract])
    return want, days[-1]


@pytest.mark.parametrize("folder", ["odd"])
def test_daily_holders_match_per_day_recount(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    want, last_day = _holders_by_day(t)
    rows = holdings.daily_collection_holders(t).collect()
    got = {(r["nft_contract_address"], r["day"]): r["holders"] for r in rows}
    assert len(got) == len(rows)
    assert max(d for _, d in got) == last_day
    assert not set(want) - set(got)
    assert {k: got[k] for k in want} == want
    change = {(r["nft_contract_address"], r["day"]): r["holder_change"] for r in rows}
    for (contract, day), n in got.items():
        before = got.get((contract, day - dt.timedelta(days=1)))
        if (contract, day) not in want:
            # No transfer that day: the count carries over.
            assert before is not None and n == before
        assert change[(contract, day)] == n - (before or 0)


def test_supply_counts_mints_and_burns_once(spark):
    W, X = g.W, g.X
    erc721 = [
        transfer(1, g.C1, ZERO, W, "2024-03-01 10:00:00", 1, token_id="1"),
        transfer(1, g.C1, ZERO, W, "2024-03-01 10:00:00", 1, token_id="1"),  # repeat
        transfer(2, g.C1, ZERO, X, "2024-03-01 11:00:00", 2, token_id="2"),
        transfer(3, g.C1, W, X, "2024-03-02 10:00:00", 3, token_id="1"),     # neither
        transfer(4, g.C1, X, DEAD, "2024-03-04 10:00:00", 4, token_id="2"),
        transfer(5, g.C1, ZERO, DEAD, "2024-03-04 11:00:00", 5, token_id="3"),  # both
    ]
    single = [transfer(6, g.C3, ZERO, W, "2024-03-01 10:00:00", 1, operator=W, id="5", value=10),
              transfer(7, g.C3, W, ZERO, "2024-03-03 10:00:00", 3, operator=W, id="5", value=4)]
    batch = [transfer(8, g.C3, ZERO, X, "2024-03-03 12:00:00", 4, operator=X,
                      ids="6,7", values="2,x")]
    t = bundle(spark, erc721_transfers=erc721, erc1155_single=single, erc1155_batch=batch)
    got = {(r["nft_contract_address"], r["day"].day): (r["minted"], r["burnt"], r["supply"])
           for r in holdings.collection_supply_daily(t).collect()}
    assert got == {(g.C1, 1): (2, 0, 2), (g.C1, 4): (1, 2, 1),
                   (g.C3, 1): (10, 0, 10), (g.C3, 3): (2, 4, 8)}


def test_wallet_holdings_count_tokens_and_units(spark):
    W, X, Y = g.W, g.X, g.Y
    erc721 = [transfer(1, g.C1, ZERO, W, "2024-03-01 10:00:00", 1, token_id="1"),
              transfer(2, g.C1, ZERO, W, "2024-03-01 10:00:00", 2, token_id="2"),
              transfer(2, g.C1, ZERO, W, "2024-03-01 10:00:00", 2, token_id="2"),  # repeat
              transfer(3, g.C1, W, X, "2024-03-02 10:00:00", 3, token_id="2"),
              transfer(4, g.C2, ZERO, Y, "2024-03-01 10:00:00", 1, token_id="7"),
              transfer(5, g.C2, Y, DEAD, "2024-03-03 10:00:00", 5, token_id="7")]
    single = [transfer(6, g.C3, ZERO, W, "2024-03-01 10:00:00", 1, operator=W, id="1", value=5),
              transfer(7, g.C3, W, X, "2024-03-02 10:00:00", 3, operator=W, id="1", value=5)]
    batch = [transfer(8, g.C3, ZERO, X, "2024-03-01 10:00:00", 1, operator=X,
                      ids="2,3", values="4,1")]
    collections = [dict(blockchain="base", contract_address=g.C1, name="Alpha", standard="erc721")]
    t = bundle(spark, erc721_transfers=erc721, erc1155_single=single, erc1155_batch=batch,
               nft_collections=collections)
    got = {(r["wallet"], r["nft_contract_address"]): (r["collection_name"], r["tokens_held"],
                                                      r["units_held"])
           for r in holdings.wallet_nft_holdings(t).collect()}
    # C2's only token is burnt; W's ERC-1155 balance went to X.
    assert got == {(W, g.C1): ("Alpha", 1, 1), (X, g.C1): ("Alpha", 1, 1),
                   (X, g.C3): ("Unknown Collection", 3, 10)}


@pytest.mark.parametrize("folder", ["odd"])
def test_wallet_holdings_agree_with_holder_counts(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    per_collection = defaultdict(int)
    for r in holdings.wallet_nft_holdings(t).collect():
        per_collection[r["nft_contract_address"]] += 1
    counts = {r["nft_contract_address"]: r["holders"]
              for r in holdings.collection_holders(t).collect() if r["holders"]}
    assert dict(per_collection) == counts


def test_token_daily_activity_counts_parties_and_supply_moves(spark):
    W, X, Y = g.W, g.X, g.Y
    rows = [
        transfer(1, g.USDC, ZERO, W, "2024-03-01 10:00:00", 1, value=Decimal(1_000_000)),
        transfer(1, g.USDC, ZERO, W, "2024-03-01 10:00:00", 1, value=Decimal(1_000_000)),  # repeat
        transfer(2, g.USDC, W, X, "2024-03-01 11:00:00", 2, value=Decimal(250_000)),
        transfer(3, g.USDC, W, Y, "2024-03-01 12:00:00", 3, value=Decimal(250_000)),
        transfer(4, g.USDC, X, DEAD, "2024-03-02 09:00:00", 4, value=Decimal(50_000)),
        transfer(5, g.C1, X, Y, "2024-03-02 09:00:00", 5, value=Decimal(7)),  # unlisted token
    ]
    tokens = [dict(blockchain="base", contract_address=g.USDC, symbol="USDC", decimals=6),
              dict(blockchain="ethereum", contract_address=g.C1, symbol="WRONG", decimals=0)]
    t = bundle(spark, erc20_transfers=rows, erc20_tokens=tokens)
    got = {(r["contract_address"], r["day"].day): (r["symbol"], r["transfers"], r["senders"],
                                                  r["receivers"], r["amount_raw"], r["amount"],
                                                  r["minted_raw"], r["burnt_raw"])
           for r in holdings.token_daily_activity(t.erc20_transfers, t.erc20_tokens).collect()}
    assert got == {
        (g.USDC, 1): ("USDC", 3, 2, 3, 1_500_000, 1.5, 1_000_000, 0),
        (g.USDC, 2): ("USDC", 1, 1, 1, 50_000, 0.05, 0, 50_000),
        (g.C1, 2): (None, 1, 1, 1, 7, None, 0, 0),
    }


def test_eth_flows_move_value_only_when_successful(spark):
    W, X = g.W, g.X

    def tx(n, frm, to, time, value, gas_used, gas_price, success=True):
        t = g.ts(time)
        return dict(hash=g.H(n), block_number=n, block_time=t, block_date=t.date(), nonce=n,
                    to=to, value=Decimal(value), gas_limit=100000, gas_used=gas_used,
                    gas_price=gas_price, success=success, type="2", **{"from": frm})

    rows = [
        tx(1, X, W, "2024-03-01 10:00:00", 5 * 10 ** 18, 21000, 10),
        tx(1, X, W, "2024-03-01 10:00:00", 5 * 10 ** 18, 21000, 10),      # repeat
        tx(2, W, X, "2024-03-01 11:00:00", 10 ** 18, 21000, 20, success=False),
        tx(3, W, W, "2024-03-01 12:00:00", 7, 21000, 1),                   # to itself
        tx(4, W, None, "2024-03-02 09:00:00", 0, 50000, 2),                # contract creation
    ]
    t = bundle(spark, transactions=rows)
    got = {(r["wallet"], r["day"].day): tuple(r[c] for c in holdings.ETH_FLOW_COLUMNS[2:])
           for r in holdings.eth_flows_by_wallet(t.transactions).collect()}
    assert got == {
        (W, 1): (2, 2, 5 * 10 ** 18 + 7, 7, 21000 * 20 + 21000, 5 * 10 ** 18 - 441000),
        (X, 1): (0, 1, 0, 5 * 10 ** 18, 210000, -(5 * 10 ** 18) - 210000),
        (W, 2): (0, 1, 0, 0, 100000, -100000),
    }


def test_reactivations_need_the_full_idle_gap(spark):
    W, X = g.W, g.X

    def tx(n, frm, to, time):
        t = g.ts(time)
        return dict(hash=g.H(n), block_number=n, block_time=t, block_date=t.date(), nonce=n,
                    value=Decimal(0), gas_limit=21000, gas_used=21000, gas_price=1,
                    success=True, type="legacy", **{"from": frm, "to": to})

    txs = [tx(1, W, X, "2024-01-01 10:00:00"),
           tx(2, W, W, "2024-01-31 23:00:00"),    # 29 idle days: not enough
           tx(3, X, W, "2024-03-02 00:00:00"),    # 30 idle days after Jan 31
           tx(4, W, X, "2024-03-02 05:00:00")]
    t = bundle(spark, transactions=txs)
    got = {(r["wallet"], r["day"]): (r["previous_day"], r["idle_days"], r["activity_rows"])
           for r in wallets.wallet_reactivations(t, 30).collect()}
    assert got == {(W, dt.date(2024, 3, 2)): (dt.date(2024, 1, 31), 30, 2),
                   (X, dt.date(2024, 3, 2)): (dt.date(2024, 1, 1), 60, 2)}


def test_floor_value_uses_latest_priced_day(spark):
    W, X = g.W, g.X
    unpriced = g.A(1005)
    erc721 = [transfer(1, g.C1, ZERO, W, "2024-03-01 10:00:00", 1, token_id="1"),
              transfer(2, g.C4, ZERO, W, "2024-03-01 10:00:00", 2, token_id="7"),
              transfer(3, unpriced, ZERO, W, "2024-03-01 10:00:00", 3, token_id="1"),
              transfer(4, g.C4, ZERO, X, "2024-03-01 10:00:00", 4, token_id="8")]
    t = g.golden_tables(spark)
    t = tables_from_frames(spark, {"erc721_transfers": g.frame(spark, "erc721_transfers", erc721),
                                   "nft_trades": t.nft_trades,
                                   "nft_collections": t.nft_collections})
    got = {r["wallet"]: (r["collections_held"], r["units_held"], r["priced_units"],
                         r["floor_value_usd"])
           for r in holdings.wallet_floor_value(t).collect()}
    # Latest base floors: C1 3000 (Mar 3, the ethereum trade ignored), C4 1000 (Mar 8).
    assert got == {W: (3, 3, 2, 4000.0), X: (1, 1, 1, 1000.0)}


def test_amounts_beyond_64_and_128_bits(spark):
    row = transfer(1, g.C1, ZERO, g.W, "2024-03-01 10:00:00", 5, ids="7,8", values=f"{10**19},{10**45}", operator=g.W)
    mint = transfer(2, g.C2, ZERO, g.W, "2024-03-01 10:00:00", 5, value=Decimal(9 * 10**37))
    frames = {"erc1155_batch": g.frame(spark, "erc1155_batch", [row]),
              "erc20_transfers": g.frame(spark, "erc20_transfers", [mint, {**mint, "evt_index": 9}])}
    t = tables_from_frames(spark, frames)
    assert [r["holders"] for r in holdings.collection_holders(t).collect()] == [1]
    (shares,) = holdings.collection_holder_concentration(t).collect()
    assert shares["units_held"] is None and shares["largest_share"] == 1.0
    day = holdings.token_daily_activity(t.erc20_transfers, t.erc20_tokens).collect()[0]
    assert day["minted_raw"] is None and day["burnt_raw"] == 0


def test_huge_unit_amounts_are_added_exactly(spark):
    def batch(n, source, target, amount):
        return transfer(n, g.C1, source, target, f"2024-03-0{n} 10:00:00", n, ids="7", values=str(amount), operator=g.W)

    other = b"o" * 20
    rows = [batch(1, ZERO, g.W, 9 * 10**37), batch(2, ZERO, g.W, 5 * 10**38), batch(3, g.W, other, 4 * 10**37),
            batch(4, g.W, ZERO, 55 * 10**37 - 8)]
    t = tables_from_frames(spark, {"erc1155_batch": g.frame(spark, "erc1155_batch", rows)})
    held = {bytes(r.wallet): r.units_held for r in holdings.wallet_nft_holdings(t).collect()}
    assert held == {g.W: 8, other: 4 * 10**37}
    assert [r.units_held for r in holdings.wallet_floor_value(t).orderBy("units_held").collect()] == [8, 4 * 10**37]
    supply = {r.day.day: (r.minted, r.burnt, r.supply) for r in holdings.collection_supply_daily(t).collect()}
    assert supply == {1: (9 * 10**37, 0, 9 * 10**37), 2: (None, 0, None), 4: (0, None, 4 * 10**37 + 8)}
    daily = holdings.daily_collection_holders(t).orderBy("day").collect()
    assert [r.holders for r in daily] == [1, 1, 2, 2]
