"""Token balances and monthly statements against hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from chainlens.plans.balances import month_end_portfolios, wallet_token_balances
from tests import golden as g

A, B, ZERO = g.W, g.X, bytes(20)
MOST = 10**38 - 1


def transfers(spark, rows):
    """rows: (number, token, day, from, to, value)."""
    return g.frame(spark, "erc20_transfers", [{
        "contract_address": token, "evt_tx_hash": n.to_bytes(32, "big"), "evt_index": 0, "evt_block_number": n,
        "evt_block_time": dt.datetime.fromisoformat(f"{day}T12:00:00+00:00"), "evt_block_date": dt.date.fromisoformat(day),
        "from": source, "to": target, "value": Decimal(value)} for n, token, day, source, target, value in rows])


def opening(spark, rows):
    return g.frame(spark, "erc20_opening_balances", [
        {"wallet": w, "contract_address": token, "balance_date": dt.date.fromisoformat(day), "balance": Decimal(v)} for w, token, day, v in rows])


def test_balances_start_from_the_opening_and_count_each_transfer_once(spark):
    moved = [(1, g.C1, "2024-01-10", A, B, 5), (1, g.C1, "2024-01-10", A, B, 5), (2, g.C1, "2024-01-05", B, A, 100), (3, g.C1, "2024-01-12", A, A, 7),
             (4, g.C1, "2024-01-13", ZERO, B, 0), (5, g.C2, "2024-01-05", ZERO, A, MOST), (6, g.C2, "2024-01-06", ZERO, A, MOST),
             (7, g.C2, "2024-01-07", A, B, MOST), (8, g.C1, "2024-01-06", A, B, 1)]
    found = wallet_token_balances(transfers(spark, moved), opening(spark, [(A, g.C1, "2024-01-05", 20), (B, g.C3, "2024-01-05", 0)]))
    rows = {(r.wallet, r.contract_address, str(r.day)): r.balance for r in found.collect()}
    assert rows == {
        (A, g.C1, "2024-01-05"): 20, (A, g.C1, "2024-01-06"): 19, (A, g.C1, "2024-01-10"): 14, (A, g.C1, "2024-01-12"): 14,
        (B, g.C1, "2024-01-05"): -100, (B, g.C1, "2024-01-06"): -99, (B, g.C1, "2024-01-10"): -94, (B, g.C1, "2024-01-13"): -94,
        (A, g.C2, "2024-01-05"): MOST, (A, g.C2, "2024-01-06"): None, (A, g.C2, "2024-01-07"): MOST, (B, g.C2, "2024-01-07"): MOST,
        (B, g.C3, "2024-01-05"): 0}


def test_statements_list_months_without_transfers_and_find_old_prices(spark):
    moved = [(1, g.C1, "2024-01-31", ZERO, A, 500), (2, g.C1, "2024-04-30", A, B, 500), (3, g.C2, "2024-02-29", ZERO, A, 8)]
    prices = g.frame(spark, "prices", [
        {"blockchain": chain, "contract_address": g.C1, "symbol": "T", "decimals": 2, "price": price,
         "minute": dt.datetime.fromisoformat(f"{minute}:00+00:00")}
        for chain, minute, price in (("base", "2023-05-01T00:00", 3.0), ("base", "2024-02-29T23:59", 4.0), ("base", "2024-03-01T00:00", 9.0),
                                     ("base", "2024-03-31T23:59", 0.0), ("ethereum", "2024-03-30T00:00", 70.0))])
    found = month_end_portfolios(transfers(spark, moved), opening(spark, [(B, g.C3, "2023-12-31", 1)]), prices)
    rows = {(r.wallet, str(r.month_end)): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        (A, "2024-01-31"): (1, 0, pytest.approx(15.0)), (A, "2024-02-29"): (2, 1, pytest.approx(20.0)), (A, "2024-03-31"): (2, 1, pytest.approx(45.0)),
        (A, "2024-04-30"): (1, 1, None), (B, "2024-01-31"): (1, 1, None), (B, "2024-02-29"): (1, 1, None), (B, "2024-03-31"): (1, 1, None),
        (B, "2024-04-30"): (2, 1, pytest.approx(45.0))}
    assert month_end_portfolios(transfers(spark, []), opening(spark, [(B, g.C3, "2023-12-31", 1)]), prices).count() == 0
