"""The five wallet reports against hand-worked results on the golden rows."""

import datetime as dt
from decimal import Decimal

import pytest

from chainlens.plans import reports
from tests import golden as g


@pytest.fixture(scope="module")
def tables(spark):
    return g.golden_tables(spark)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_gas_spend(tables):
    out = reports.gas_spend(tables.transactions, g.WALLET_TEXT, "Past Month", g.AS_OF)
    assert out.columns == ["date", "daily_gas_eth", "cumulative_gas_eth"]
    got = [(r["date"], r["daily_gas_eth"], r["cumulative_gas_eth"]) for r in rows(out)]
    assert got == [
        ("2024/03/06", Decimal("0.000051"), Decimal("0.007175")),
        ("2024/03/05", Decimal("0.000125"), Decimal("0.007125")),
        ("2024/03/03", Decimal("0.004000"), Decimal("0.007000")),
        ("2024/03/01", Decimal("0.002000"), Decimal("0.003000")),
        ("2024/02/29", Decimal("0.001000"), Decimal("0.001000")),
    ]


@pytest.mark.parametrize("period,as_of,last", [
    ("All Time", g.AS_OF, Decimal("0.007196")),
    ("whenever", g.AS_OF, Decimal("0.006175")),
    ("Past Week", dt.date(2024, 3, 2), Decimal("0.007196")),
])
def test_gas_spend_periods(tables, period, as_of, last):
    out = rows(reports.gas_spend(tables.transactions, g.WALLET_TEXT, period, as_of))
    assert out[0]["cumulative_gas_eth"] == last


@pytest.mark.parametrize("text", ["0x" + g.W.hex().upper(), "0X" + g.W.hex(), g.W.hex(),
                                  " \t0x" + g.W.hex() + "\t "])
def test_wallet_spellings(tables, text):
    out = rows(reports.gas_spend(tables.transactions, text, "Past Month", g.AS_OF))
    assert len(out) == 5


@pytest.mark.parametrize("text", [g.W.hex()[:39], "0x" + g.W.hex()[:39] + "g", "", "0x",
                                  "0x " + g.W.hex()])
def test_invalid_wallet_raises(tables, text):
    with pytest.raises(ValueError):
        reports.gas_spend(tables.transactions, text, "Past Month", g.AS_OF)


def test_unknown_wallet_gives_empty_reports(tables):
    other = "0x" + g.A(1).hex()
    dash = reports.wallet_dashboard(tables, other, "Past Month", g.AS_OF, 10)
    for name, df in dash.items():
        assert df.count() == 0, name


def test_activity_counts(tables):
    out = reports.activity_counts(tables, g.WALLET_TEXT, "Past Month", g.AS_OF)
    assert out.columns == reports.ACTIVITY_COLUMNS
    got = [tuple(r.values()) for r in rows(out)]
    assert got == [
        ("2024/03/06", 1, 0, 0, 0, 0, 7, 2, 2, 4, 2, 1, 17),
        ("2024/03/05", 1, 0, 0, 1, 0, 6, 2, 2, 4, 2, 2, 16),
        ("2024/03/04", 0, 0, 1, 0, 1, 5, 2, 2, 3, 2, 2, 14),
        ("2024/03/03", 2, 0, 0, 0, 0, 5, 2, 1, 3, 1, 2, 12),
        ("2024/03/02", 1, 1, 0, 2, 1, 3, 2, 1, 3, 1, 5, 10),
        ("2024/03/01", 1, 1, 1, 1, 0, 2, 1, 1, 1, 0, 4, 5),
        ("2024/02/29", 1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 1, 1),
    ]


def test_nft_outflow(tables):
    out = reports.nft_outflow(tables, g.WALLET_TEXT, "Past Month", g.AS_OF)
    assert [tuple(r.values()) for r in rows(out)] == [("2024/03/05", 1, 4), ("2024/03/02", 3, 3)]
    all_time = rows(reports.nft_outflow(tables, g.WALLET_TEXT, "All Time", g.AS_OF))
    assert all_time[0]["nfts_sold_total"] == 5


LEDGER = [  # id, direction, amount, gas, net, daily, cumulative, currency
    ("t11", "SELL", 0.5, 0.0, 0.5, -0.5, 0.741, "ETH"),
    ("t10", "BUY", -1.0, 0.0, -1.0, -0.5, 0.241, "ETH"),
    ("t9", "SELL", None, 0.0, None, None, 1.241, "ETH"),
    ("t8", "SELL", None, 0.0001245, None, None, 1.241, "ETH"),
    ("t7", "SELL", 0.25, 0.0, 0.25, 0.25, 1.241, "USDC"),
    ("t6", "SELL", 3.0, 0.003, 2.997, 1.496, 0.991, "WETH"),
    ("t5", "BUY", -1.5, 0.001, -1.501, 1.496, -2.006, "ETH"),
    ("t4", "SELL", 2.0, 0.0, 2.0, 2.0, -0.505, "ETH"),
    ("t2", "BUY", -1.0, 0.002, -1.002, -1.504, -2.505, "ETH"),
    ("t3", "BUY", -0.5, 0.002, -0.502, -1.504, -2.505, "WETH"),
    ("t1", "BUY", -1.0, 0.001, -1.001, -1.001, -1.001, "ETH"),
]


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12)


def test_trade_ledger(tables):
    out = reports.trade_ledger(tables, g.WALLET_TEXT, "Past Month", g.AS_OF)
    got = rows(out)
    assert len(got) == len(LEDGER)
    by_id = {t[0]: t for t in g.TRADES}
    t2_t3 = []
    for r, exp in zip(got, LEDGER):
        tid, direction, amount, gas, net, daily, cum, ccy = exp
        trade = by_id[tid]
        if tid in ("t2", "t3"):
            t2_t3.append(r)
        else:
            assert r["token_id"] == trade[5] and r["nft_contract_address"] == trade[4], tid
        assert r["direction"] == direction, tid
        assert r["original_currency"] == ccy if tid not in ("t2", "t3") else True
        for col, val in [("amount_eth", amount), ("gas_eth_spent", gas), ("net_eth_flow", net),
                         ("daily_eth_pnl", daily), ("cumulative_eth_pnl", cum)]:
            assert close(r[col], val), (tid, col, r[col], val)
    assert {r["original_currency"] for r in t2_t3} == {"ETH", "WETH"}


def test_trade_ledger_duplicate_price_multiplies_rows(spark):
    prices = g.PRICES + [("base", g.A(2999), "WETH", "2024-03-01 10:00:00", 2000.0)]
    t = g.golden_tables(spark, prices=g.price_rows(prices))
    assert reports.trade_ledger(t, g.WALLET_TEXT, "Past Month", g.AS_OF).count() == 13


def test_top_collections(tables):
    out = rows(reports.top_collections(tables, g.WALLET_TEXT, "Past Month", g.AS_OF, 10))
    assert [(r["collection_name"], r["total_profit_eth"], r["items_sold"], r["last_sale_time"])
            for r in out] == [
        ("Unknown Collection", 499.5, 1, g.ts("2024-03-04 10:00:00").replace(tzinfo=None)),
        ("Alpha", 4.5, 3, g.ts("2024-03-03 12:00:00").replace(tzinfo=None)),
    ]
    assert out[0]["opensea_link"].count("https://opensea.io/assets/base/0x" + g.C3.hex()) == 1
    assert "0x" + g.C3.hex() in out[0]["basescan_link"]


def test_top_collections_variations(spark, tables):
    all_time = rows(reports.top_collections(tables, g.WALLET_TEXT, "All Time", g.AS_OF, 10))
    assert sorted((r["collection_name"], r["total_profit_eth"]) for r in all_time) == [
        ("Alpha", 4.5), ("Unknown Collection", 1.0), ("Unknown Collection", 499.5)]
    assert len(rows(reports.top_collections(tables, g.WALLET_TEXT, "Past Month", g.AS_OF, 1))) == 1
    assert rows(reports.top_collections(tables, g.WALLET_TEXT, "Past Month", g.AS_OF, 0)) == []
    with pytest.raises(ValueError):
        reports.top_collections(tables, g.WALLET_TEXT, "Past Month", g.AS_OF, -1)
    # t4's amount unknown: Alpha keeps three pairs but loses t4's profit.
    trades = [t if t[0] != "t4" else t[:9] + (None, t[10]) for t in g.TRADES]
    out = rows(reports.top_collections(g.golden_tables(spark, trades=g.trade_rows(trades)),
                                       g.WALLET_TEXT, "Past Month", g.AS_OF, 10))
    alpha = [r for r in out if r["collection_name"] == "Alpha"][0]
    assert (alpha["total_profit_eth"], alpha["items_sold"]) == (3.5, 3)
    # t4 at t2's time: the equal-time pair does not count.
    trades = [t if t[0] != "t4" else t[:2] + ("2024-03-01 10:00:30",) + t[3:] for t in g.TRADES]
    out = rows(reports.top_collections(g.golden_tables(spark, trades=g.trade_rows(trades)),
                                       g.WALLET_TEXT, "Past Month", g.AS_OF, 10))
    alpha = [r for r in out if r["collection_name"] == "Alpha"][0]
    assert (alpha["total_profit_eth"], alpha["items_sold"]) == (3.5, 2)
    # A tie at 4.5 is broken by contract: C1 before C3.
    trades = [t if t[0] != "t7" else t[:9] + (5.0, t[10]) for t in g.TRADES]
    out = rows(reports.top_collections(g.golden_tables(spark, trades=g.trade_rows(trades)),
                                       g.WALLET_TEXT, "Past Month", g.AS_OF, 10))
    assert [r["collection_name"] for r in out] == ["Alpha", "Unknown Collection"]
