"""Request parsing, request-form consistency and the shape of physical plans."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from chainlens.functions.periods import calendar_start, fixed_start
from chainlens.plans import jobs, reports, requests
from chainlens.sources.tables import SCHEMAS, load_tables, tables_from_frames
from tests import golden as g

TODAY = dt.date(2024, 12, 31)


def request_frame(spark, rows):
    schema = SCHEMAS["report_requests"]
    ts = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, ts, *r) for i, r in enumerate(rows)], schema)


def test_request_validation_cases(spark):
    hexw = g.W.hex()
    # Invented request texts, including typing slips.
    rows = [
        ("0x" + hexw, "Past Week", dt.date(2024, 3, 31), 5),
        ("  0X" + hexw.upper() + "\t", "Past Month", dt.date(2024, 3, 31), 0),
        (hexw, "Past 3 Months", None, -1),
        ("0x" + hexw[:-1], "Past Year", dt.date(2024, 2, 29), None),
        ("0x" + hexw[:-1] + "z", "All Time", None, 3),
        ("0x " + hexw, "past week", None, 3),
        ("", "All time ", None, 3),
        (None, None, None, 3),
        ("0x0x" + hexw, "", dt.date(2024, 1, 1), 1000),
    ]
    out = {r["request_id"]: r for r in
           requests.request_validation(request_frame(spark, rows), TODAY).collect()}
    assert [out[i]["valid"] for i in range(len(rows))] == [True, True, True] + [False] * 6
    assert all(out[i]["wallet"] == g.W for i in range(3))
    assert out[2]["as_of_used"] == TODAY
    assert out[0]["calendar_start"] == dt.date(2024, 3, 24)
    assert out[1]["calendar_start"] == dt.date(2024, 2, 29)
    assert out[1]["fixed_start"] == dt.date(2024, 3, 1)
    assert out[3]["calendar_start"] == dt.date(2023, 2, 28)
    assert out[4]["calendar_start"] == dt.date(2023, 6, 15)
    assert out[5]["calendar_start"] == TODAY - dt.timedelta(days=30)
    assert [out[i]["top_n_ok"] for i in range(4)] == [True, True, False, False]
    for i, (_, period, as_of, _) in enumerate(rows):
        day = as_of or TODAY
        assert out[i]["calendar_start"] == calendar_start(period, day)
        assert out[i]["fixed_start"] == fixed_start(period, day)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_request_forms_equal_single_runs(spark, tables):
    reqs = tables.report_requests
    parsed = requests.valid_requests(reqs, TODAY).orderBy("request_id").limit(6).collect()
    gas = requests.gas_spend_by_request(tables, reqs, TODAY)
    ledger = requests.trade_ledger_by_request(tables, reqs, TODAY)
    top = requests.top_collections_by_request(tables, reqs, TODAY)
    for r in parsed:
        wallet, period = "0x" + r["wallet"].hex(), None
        raw = reqs.where(F.col("request_id") == r["request_id"]).first()
        period, as_of = raw["period"], r["as_of_used"]
        one = reports.gas_spend(tables.transactions, wallet, period, as_of).collect()
        many = gas.where(F.col("request_id") == r["request_id"]).drop("request_id").collect()
        assert sorted(one) == sorted(many)
        one = reports.trade_ledger(tables, wallet, period, as_of).count()
        assert ledger.where(F.col("request_id") == r["request_id"]).count() == one
        if r["top_n"] is not None and r["top_n"] >= 0:
            one = reports.top_collections(tables, wallet, period, as_of, r["top_n"]).collect()
            many = (top.where(F.col("request_id") == r["request_id"]).orderBy("rank")
                    .drop("request_id", "rank").collect())
            assert one == many


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wallet_and_time_reach_the_scan(tables):
    df = reports.gas_spend(tables.transactions, "0x" + "11" * 20, "Past Month", TODAY)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in text and "EqualTo(from," in text
    assert "GreaterThanOrEqual(block_time" in text


SKIP_PLAN = {"linked_trader_groups", "wallet_dashboard"}


@pytest.mark.parametrize("name", sorted(
    n[:-4] for n in dir(jobs) if n.endswith("_job") and not n.startswith(("ingest_", "stream_", "_"))
    and n[:-4] not in SKIP_PLAN and n != "daily_gas_merge_job"))
def test_plans_avoid_nested_loops_and_python(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text, (name, bad)


def made_up(spark, name, *rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def shuffles_with(spark, df, *columns):
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange\n", part) and all(c in part for c in columns)]


def test_request_ledger_shuffles_its_rows_once(spark):
    wallet, other, noon = b"\x01" * 20, b"\x02" * 20, dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)

    def table(name, *rows):
        return made_up(spark, name, *rows)

    # The second sale's date is not the day of its time: it has a day total of its own.
    sales = [dict(blockchain="base", tx_hash=bytes([i]) * 32, sub_tx_trade_id=1, seller=wallet, buyer=other, token_id=str(i),
                  block_time=noon + dt.timedelta(hours=i), block_date=dt.date(2024, 1, day), amount_usd=usd)
             for i, day, usd in ((1, 5, 20.0), (2, 6, 40.0), (3, 5, 60.0))]
    prices = [dict(blockchain="base", symbol="WETH", contract_address=b"\x03" * 20, minute=s["block_time"], price=10.0) for s in sales]
    # The first sale's transaction stands twice, once long before: a request that starts between them sees one.
    gas = [{"hash": sales[0]["tx_hash"], "from": wallet, "block_time": t, "gas_used": 10**9, "gas_price": 10**9}
           for t in (noon, noon - dt.timedelta(days=60))]
    asked = table("report_requests", *[dict(request_id=i, wallet_text=wallet.hex(), period=period, as_of=dt.date(2024, 1, 10))
                                          for i, period in ((1, "Past Month"), (2, "All Time"))])
    tables = tables_from_frames(spark, {"nft_trades": table("nft_trades", *sales), "prices": table("prices", *prices),
                                        "transactions": table("transactions", *gas)})
    out = requests.trade_ledger_by_request(tables, asked)
    # Rows are shuffled once per wallet, never once more for every request.
    assert len(shuffles_with(spark, out, "request_id", "token_id")) == 0
    got = sorted((r.request_id, r.token_id, r.gas_eth_spent, r.daily_eth_pnl, r.cumulative_eth_pnl) for r in out.collect())
    assert got == [(1, "1", 1.0, 7.0, 1.0), (1, "2", 0.0, 4.0, 5.0), (1, "3", 0.0, 7.0, 11.0),
                   (2, "1", 1.0, 8.0, 2.0), (2, "1", 1.0, 8.0, 2.0), (2, "2", 0.0, 4.0, 6.0), (2, "3", 0.0, 8.0, 12.0)]


def test_requests_for_a_wallet_share_its_pairs(spark):
    wallet, other = b"\x01" * 20, b"\x02" * 20

    def trade(i, day, bought, contract, amount):
        time = dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
        return dict(blockchain="base", tx_hash=bytes([i]) * 32, sub_tx_trade_id=1, seller=other if bought else wallet, buyer=wallet if bought else other,
                    nft_contract_address=contract * 20, token_id="1", block_time=time, block_date=time.date(), amount_original=amount)

    trades = [trade(1, 1, True, b"\x0a", 1.0), trade(2, 6, True, b"\x0a", 2.0), trade(3, 7, False, b"\x0a", 4.0), trade(4, 8, False, b"\x0a", None),
              trade(5, 6, True, b"\x0b", 0.1), trade(6, 9, False, b"\x0b", 3e10), trade(7, 9, True, b"\x0b", 5.0)]
    asked = [dict(request_id=i, wallet_text=wallet.hex(), period=period, as_of=dt.date(2024, 1, 12), top_n=n)
             for i, period, n in ((1, "Past Week", 5), (2, "All Time", 5), (3, "All Time", 1), (4, "All Time", None))]
    tables = tables_from_frames(spark, {"nft_trades": made_up(spark, "nft_trades", *trades)})
    out = requests.top_collections_by_request(tables, made_up(spark, "report_requests", *asked))
    assert not shuffles_with(spark, out, "request_id")
    got = sorted((r.request_id, r["rank"], r.total_profit_eth, r.items_sold, r.last_sale_time.day) for r in out.collect())
    large = 3e10 - 0.1
    assert got == [(1, 1, large, 1, 9), (1, 2, 2.0, 2, 8), (2, 1, large, 1, 9), (2, 2, 5.0, 4, 8), (3, 1, large, 1, 9)]
