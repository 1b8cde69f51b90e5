"""Ingest, streaming and merge jobs: laws, quarantine, resume and reruns."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chainlens.plans import jobs
from chainlens.plans.requests import daily_fees
from chainlens.sources.tables import SCHEMAS, load_tables
from chainlens.streaming.jobs import (
    ACTIVITY_STREAMS, merge_daily_gas, stream_activity_counts, stream_daily_gas, stream_nft_outflow,
    stream_token_flows, stream_trade_valuation)

TABLES = ["transactions", "traces", "erc20_transfers", "erc721_transfers", "erc1155_single",
          "erc1155_batch", "nft_trades", "prices", "erc20_tokens", "nft_collections"]


def _split_files(spark, src, dest, parts):
    """Write the rows of ``src`` as ``parts`` files, the later ones reversed in time."""
    df = spark.read.parquet(src).withColumn("__p", F.abs(F.hash("*")) % parts)
    for i in range(parts):
        df.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(f"{dest}/part{i}")
    return [f"{dest}/part{i}" for i in range(parts)]


def _expected_gas(spark, path):
    tx = spark.read.schema(SCHEMAS["transactions"]).parquet(path).distinct()
    return {(r[0], r[1]): (r[2], r[3]) for r in daily_fees(tx).collect()}


def test_stream_daily_gas_resumes(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "odd", "transactions.parquet")
    folders = _split_files(spark, src, os.path.join(scratch_dir, "split"), 3)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    store = os.path.join(scratch_dir, "store")
    for i, folder in enumerate(folders):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(inbox, f"{i}-{f}"))
        # Each pass stops after the files present, like a stopped job; the
        # next pass resumes from the checkpoint.
        out = stream_daily_gas(spark, inbox, store)
    got = {(r["wallet"], r["day"]): (r["tx_count"], r["fee_wei"]) for r in out.collect()}
    assert got == _expected_gas(spark, src)
    again = stream_daily_gas(spark, inbox, store)
    assert again.count() == len(got)


def test_merge_is_idempotent(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "odd", "transactions.parquet")
    folders = _split_files(spark, src, os.path.join(scratch_dir, "split"), 3)
    store = os.path.join(scratch_dir, "store")
    for folder in [folders[2], folders[0], folders[2], folders[1], folders[0]]:
        out = merge_daily_gas(spark, [folder], store)
    got = {(r["wallet"], r["day"]): (r["tx_count"], r["fee_wei"]) for r in out.collect()}
    assert got == _expected_gas(spark, src)


def test_stream_outflow_and_valuation(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    out = stream_nft_outflow(spark, f"{folder}/erc721_transfers.parquet",
                             f"{folder}/erc1155_single.parquet", os.path.join(scratch_dir, "o"))
    t = load_tables(spark, folder)
    keys = ["evt_tx_hash", "evt_index", "from", "evt_block_time"]
    events = (t.erc721_transfers.select(F.lit(1).alias("s"), *keys)
              .unionByName(t.erc1155_single.select(F.lit(2).alias("s"), *keys)).distinct())
    assert out.count() == events.select("from", F.to_date("evt_block_time")).distinct().count()
    assert out.agg(F.sum("nfts_out")).first()[0] == events.count()
    valued = stream_trade_valuation(spark, f"{folder}/nft_trades.parquet", t.prices,
                                    t.erc20_tokens, os.path.join(scratch_dir, "v"))
    distinct_trades = (t.nft_trades.where(F.col("blockchain") == "base")
                       .dropDuplicates(["blockchain", "tx_hash", "sub_tx_trade_id"]).count())
    assert valued.select("tx_hash", "sub_tx_trade_id").distinct().count() == distinct_trades


def test_empty_batch_leaves_store_unchanged(spark, scratch_dir):
    from chainlens.streaming.daily_store import apply_batch, current
    from chainlens.streaming.jobs import gas_spec
    store = os.path.join(scratch_dir, "store")
    empty = spark.createDataFrame([], SCHEMAS["transactions"])
    apply_batch(empty, 0, store, gas_spec())
    assert current(spark, store, gas_spec()).count() == 0


def test_stream_token_flows_equal_batch_flows_despite_redelivery(spark, data_dir, scratch_dir):
    from chainlens.plans.holdings import token_flows_by_wallet
    src = os.path.join(data_dir, "odd", "erc20_transfers.parquet")
    folders = _split_files(spark, src, os.path.join(scratch_dir, "split"), 3)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    store = os.path.join(scratch_dir, "store")
    # The last pass delivers the first file a second time under a new name.
    for i, folder in enumerate(folders[::-1] + folders[2:]):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(inbox, f"{i}-{f}"))
        out = stream_token_flows(spark, inbox, store)
    key = ["wallet", "contract_address", "day"]
    got = {tuple(r[k] for k in key): tuple(r) for r in out.collect()}
    want = {tuple(r[k] for k in key): tuple(r)
            for r in token_flows_by_wallet(load_tables(spark, os.path.join(data_dir, "odd"))
                                           .erc20_transfers).collect()}
    assert got == want


def _one_file_per_row(spark, name, rows, folder):
    """Invented rows of table ``name``, each in a file of its own; columns not given are NULL."""
    schema = SCHEMAS[name]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(folder)
    assert len(df.sparkSession.read.parquet(folder).inputFiles()) == len(rows)
    return folder


def _batches(store):
    return len([f for f in os.listdir(f"{store}/events") if f.startswith("version=")])


def _noon(day):
    return dt.datetime(2024, 1, 1 + day, 12, tzinfo=dt.timezone.utc)


def test_many_files_make_few_activity_batches(spark, scratch_dir):
    a, b = b"\x01" * 20, b"\x02" * 20
    paths = {}
    for name, _, time, (key, _) in ACTIVITY_STREAMS:
        # Ten events on ten days, then the first two again.
        rows = [{key: bytes([i]) * 32, "from": a, "to": b, time: _noon(i), "evt_index": 0,
                 "trace_address": "0", "success": True} for i in [*range(10), 0, 1]]
        paths[name] = _one_file_per_row(spark, name, rows, f"{scratch_dir}/{name}")
    store = f"{scratch_dir}/store"
    out = stream_activity_counts(spark, paths, store)
    got = {(bytes(r.wallet), r.day.day, r.kind): r.events for r in out.collect()}
    assert got == {(w, 1 + i, kind): 2 if kind == "erc1155" else 1
                   for w in (a, b) for i in range(10) for _, kind, _, _ in ACTIVITY_STREAMS}
    assert 1 < _batches(store) <= 4


def test_a_batch_is_read_once_and_only_searched_for_in_other_batches(spark, scratch_dir, monkeypatch):
    plans, parquet = [], DataFrameWriter.parquet

    def noting(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return parquet(writer, path)

    folder, store = _one_file_per_row(spark, "transactions", _gas_rows(), f"{scratch_dir}/in"), f"{scratch_dir}/store"
    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    for _ in range(2):
        got = {r.day.day: (r.tx_count, int(r.fee_wei)) for r in merge_daily_gas(spark, [folder], store).collect()}
        assert got == {1 + i: (2, 10 * (2 * i + 5)) for i in range(5)}
    events, daily, _, daily_again = plans
    assert "rangepartitioning" not in events  # a range needs one more reading to find its bounds
    assert [p.count("FileScan parquet") for p in (events, daily, daily_again)] == [1, 1, 3]


def test_many_files_make_few_token_flow_batches(spark, scratch_dir):
    a, b = b"\x01" * 20, b"\x02" * 20
    rows = [{"evt_tx_hash": bytes([i]) * 32, "evt_index": 0, "contract_address": b"\x09" * 20, "from": a, "to": b,
             "evt_block_time": _noon(i % 5), "value": Decimal(1 + i)} for i in [*range(10), 0, 1]]
    folder, store = _one_file_per_row(spark, "erc20_transfers", rows, f"{scratch_dir}/in"), f"{scratch_dir}/store"
    got = {(bytes(r.wallet), r.day.day): (r.transfers_in, r.transfers_out, int(r.net_amount))
           for r in stream_token_flows(spark, folder, store).collect()}
    # Day i has the transfers i and i + 5.
    assert got == {key: value for i in range(5) for key, value in
                   (((a, 1 + i), (0, 2, -(2 * i + 7))), ((b, 1 + i), (2, 0, 2 * i + 7)))}
    assert 1 < _batches(store) <= 4


def test_many_files_make_few_outflow_batches(spark, scratch_dir):
    a, b = b"\x01" * 20, b"\x02" * 20
    rows = [{"evt_tx_hash": bytes([i]) * 32, "evt_index": 0, "from": a, "to": b, "evt_block_time": _noon(i % 5)}
            for i in [*range(10), 0, 1]]
    folders = [_one_file_per_row(spark, name, rows, f"{scratch_dir}/{name}") for name in ("erc721_transfers", "erc1155_single")]
    store = f"{scratch_dir}/store"
    got = {(bytes(r.wallet), r.day.day): r.nfts_out for r in stream_nft_outflow(spark, *folders, store).collect()}
    assert got == {(a, 1 + i): 4 for i in range(5)}
    assert 1 < _batches(store) <= 4


def _gas_rows():
    """Two transactions on each of five days, the first two delivered twice."""
    return [{"hash": bytes([i]) * 32, "from": b"\x01" * 20, "block_time": _noon(i % 5), "gas_used": 10, "gas_price": i}
            for i in [*range(10), 0, 1]]


def test_many_files_make_few_gas_batches(spark, scratch_dir):
    folder, store = _one_file_per_row(spark, "transactions", _gas_rows(), f"{scratch_dir}/in"), f"{scratch_dir}/store"
    got = {r.day.day: (r.tx_count, int(r.fee_wei)) for r in stream_daily_gas(spark, folder, store).collect()}
    assert got == {1 + i: (2, 10 * (2 * i + 5)) for i in range(5)}
    assert 1 < _batches(store) <= 4


def test_many_files_make_few_merges(spark, scratch_dir, monkeypatch):
    _one_file_per_row(spark, "transactions", _gas_rows(), f"{scratch_dir}/transactions.parquet")
    store = f"{scratch_dir}/store"
    monkeypatch.setattr(jobs, "run_folder", lambda spark, kind: store)
    got = {r.day.day: (r.tx_count, int(r.fee_wei)) for r in jobs.daily_gas_merge_job(spark, scratch_dir).collect()}
    assert got == {1 + i: (2, 10 * (2 * i + 5)) for i in range(5)}
    assert 1 < _batches(store) <= 4


def test_many_files_make_few_valuation_batches(spark, scratch_dir):
    rows = [{"blockchain": "base", "tx_hash": bytes([i]) * 32, "sub_tx_trade_id": 1, "block_time": _noon(i), "amount_usd": 10.0 * i}
            for i in [*range(10), 0, 1]]
    folder, store = _one_file_per_row(spark, "nft_trades", rows, f"{scratch_dir}/in"), f"{scratch_dir}/store"
    prices = spark.createDataFrame([("base", b"\x07" * 20, "WETH", 18, _noon(i), 10.0) for i in range(10)], SCHEMAS["prices"])
    valued = stream_trade_valuation(spark, folder, prices, spark.createDataFrame([], SCHEMAS["erc20_tokens"]), store)
    assert sorted((r.tx_hash[0], r.amount_eth) for r in valued.collect()) == [(i, float(i)) for i in range(10)]
    assert 1 < spark.read.parquet(f"{store}/valued").select("version").distinct().count() <= 4
