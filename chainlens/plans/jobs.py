"""Batch jobs: each reads a table folder and returns one result DataFrame.

Every job has the signature ``job(spark, tables_dir)`` so a scheduler can run
it by name. The single-wallet reports also take the wallet, the period, the day
it is measured from and the length of a ranking. Left out, they run for
'All Time' as of today (UTC), keep the top 10, and pick the busiest address of the
report's main input (most rows, ties to the lowest address), which costs a scan.
Jobs that write tables write under the cluster's shared folder,
``spark.checkpoint.dir``: ingest and answered requests at a fixed place, where a stopped
run is resumed; merges, streams and the dashboard in a new run folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.addresses import address_text
from chainlens.functions.periods import today_utc
from chainlens.operators.activity import nft_transfer_events
from chainlens.operators.scope import on_chain
from chainlens.plans import balances, communities, funding, holdings, network, quality, reports, requests, wallets
from chainlens.session import configure, shared_dir
from chainlens.sources.tables import load_tables

DEFAULT_PERIOD = "All Time"
DEFAULT_TOP_N = 10


def _tables(spark: SparkSession, tables_dir: str):
    configure(spark)
    return load_tables(spark, tables_dir)


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder under the shared folder for one run of a writing job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/chainlens/{kind}/{stamp}-{uuid.uuid4().hex[:8]}"


def busiest_wallet(df: DataFrame, *address: Column) -> str:
    """The address with the most rows among the given columns, as ``0x`` text.

    Ties go to the lowest address. Used to pick a default wallet for a
    report job; returns the all-zero address when ``df`` is empty.
    """
    every = F.filter(F.array_distinct(F.array(*address)), lambda x: x.isNotNull())
    ranked = (df.select(F.explode(every).alias("w")).groupBy("w")
              .agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), "w").limit(1)
              .select(address_text(F.col("w")).alias("t")).collect())
    return ranked[0]["t"] if ranked else "0x" + "00" * 20


# --- one wallet ------------------------------------------------------------

def gas_spend_job(spark: SparkSession, tables_dir: str, wallet: str | None = None,
                  period: str = DEFAULT_PERIOD, as_of: dt.date | None = None) -> DataFrame:
    """gas_spend for a wallet, or for the busiest sender of transactions."""
    t = _tables(spark, tables_dir)
    wallet = wallet or busiest_wallet(t.transactions, F.col("from"))
    return reports.gas_spend(t.transactions, wallet, period, as_of, t.dates_checked)


def activity_counts_job(spark: SparkSession, tables_dir: str, wallet: str | None = None,
                        period: str = DEFAULT_PERIOD, as_of: dt.date | None = None) -> DataFrame:
    """activity_counts for a wallet, or for the busiest sender of transactions."""
    t = _tables(spark, tables_dir)
    wallet = wallet or busiest_wallet(t.transactions, F.col("from"))
    return reports.activity_counts(t, wallet, period, as_of)


def _busiest_nft_sender(t) -> str:
    senders = t.erc721_transfers.select("from").unionByName(t.erc1155_single.select("from"))
    return busiest_wallet(senders, F.col("from"))


def nft_outflow_job(spark: SparkSession, tables_dir: str, wallet: str | None = None,
                    period: str = DEFAULT_PERIOD, as_of: dt.date | None = None) -> DataFrame:
    """nft_outflow for a wallet, or for the address sending the most NFT transfer rows."""
    t = _tables(spark, tables_dir)
    return reports.nft_outflow(t, wallet or _busiest_nft_sender(t), period, as_of)


def _busiest_trader(t) -> str:
    return busiest_wallet(on_chain(t.nft_trades), F.col("seller"), F.col("buyer"))


def trade_ledger_job(spark: SparkSession, tables_dir: str, wallet: str | None = None,
                     period: str = DEFAULT_PERIOD, as_of: dt.date | None = None, **variant: bool) -> DataFrame:
    """trade_ledger for a wallet, or for the one in the most base trades."""
    t = _tables(spark, tables_dir)
    return reports.trade_ledger(t, wallet or _busiest_trader(t), period, as_of, **variant)


def trade_ledger_split_fee_job(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    """trade_ledger with fees split among a transaction's trades."""
    return trade_ledger_job(spark, tables_dir, **parameters, split_fee=True)


def trade_ledger_asof_price_job(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    """trade_ledger valued at the latest non-zero WETH price at or before each trade."""
    return trade_ledger_job(spark, tables_dir, **parameters, asof_price=True)


def top_collections_job(spark: SparkSession, tables_dir: str, wallet: str | None = None,
                        period: str = DEFAULT_PERIOD, as_of: dt.date | None = None,
                        top_n: int = DEFAULT_TOP_N, in_eth: bool = False) -> DataFrame:
    """top_collections for a wallet, or for the one in the most base trades."""
    t = _tables(spark, tables_dir)
    return reports.top_collections(t, wallet or _busiest_trader(t), period, as_of, top_n, in_eth=in_eth)


def top_collections_in_eth_job(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    """top_collections with amounts converted to ETH at each trade's minute."""
    return top_collections_job(spark, tables_dir, **parameters, in_eth=True)


def wallet_dashboard_job(spark: SparkSession, tables_dir: str, wallet: str | None = None,
                         period: str = DEFAULT_PERIOD, as_of: dt.date | None = None,
                         top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Run the five reports for a wallet, or for the most requested valid one, and write them.

    Each report is written as Parquet under a new run folder; the result
    lists (report, rows, path).
    """
    t = _tables(spark, tables_dir)
    if wallet is None:
        wallet = busiest_wallet(requests.valid_requests(t.report_requests).select("wallet"), F.col("wallet"))
    folder = run_folder(spark, "dashboard")
    summary = []
    for name, df in reports.wallet_dashboard(t, wallet, period, as_of, top_n).items():
        path = f"{folder}/{name}"
        df.write.parquet(path)
        summary.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path")))
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out


# --- requests --------------------------------------------------------------

def request_validation_job(spark, tables_dir):
    return requests.request_validation(_tables(spark, tables_dir).report_requests, today_utc())


def gas_spend_by_request_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return requests.gas_spend_by_request(t, t.report_requests, today_utc())


def activity_counts_by_request_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return requests.activity_counts_by_request(t, t.report_requests, today_utc())


def nft_outflow_by_request_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return requests.nft_outflow_by_request(t, t.report_requests, today_utc())


def trade_ledger_by_request_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return requests.trade_ledger_by_request(t, t.report_requests, today_utc())


def top_collections_by_request_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return requests.top_collections_by_request(t, t.report_requests, today_utc())


def period_gas_totals_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return requests.period_gas_totals(t, t.report_requests, today_utc())


def answer_report_requests_job(spark, tables_dir, today: dt.date | None = None):
    """Clean every table, run all reports for every request, and return the headline figures."""
    from chainlens.plans.answers import answer_report_requests
    configure(spark)
    return answer_report_requests(spark, tables_dir, f"{shared_dir(spark)}/chainlens", today)


# --- all wallets -----------------------------------------------------------

def daily_gas_by_sender_job(spark, tables_dir):
    return wallets.daily_gas_by_sender(_tables(spark, tables_dir).transactions)


def daily_nft_outflow_by_sender_job(spark, tables_dir):
    return wallets.daily_nft_outflow_by_sender(_tables(spark, tables_dir))


def daily_activity_by_wallet_job(spark, tables_dir):
    return wallets.daily_activity_by_wallet(_tables(spark, tables_dir))


def wallet_first_seen_job(spark, tables_dir):
    return wallets.wallet_first_seen(_tables(spark, tables_dir))


def token_flows_by_wallet_job(spark, tables_dir):
    return holdings.token_flows_by_wallet(_tables(spark, tables_dir).erc20_transfers)


def token_daily_activity_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return holdings.token_daily_activity(t.erc20_transfers, t.erc20_tokens)


def eth_flows_by_wallet_job(spark, tables_dir):
    return holdings.eth_flows_by_wallet(_tables(spark, tables_dir).transactions)


def collection_holders_job(spark, tables_dir):
    return holdings.collection_holders(_tables(spark, tables_dir))


def daily_collection_holders_job(spark, tables_dir):
    return holdings.daily_collection_holders(_tables(spark, tables_dir))


def collection_supply_daily_job(spark, tables_dir):
    return holdings.collection_supply_daily(_tables(spark, tables_dir))


def wallet_nft_holdings_job(spark, tables_dir):
    return holdings.wallet_nft_holdings(_tables(spark, tables_dir))


def wallet_floor_value_job(spark, tables_dir):
    return holdings.wallet_floor_value(_tables(spark, tables_dir))


def collection_holder_concentration_job(spark, tables_dir):
    return holdings.collection_holder_concentration(_tables(spark, tables_dir))


def nft_holding_periods_job(spark, tables_dir):
    return wallets.nft_holding_periods(_tables(spark, tables_dir).nft_trades)


def failed_gas_by_wallet_job(spark, tables_dir):
    return wallets.failed_gas_by_wallet(_tables(spark, tables_dir).transactions)


def wallet_activity_events_job(spark, tables_dir):
    return wallets.wallet_activity_events(_tables(spark, tables_dir))


def nft_transfer_events_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return nft_transfer_events(t.erc721_transfers, t.erc1155_single)


def trade_sides_job(spark, tables_dir):
    return wallets.base_trade_sides(_tables(spark, tables_dir).nft_trades)


def trade_valuation_job(spark, tables_dir):
    return wallets.trade_valuation(_tables(spark, tables_dir))


def trade_gas_payers_job(spark, tables_dir):
    return wallets.trade_gas_payers(_tables(spark, tables_dir))


def buy_sell_pairs_job(spark, tables_dir):
    return wallets.buy_sell_pairs(_tables(spark, tables_dir).nft_trades)


def collection_profit_summary_job(spark, tables_dir):
    return wallets.collection_profit_summary(_tables(spark, tables_dir))


def top_profitable_wallets_job(spark, tables_dir):
    return wallets.top_profitable_wallets(_tables(spark, tables_dir).nft_trades, DEFAULT_TOP_N)


def fifo_realized_pnl_job(spark, tables_dir):
    return wallets.fifo_realized_pnl(_tables(spark, tables_dir).nft_trades)


def open_nft_positions_job(spark, tables_dir):
    return wallets.open_nft_positions(_tables(spark, tables_dir).nft_trades)


def nft_outflow_by_reason_job(spark, tables_dir):
    return wallets.nft_outflow_by_reason(_tables(spark, tables_dir))


def wallet_pnl_summary_job(spark, tables_dir):
    return wallets.wallet_pnl_summary(_tables(spark, tables_dir))


def top_gas_spenders_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return wallets.top_gas_spenders(t.transactions, DEFAULT_PERIOD, today_utc(), DEFAULT_TOP_N)


def selling_streaks_job(spark, tables_dir):
    return wallets.selling_streaks(_tables(spark, tables_dir))


def self_trades_job(spark, tables_dir):
    return wallets.self_trades(_tables(spark, tables_dir).nft_trades)


def first_sales_after_mint_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return wallets.first_sales_after_mint(t.erc721_transfers, t.nft_trades)


def wallet_reactivations_job(spark, tables_dir):
    return wallets.wallet_reactivations(_tables(spark, tables_dir))


def round_trip_trades_job(spark, tables_dir):
    return wallets.round_trip_trades(_tables(spark, tables_dir).nft_trades)


def wallet_counterparties_job(spark, tables_dir):
    return wallets.wallet_counterparties(_tables(spark, tables_dir).transactions)


def linked_trader_groups_job(spark, tables_dir):
    return wallets.linked_trader_groups(_tables(spark, tables_dir).nft_trades)


def funding_roots_job(spark, tables_dir):
    return funding.funding_roots(_tables(spark, tables_dir).transactions)


def wash_trades_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return funding.wash_trades(t.nft_trades, t.transactions)


def also_bought_collections_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return communities.also_bought_collections(t.nft_trades, t.nft_collections)


def wallet_retention_job(spark, tables_dir):
    return communities.wallet_retention(_tables(spark, tables_dir).transactions)


def wallet_token_balances_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return balances.wallet_token_balances(t.erc20_transfers, t.erc20_opening_balances)


def month_end_portfolios_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return balances.month_end_portfolios(t.erc20_transfers, t.erc20_opening_balances, t.prices)


# --- chain-wide ------------------------------------------------------------

def transaction_fees_job(spark, tables_dir):
    return network.transaction_fees(_tables(spark, tables_dir).transactions)


def fee_overflow_rows_job(spark, tables_dir):
    return network.fee_overflow_rows(_tables(spark, tables_dir).transactions)


def chain_daily_gas_job(spark, tables_dir):
    return network.chain_daily_gas(_tables(spark, tables_dir).transactions)


def gas_price_daily_stats_job(spark, tables_dir):
    return network.gas_price_daily_stats(_tables(spark, tables_dir).transactions)


def collection_daily_volume_job(spark, tables_dir):
    return network.collection_daily_volume(_tables(spark, tables_dir).nft_trades)


def marketplace_daily_share_job(spark, tables_dir):
    return network.marketplace_daily_share(_tables(spark, tables_dir).nft_trades)


def collection_daily_prices_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return network.collection_daily_prices(t.nft_trades, t.nft_collections)


def marketplace_daily_volume_job(spark, tables_dir):
    return network.marketplace_daily_volume(_tables(spark, tables_dir).nft_trades)


def bundle_transactions_job(spark, tables_dir):
    return network.bundle_transactions(_tables(spark, tables_dir).nft_trades)


def collection_links_job(spark, tables_dir):
    return network.collection_links(_tables(spark, tables_dir).nft_collections)


def approx_daily_active_wallets_job(spark, tables_dir):
    return network.approx_daily_active_wallets(_tables(spark, tables_dir).transactions)


def approx_gas_price_percentiles_job(spark, tables_dir):
    return network.approx_gas_price_percentiles(_tables(spark, tables_dir).transactions)


def approx_wallet_counterparties_job(spark, tables_dir):
    return network.approx_wallet_counterparties(_tables(spark, tables_dir).transactions)


def approx_hot_collections_job(spark, tables_dir):
    return network.approx_hot_collections(_tables(spark, tables_dir).nft_trades)


# --- data checks -----------------------------------------------------------

def date_consistency_job(spark, tables_dir):
    return quality.date_consistency(_tables(spark, tables_dir))


def duplicate_event_rows_job(spark, tables_dir):
    return quality.duplicate_event_rows(_tables(spark, tables_dir))


def orphan_trades_job(spark, tables_dir):
    return quality.orphan_trades(_tables(spark, tables_dir))


def missing_price_trades_job(spark, tables_dir):
    return quality.missing_price_trades(_tables(spark, tables_dir))


def duplicate_price_keys_job(spark, tables_dir):
    return quality.duplicate_price_keys(_tables(spark, tables_dir).prices)


def ambiguous_symbols_job(spark, tables_dir):
    return quality.ambiguous_symbols(_tables(spark, tables_dir))


def price_coverage_daily_job(spark, tables_dir):
    return quality.price_coverage_daily(_tables(spark, tables_dir).prices)


# --- ingest ----------------------------------------------------------------

def _ingest_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from chainlens.sources.ingest import ingest, read_clean
    from chainlens.sources.tables import table_path

    configure(spark)
    result = ingest(spark, table_path(tables_dir, name, spark), name, f"{shared_dir(spark)}/chainlens/clean")
    return read_clean(spark, result, name)


def ingest_transactions_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "transactions")


def ingest_traces_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "traces")


def ingest_erc20_transfers_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "erc20_transfers")


def ingest_erc721_transfers_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "erc721_transfers")


def ingest_erc1155_single_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "erc1155_single")


def ingest_erc1155_batch_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "erc1155_batch")


def ingest_nft_trades_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "nft_trades")


def ingest_prices_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "prices")


def ingest_erc20_tokens_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "erc20_tokens")


def ingest_nft_collections_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "nft_collections")


# --- streams and merges ------------------------------------------------------

def _stream_paths(spark, tables_dir, *names):
    from chainlens.sources.tables import table_path
    return [table_path(tables_dir, n, spark) for n in names]


def stream_daily_gas_job(spark, tables_dir):
    """Per-wallet daily gas kept current from the streamed transaction files."""
    from chainlens.streaming.jobs import stream_daily_gas
    configure(spark)
    (path,) = _stream_paths(spark, tables_dir, "transactions")
    return stream_daily_gas(spark, path, run_folder(spark, "streams/daily_gas"))


def stream_nft_outflow_job(spark, tables_dir):
    """Per-address daily outbound NFT transfers kept current from two streams."""
    from chainlens.streaming.jobs import stream_nft_outflow
    configure(spark)
    a, b = _stream_paths(spark, tables_dir, "erc721_transfers", "erc1155_single")
    return stream_nft_outflow(spark, a, b, run_folder(spark, "streams/nft_outflow"))


def stream_token_flows_job(spark, tables_dir):
    """Per-wallet daily ERC-20 flows kept current from the streamed transfer files."""
    from chainlens.streaming.jobs import stream_token_flows
    configure(spark)
    (path,) = _stream_paths(spark, tables_dir, "erc20_transfers")
    return stream_token_flows(spark, path, run_folder(spark, "streams/token_flows"))


def stream_activity_counts_job(spark, tables_dir):
    """Per-address daily activity by kind kept current from six streams."""
    from chainlens.streaming.jobs import ACTIVITY_STREAMS, stream_activity_counts
    configure(spark)
    names = [s[0] for s in ACTIVITY_STREAMS]
    paths = dict(zip(names, _stream_paths(spark, tables_dir, *names)))
    return stream_activity_counts(spark, paths, run_folder(spark, "streams/activity"))


def stream_trade_valuation_job(spark, tables_dir):
    """Base trades valued once each as they stream in."""
    from chainlens.streaming.jobs import stream_trade_valuation
    t = _tables(spark, tables_dir)
    (path,) = _stream_paths(spark, tables_dir, "nft_trades")
    return stream_trade_valuation(spark, path, t.prices, t.erc20_tokens,
                                  run_folder(spark, "streams/trade_valuation"))


def daily_gas_merge_job(spark, tables_dir):
    """Merge the transaction files batch by batch into a stored
    per-wallet daily gas table, and return the table after the last merge."""
    from chainlens.streaming.daily_store import files_per_batch
    from chainlens.streaming.jobs import merge_daily_gas
    configure(spark)
    (path,) = _stream_paths(spark, tables_dir, "transactions")
    store = run_folder(spark, "merges/daily_gas")
    files, share = sorted(spark.read.parquet(path).inputFiles()), files_per_batch(spark, path)
    out = None
    for first in range(0, len(files), share):
        out = merge_daily_gas(spark, files[first:first + share], store)
    return out
