"""From raw files to answered report requests, in steps that can be stopped and resumed.

All tables are cleaned first (``chainlens.sources.ingest``), then each of the five reports is written for
every request, and last the headline figures are gathered. What an earlier run finished on the same
files, requests and day is not computed again (``chainlens.sources.steps``).
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.periods import today_utc
from chainlens.plans import requests as reports
from chainlens.sources.ingest import ingest, ingest_specs, read_clean
from chainlens.sources.steps import input_version, step
from chainlens.sources.tables import SCHEMAS, read_table, table_path, tables_from_frames

REPORTS = {
    "gas_spend": reports.gas_spend_by_request,
    "activity_counts": reports.activity_counts_by_request,
    "nft_outflow": reports.nft_outflow_by_request,
    "trade_ledger": reports.trade_ledger_by_request,
    "top_collections": reports.top_collections_by_request,
}


def single_request(spark: SparkSession, wallet: str, period: str = "Past Month", as_of: dt.date | None = None,
                   top_n: int = 10) -> DataFrame:
    """A table of one request, numbered 1, to use in place of the stored ones."""
    row = (1, dt.datetime.now(dt.timezone.utc), wallet, period, as_of, top_n)
    return spark.createDataFrame([row], SCHEMAS["report_requests"])


def answer_report_requests(spark: SparkSession, tables_dir: str, out_dir: str, today: dt.date | None = None,
                           requests: DataFrame | None = None) -> DataFrame:
    """Run the five wallet reports for every request and return each request's headline figures.

    ``requests`` replaces the stored ``report_requests`` (see :func:`single_request`); ``today`` is the day of
    requests without one. The clean tables, the rows that failed their checks and the report tables, keyed by
    ``request_id``, stay in ``out_dir``.

    Returns, per request: ``valid`` and ``wallet``; ``gas_eth``, ``activity_total`` and ``nfts_out``, the totals of
    the whole period (0 without activity); ``net_eth_flow`` after the latest trade and ``best_profit_eth`` of the
    best collection (NULL without one). Invalid requests are listed with NULL figures.
    """
    today = today or today_utc()
    cleaned = {name: ingest(spark, table_path(tables_dir, name, spark), name, f"{out_dir}/clean") for name in ingest_specs()}
    tables = tables_from_frames(spark, {name: read_clean(spark, result, name) for name, result in cleaned.items()}, dates_checked=True)
    if requests is None:
        requests = read_table(spark, tables_dir, "report_requests")
        asked = input_version(spark, table_path(tables_dir, "report_requests", spark))
    else:
        asked = repr(sorted(map(repr, requests.drop("submitted_at").collect())))  # typed in by the caller
    version = sha256(repr((today, asked, sorted(r.table_path for r in cleaned.values()))).encode()).hexdigest()[:32]
    written = {name: spark.read.parquet(step(spark, f"{out_dir}/answers/{version}", name, lambda: report(tables, requests, today)))
               for name, report in REPORTS.items()}

    def headline(report: str, value: str, newest: str, name: str) -> DataFrame:
        return written[report].groupBy("request_id").agg(F.max_by(value, newest).alias(name))

    none = F.lit(0)
    figures = {"gas_eth": ("gas_spend", "cumulative_gas_eth", "date", none), "activity_total": ("activity_counts", "cum_total", "date", none),
               "nfts_out": ("nft_outflow", "nfts_sold_total", "date", none), "net_eth_flow": ("trade_ledger", "cumulative_eth_pnl", "time", None)}
    out = reports.request_validation(requests, today).select("request_id", "valid", "wallet")
    for name, (report, value, newest, missing) in figures.items():
        out = out.join(headline(report, value, newest, name), "request_id", "left")
        if missing is not None:
            out = out.withColumn(name, F.when(F.col("valid"), F.coalesce(F.col(name), missing.cast(written[report].schema[value].dataType))))
    best = written["top_collections"].where(F.col("rank") == 1).select("request_id", F.col("total_profit_eth").alias("best_profit_eth"))
    return out.join(best, "request_id", "left")
