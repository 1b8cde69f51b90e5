"""Declared schemas of the chain tables and a bundle that loads them lazily.

A table folder holds one Parquet dataset per table, either a single file
``<name>.parquet`` or a directory ``<name>`` (for example a table written by
the ingest jobs, partitioned by date). Reading selects the declared columns
and casts them to the declared types, so later operators can rely on names
and types; Spark still prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _S, _L, _I, _D = T.BinaryType(), T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _BOOL = T.TimestampType(), T.DateType(), T.BooleanType()
_WEI = T.DecimalType(38, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_TRANSFER_HEAD = (("contract_address", _B), ("evt_tx_hash", _B), ("evt_index", _I),
                  ("evt_block_number", _L), ("evt_block_time", _TS), ("evt_block_date", _DATE))

SCHEMAS: dict[str, T.StructType] = {
    "transactions": _schema(
        ("hash", _B), ("block_number", _L), ("block_time", _TS), ("block_date", _DATE),
        ("nonce", _L), ("from", _B), ("to", _B), ("value", _WEI), ("gas_limit", _L),
        ("gas_used", _L), ("gas_price", _L), ("success", _BOOL), ("type", _S)),
    "traces": _schema(
        ("tx_hash", _B), ("block_number", _L), ("block_time", _TS), ("block_date", _DATE),
        ("trace_address", _S), ("call_type", _S), ("from", _B), ("to", _B),
        ("gas_used", _L), ("success", _BOOL), ("error", _S)),
    "erc20_transfers": _schema(*_TRANSFER_HEAD, ("from", _B), ("to", _B), ("value", _WEI)),
    "erc20_opening_balances": _schema(
        ("wallet", _B), ("contract_address", _B), ("balance_date", _DATE), ("balance", _WEI)),
    "erc721_transfers": _schema(*_TRANSFER_HEAD, ("from", _B), ("to", _B), ("token_id", _S)),
    "erc1155_single": _schema(*_TRANSFER_HEAD, ("operator", _B), ("from", _B), ("to", _B),
                              ("id", _S), ("value", _L)),
    "erc1155_batch": _schema(*_TRANSFER_HEAD, ("operator", _B), ("from", _B), ("to", _B),
                             ("ids", _S), ("values", _S)),
    "nft_trades": _schema(
        ("blockchain", _S), ("project", _S), ("project_version", _S), ("block_time", _TS),
        ("block_date", _DATE), ("block_number", _L), ("tx_hash", _B), ("sub_tx_trade_id", _L),
        ("trade_type", _S), ("token_standard", _S), ("nft_contract_address", _B),
        ("token_id", _S), ("number_of_items", _L), ("seller", _B), ("buyer", _B),
        ("currency_contract", _B), ("amount_raw", _WEI), ("amount_original", _D),
        ("amount_usd", _D)),
    "prices": _schema(
        ("blockchain", _S), ("contract_address", _B), ("symbol", _S), ("decimals", _I),
        ("minute", _TS), ("price", _D)),
    "erc20_tokens": _schema(
        ("contract_address", _B), ("blockchain", _S), ("symbol", _S), ("decimals", _I)),
    "nft_collections": _schema(
        ("contract_address", _B), ("blockchain", _S), ("name", _S), ("standard", _S)),
    "report_requests": _schema(
        ("request_id", _L), ("submitted_at", _TS), ("wallet_text", _S), ("period", _S),
        ("as_of", _DATE), ("top_n", _I)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Time and date column of every time-stamped fact table.
TIME_COLUMNS: dict[str, tuple[str, str]] = {
    "transactions": ("block_time", "block_date"),
    "traces": ("block_time", "block_date"),
    "erc20_transfers": ("evt_block_time", "evt_block_date"),
    "erc721_transfers": ("evt_block_time", "evt_block_date"),
    "erc1155_single": ("evt_block_time", "evt_block_date"),
    "erc1155_batch": ("evt_block_time", "evt_block_date"),
    "nft_trades": ("block_time", "block_date"),
}


def table_path(tables_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Path of table ``name`` in ``tables_dir``: ``<name>.parquet`` or the folder ``<name>``."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if spark is not None:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(candidate)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return f"{base}/{name}"
    return candidate


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in declared order and types.

    A declared column missing from ``df`` is an error; extra columns are dropped.
    """
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one declared table from a table folder."""
    return conform(spark.read.parquet(table_path(tables_dir, name, spark)), name)


@dataclass
class Tables:
    """The chain tables of one folder, read on first use.

    ``dates_checked`` states that every date column equals the UTC day of its
    row's time (true for tables written by the ingest jobs, which quarantine
    other rows). Reports then add a date bound beside each time bound so a
    date-partitioned table is pruned; on unchecked raw input they filter on
    the time alone.
    """

    spark: SparkSession
    tables_dir: str
    dates_checked: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, tables_dir: str, dates_checked: bool = False) -> Tables:
    """Bundle of the chain tables stored in ``tables_dir``."""
    return Tables(spark, tables_dir, dates_checked)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame],
                       dates_checked: bool = False) -> Tables:
    """A bundle over in-memory DataFrames; tables not given are empty.

    Given frames may omit declared columns the caller does not need: those
    are added as NULLs of the declared type.
    """
    bundle = Tables(spark, "<memory>", dates_checked)
    for name, schema in SCHEMAS.items():
        df = frames.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        else:
            for f in schema.fields:
                if f.name not in df.columns:
                    df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        bundle._cache[name] = conform(df, name)
    return bundle
