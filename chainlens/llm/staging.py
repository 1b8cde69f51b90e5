"""Written intermediate tables in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import shared_dir

# Free the shuffle files of a written step, and hand texts to Python a few megabytes at a time:
# a batch is held several times over, by the JVM and by Python.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs the tasks it ran, never
    the steps before this one. Shuffle files of those steps are freed at once, as
    nothing reads them again. Every call writes to a folder of its own.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}/{name}"
    before = {key: spark.conf.get(key) for key in WRITING}
    for key, value in WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def broadcast_within(df: DataFrame, max_rows: int = 250_000) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` narrow rows.

    Only staged tables are passed here, so counting reads file footers. Above
    the bound the join shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
