"""An append-only store that keeps per-group daily aggregates current.

Events arrive in batches (a Structured Streaming micro-batch, or a set of
files handed to a merge run) and may repeat earlier events or belong to old
days. For every batch, with a version number that grows from batch to batch,
the store

1. appends the batch's events under ``events/version=<v>``, each file sorted by day;
2. recomputes the aggregates of every group the batch touched (groups include
   the day) from all stored events of those days, each distinct event once,
   and appends them to ``daily`` tagged with the version.

The current table holds, per group, the row of the highest version. A
recomputed group covers every event stored so far, so that row is complete;
a batch replayed after a failure appends events that are already there
(ignored, as events are distinct by key) and the same aggregates again, so
the result does not change. Nothing is ever deleted; compacting old versions is
left to table maintenance.

Of the earlier events a batch reads those near the days it touched, which can be all of them.
A number of batches that grows with the files would thus make the work grow with
their square. :func:`files_per_batch` therefore splits a backlog into a few batches,
however many files it has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class DailySpec:
    """How a batch becomes events and events become daily aggregates.

    ``events`` maps a raw batch to event rows with the ``event_key`` columns,
    the ``group`` columns (which include ``day``) and any measures;
    ``aggregates`` are computed per group over distinct events and
    ``schema`` is the schema of the resulting table.
    """

    events: Callable[[DataFrame], DataFrame]
    event_key: Sequence[str]
    group: Sequence[str]
    aggregates: Callable[[], list[Column]]
    schema: T.StructType


BACKLOG_BATCHES = 4


def files_per_batch(spark: SparkSession, path: str) -> int:
    """How many of the Parquet files at ``path`` to take at once, so that all make at most ``BACKLOG_BATCHES`` batches."""
    files = spark.read.format("binaryFile").load(path).inputFiles()
    return max(1, -(-len(files) // BACKLOG_BATCHES))


def _filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = _filesystem(spark, path)
    return files.exists(hpath)


def _stored_batches(spark: SparkSession, store: str) -> int:
    files, hpath = _filesystem(spark, f"{store}/events")
    return len(files.listStatus(hpath))


def apply_batch(batch: DataFrame, version: int, store: str, spec: DailySpec) -> None:
    """Fold one batch of raw rows into the store at ``store``.

    The batch's events are computed once: later steps read back the files
    just written rather than recomputing the batch. Only a store with other batches
    is searched for earlier events. The days a batch touches are then collected to the
    driver to skip stored events of other days; a batch spans at most the chain's
    history in days. Events without a wallet or another part of their group
    belong to no group and are left out.
    """
    spark = batch.sparkSession
    group, key = list(spec.group), list(spec.event_key)
    written = f"{store}/events/version={version}"
    (spec.events(batch).dropna(subset=group).hint("rebalance", "day")
     .sortWithinPartitions("day").write.mode("append").parquet(written))
    stored = events = spark.read.parquet(written)
    if events.isEmpty():
        return
    if _stored_batches(spark, store) > 1:
        days = [r["day"] for r in events.select("day").distinct().collect()]
        earlier = (spark.read.parquet(f"{store}/events")
                   .where((F.col("version") != version) & F.col("day").isin(days))
                   .join(events.select(*group).distinct(), group, "left_semi"))
        stored = events.unionByName(earlier.select(events.columns))
    stored = stored.dropDuplicates(key)
    daily = stored.groupBy(*group).agg(*spec.aggregates())
    daily.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(
        f"{store}/daily")


def current(spark: SparkSession, store: str, spec: DailySpec) -> DataFrame:
    """The store's current daily table: per group, the newest recomputed row."""
    if not path_exists(spark, f"{store}/daily"):
        return spark.createDataFrame([], spec.schema)
    rows = spark.read.parquet(f"{store}/daily")
    newest = Window.partitionBy(*spec.group).orderBy(F.col("version").desc())
    latest = (rows.withColumn("__pos", F.row_number().over(newest))
              .where(F.col("__pos") == 1))
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
