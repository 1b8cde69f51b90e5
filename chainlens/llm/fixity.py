"""Fixity audit of WARC archives with hash trees.

A manifest lists the records of each archive file by offset with the SHA-256 of
their bytes: (file, offset, length, sha256). Records are hashed into ranges of ``SPAN`` bytes, those into ranges
``FANOUT`` times as long, and so on up to one root per file. Two replicas are
compared from the roots down: only branches whose hashes differ are opened, until
the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.staging import stage

SPAN = 1 << 16
FANOUT = 16


def warc_record(url: Column, payload: Column, record_id: Column) -> Column:
    """One WARC/1.1 resource record as text; a NULL payload is empty."""
    body = F.coalesce(payload, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"), record_id.cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def lay_out(records: DataFrame, file_records: int = 50_000) -> DataFrame:
    """Deal records to archive files and give each its place.

    ``records`` has ``length``, the bytes of the record, and any other columns; the
    result adds ``file`` and ``offset``. Files take about ``file_records`` records
    each, in input order.
    """
    rows = stage(records, "records")
    files = max(1, -(-rows.count() // file_records))
    before = Window.partitionBy("file").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_order", F.monotonically_increasing_id())
            .withColumn("file", F.pmod("_order", F.lit(files)))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .drop("_order"))


def _tree(leaves: DataFrame, end: int) -> list[DataFrame]:
    """Hashes of ever longer offset ranges up to ``end``; the last level has one per file."""
    levels, below, width = [], leaves.select("file", F.col("offset").alias("node"), "sha256"), SPAN
    while True:
        # A range holds at most FANOUT children, or the records that start in SPAN bytes.
        ordered = F.array_sort(F.collect_list(F.struct("node", "sha256")))
        below = stage(below.groupBy("file", F.floor(F.col("node") / width).alias("up"))
                      .agg(F.sha2(F.to_json(ordered), 256).alias("sha256"))
                      .select("file", F.col("up").alias("node"), "sha256"), f"level{len(levels)}")
        levels.append(below)
        end, width = end // width, FANOUT
        if end == 0:
            return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that one side lacks."""
    both = left.alias("l").join(right.alias("r"), ["file", "node"], "full")
    return both.where(~F.col("l.sha256").eqNullSafe(F.col("r.sha256"))).select("file", "node")


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Every record on which two manifests disagree.

    Returns (file, offset, length, status, expected_sha256, found_sha256) with
    status ``changed``, ``missing`` (not in the replica) or ``extra`` (only there).
    Equal manifests, empty ones included, give no rows. Rows with a NULL file or offset
    belong to no place in an archive and are left out.
    """
    placed = "file IS NOT NULL AND offset IS NOT NULL"
    sides = [stage(m.where(placed).select("file", F.col("offset").cast("long").alias("offset"), "length", "sha256")
                   .distinct(), "leaves") for m in (original, replica)]
    end = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    trees = [_tree(s, end) for s in sides]
    suspects = _differing(trees[0][-1], trees[1][-1])
    for level in range(len(trees[0]) - 2, -1, -1):
        opened = [t[level].withColumn("up", F.floor(F.col("node") / FANOUT))
                  .join(suspects.select("file", F.col("node").alias("up")), ["file", "up"], "left_semi")
                  for t in trees]
        suspects = _differing(*opened)
    suspects = stage(suspects, "suspects").withColumnRenamed("node", "up")
    left, right = (s.withColumn("up", F.floor(F.col("offset") / SPAN)).join(suspects, ["file", "up"], "left_semi")
                   for s in sides)
    both = left.alias("l").join(right.alias("r"), ["file", "offset"], "full")
    status = (F.when(F.col("r.sha256").isNull(), "missing").when(F.col("l.sha256").isNull(), "extra")
              .otherwise("changed"))
    return both.where(~F.col("l.sha256").eqNullSafe(F.col("r.sha256"))).select(
        "file", "offset", F.coalesce("l.length", "r.length").alias("length"), status.alias("status"),
        F.col("l.sha256").alias("expected_sha256"), F.col("r.sha256").alias("found_sha256"))
