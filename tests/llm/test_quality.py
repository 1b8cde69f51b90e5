"""Held-out accuracy of the co-trained quality classifier, and odd rows."""

import os

from pyspark.sql import functions as F

from chainlens.llm.quality import fit_quality, quality


def score_quality(docs, labels, metadata):
    model = fit_quality(docs, labels, metadata)
    return docs.select("id", quality(model, F.col("text"), *map(F.col, metadata)).alias("q")).select("id", "q.*")


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("doc_id", "id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    held = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    scored = score_quality(docs, labels.where(~held), ("lang", "source", "n_chars"))
    rows = scored.join(labels.where(held), "id").select("keep", "good", "score").collect()
    good = [r.keep for r in rows if r.good]
    bad = [r.keep for r in rows if not r.good]
    assert len(good) > 500 and len(bad) > 50
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None, None, 1.0), (2, "", "a", 5, None), (2, "", "a", 5, None), (3, "word " * 20000, "a", 1, 1.0),
         (None, "### !!! ###", "b", 2, 2.0)],
        "id long, text string, source string, keep int, score double")
    labels = spark.createDataFrame([(1, 0), (3, 1), (2, 1), (2, 0), (None, 1), (9, None)], "id long, good int")
    rows = score_quality(docs, labels, ("source", "keep")).collect()
    assert sorted(str(r.id) for r in rows) == ["1", "2", "2", "3", "None"]
    assert all(0 <= r.score <= 1 for r in rows)
    unlabelled = score_quality(docs, labels.limit(0), ("source",)).collect()
    assert len(unlabelled) == 5 and all(r.keep and r.score == 1 for r in unlabelled)
    assert score_quality(docs.limit(0), labels, ("source",)).count() == 0
