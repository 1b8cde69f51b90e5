"""One function of (spark, tables_dir) per corpus job, over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.decontaminate import benchmark_passages
from chainlens.llm.html_text import extract_text
from chainlens.llm.lexical_search import ranked_documents
from chainlens.llm.line_dedup import drop_lines, repeated_lines
from chainlens.llm.near_dedup import near_duplicates
from chainlens.llm.neighbours import nearest
from chainlens.llm.packing import byte_tokens, pack
from chainlens.llm.quality import fit_quality, quality
from chainlens.llm.shards import assign_shards
from chainlens.llm.staging import read_columns
from chainlens.llm.substring_dedup import drop_repeated_strings
from chainlens.llm.vector_links import linked_vectors


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text (NULL: none) plus 8. Copies of
    a text share a shard unless together they would unbalance it.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").select(
        F.col("doc_id").alias("id"), text.alias("group"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, 24, carry=("text_crc32",)).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    text = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048, 4096 or 8192 byte tokens.

    A document's length is the UTF-8 bytes of its text plus one end mark.
    """
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return pack(docs.select(F.col("doc_id").alias("id"), byte_tokens(F.col("text")).alias("length")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies every document belongs to, named by its smallest doc_id."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return near_duplicates(docs.withColumnRenamed("doc_id", "id")).withColumnRenamed("id", "doc_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, equal or within two edits."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return drop_lines(docs, "doc_id", repeated_lines(docs.withColumnRenamed("doc_id", "id")))


#: Columns of documents that the metadata view of the quality classifier reads.
METADATA = ("lang", "source", "n_chars")


def document_quality(docs: DataFrame, tables_dir: str):
    """A column with the quality scores of ``docs``, fitted on the labels of ``tables_dir``."""
    labels = read_columns(docs.sparkSession, tables_dir, "labels", "doc_id", "quality").toDF("id", "good")
    model = fit_quality(docs.select(F.col("doc_id").alias("id"), "text", *METADATA), labels, METADATA)
    return quality(model, F.col("text"), *map(F.col, METADATA))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document, and whether to keep it."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", *METADATA)
    return docs.select("doc_id", document_quality(docs, tables_dir).alias("quality")).select("doc_id", "quality.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits it was found at."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").withColumnRenamed("doc_id", "id")
    benchmark = read_columns(spark, tables_dir, "benchmark", "item_id", "text")
    return benchmark_passages(docs, benchmark).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one."""
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding").toDF("id", "vector")
    queries = vectors.where("id % 20 = 0").select("id")
    return nearest(vectors, queries, 20).withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes from earlier ones are cut."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").withColumnRenamed("doc_id", "id")
    return drop_repeated_strings(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_ranked_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with every benchmark item, rare words counting most."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").withColumnRenamed("doc_id", "id")
    items = read_columns(spark, tables_dir, "benchmark", "item_id", "text").withColumnRenamed("item_id", "id")
    return ranked_documents(docs, items, 50).select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many embeddings have a cosine of 0.9 or more with each, its group, and whether it stands for the group."""
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding").toDF("id", "vector")
    return linked_vectors(vectors).select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                                          (F.col("id") == F.col("component")).alias("kept"))
