"""Which collections share their buyers, and how long wallets stay active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.scope import on_chain
from chainlens.plans.reports import UNKNOWN_COLLECTION, collection_names

BLOCK = 512  # collections of one buyer that are paired with another such block at a time


def shared_buyers(buyers: DataFrame) -> DataFrame:
    """(a, b, shared_buyers) for every two collections a < b with a common buyer.

    ``buyers`` has distinct (nft_contract_address, buyer). A wallet's collections are cut into blocks and every
    two blocks are paired in a row of their own, dealt over all tasks: one that buys everywhere fills none.
    """
    def block(number: str) -> Column:
        return F.slice("collections", F.col(number) * BLOCK + 1, F.lit(BLOCK))

    count = F.ceil(F.size("collections") / BLOCK).cast("int")
    lists = (buyers.groupBy("buyer").agg(F.array_sort(F.collect_list("nft_contract_address")).alias("collections"))
             .where(F.size("collections") > 1))
    blocks = (lists.select("buyer", "collections", F.explode(F.sequence(F.lit(0), count - 1)).alias("i"))
              .select("buyer", "collections", "i", F.explode(F.sequence("i", F.ceil(F.size("collections") / BLOCK).cast("int") - 1)).alias("j"))
              .select("buyer", "i", "j", block("i").alias("left"), block("j").alias("right")).repartition("buyer", "i", "j"))
    return (blocks.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers")))


def also_bought_collections(trades: DataFrame, collections: DataFrame, top_n: int = 10) -> DataFrame:
    """For every collection on base, the ``top_n`` others that share most buyers with it.

    A wallet counts once per collection however often it buys. Ties go to the lower contract. ``similarity`` is the
    share of all buyers of either collection that bought both.
    """
    buyers = on_chain(trades).select("nft_contract_address", "buyer").distinct().checkpoint()
    sizes = buyers.groupBy("nft_contract_address").agg(F.count(F.lit(1)).alias("buyers"))
    both = shared_buyers(buyers)
    directed = both.select(F.inline(F.array(
        F.struct(F.col("a").alias("nft_contract_address"), F.col("b").alias("other_contract"), "shared_buyers"),
        F.struct(F.col("b").alias("nft_contract_address"), F.col("a").alias("other_contract"), "shared_buyers"))))
    order = Window.partitionBy("nft_contract_address").orderBy(F.desc("shared_buyers"), "other_contract")
    top = directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    names = collection_names(collections).toDF("other_contract", "other_name")
    either = F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")
    return (top.join(sizes, "nft_contract_address").join(sizes.toDF("other_contract", "other_buyers"), "other_contract")
            .join(names, "other_contract", "left")
            .select("nft_contract_address", "rank", "other_contract", F.coalesce("other_name", F.lit(UNKNOWN_COLLECTION)).alias("other_name"),
                    "buyers", "other_buyers", "shared_buyers", (F.col("shared_buyers") / either).alias("similarity")))


def wallet_retention(transactions: DataFrame) -> DataFrame:
    """How many of the wallets that first sent a transaction in a month were active in each later month.

    Months are UTC calendar months; every cohort has a row for each month up to the latest one of the table,
    also where none of its wallets was active. ``retention`` is the active share of the cohort.
    """
    month = F.trunc("block_time", "month")
    active = transactions.groupBy(F.col("from").alias("wallet")).agg(F.collect_set(month).alias("months"))  # one per month at most
    seen = (active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
            .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    cohorts = (seen.groupBy("cohort_month").agg(F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("cohort_wallets"),
                                               F.collect_list(F.struct("month", "active")).alias("by_month"))
               .withColumn("last", transactions.agg(F.max(month)).scalar()))
    grid = cohorts.select("cohort_month", "cohort_wallets", F.map_from_entries("by_month").alias("by_month"),
                          F.posexplode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("months_since", "month"))
    count = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return grid.select("cohort_month", "months_since", "cohort_wallets", count.alias("active_wallets"),
                       (count / F.col("cohort_wallets")).alias("retention"))
