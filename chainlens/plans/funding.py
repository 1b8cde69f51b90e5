"""Who funded whom: the origin of every wallet's first money, and trades between related wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.scope import on_chain
from chainlens.operators.trades import CHAIN
from chainlens.operators.trails import trail_ends

TOKEN = ["nft_contract_address", "token_id"]
TRADE = ["tx_hash", "sub_tx_trade_id"]


def first_fundings(transactions: DataFrame) -> DataFrame:
    """(wallet, funder, funded_at): the first successful transfer of ETH to every wallet from another one.

    Ties in time go to the smallest transaction hash, so neither repeated rows nor their order matter.
    """
    paid = transactions.where("success AND value > 0 AND to IS NOT NULL AND to != from")
    return (paid.groupBy(F.col("to").alias("wallet")).agg(F.min(F.struct("block_time", "hash", "from")).alias("first"))
            .select("wallet", F.col("first.from").alias("funder"), F.col("first.block_time").alias("funded_at")))


def funding_roots(transactions: DataFrame) -> DataFrame:
    """Every funded wallet with the address its first money can be traced back to.

    A trail steps from a wallet to its funder, and on to the funder's own funder as long as each was funded
    strictly before the wallet it funded. ``root`` is where it ends, ``hops`` the number of steps and
    ``funded_wallets`` how many wallets have the same root: many wallets run by one owner share theirs.
    """
    fundings = first_fundings(transactions).checkpoint()
    earlier = fundings.select(F.col("wallet").alias("funder"), F.col("funded_at").alias("before"))
    steps = fundings.join(earlier, "funder", "left").select(
        F.col("wallet").alias("node"), F.when(F.col("before") < F.col("funded_at"), F.col("funder")).alias("next"))
    ends = trail_ends(steps).select(F.col("node").alias("wallet"), "last", "steps")
    origins = fundings.select(F.col("wallet").alias("last"), F.col("funder").alias("root"))
    rooted = ends.join(origins, "last").select("wallet", "root", (F.col("steps") + 1).alias("hops"))
    sizes = rooted.groupBy("root").agg(F.count(F.lit(1)).alias("funded_wallets"))
    return fundings.join(rooted.join(sizes, "root"), "wallet").select(
        "wallet", "funder", "funded_at", "root", "hops", "funded_wallets")


def wash_trades(trades: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every base NFT trade with four signs of wash trading, each true or false.

    ``self_trade``: the wallet sold to itself. ``traded_back``: at any time the same token also went the other way
    between the two. ``bought_repeatedly``: the buyer of this ERC-721 token bought it three times or
    more. ``linked_funding``: one of the two first funded the other, or the same wallet funded both.

    What makes a trade suspicious is found on groups (a token and two wallets in either order; a token and its
    buyer; two wallets) and only suspicious groups are joined back, so a token traded very often stays cheap.
    """
    rows = on_chain(trades, CHAIN).distinct().select(
        *TRADE, *TOKEN, "seller", "buyer", "token_standard",
        F.least("seller", "buyer").alias("low"), F.greatest("seller", "buyer").alias("high"))
    apart = rows.where("seller != buyer")
    back = (apart.groupBy(*TOKEN, "low", "high").agg(F.min("seller").alias("one"), F.max("seller").alias("other"))
            .where("one != other").select(*TOKEN, "low", "high", F.lit(True).alias("traded_back")))
    again = (rows.groupBy(*TOKEN, "buyer").count().where("count >= 3")
             .select(*TOKEN, "buyer", F.lit(True).alias("again")))
    funder = first_fundings(transactions).select("wallet", "funder")
    linked = (apart.select("low", "high").distinct()
              .join(funder.toDF("low", "low_funder"), "low", "left").join(funder.toDF("high", "high_funder"), "high", "left")
              .where("low_funder = high_funder OR low_funder = high OR high_funder = low")
              .select("low", "high", F.lit(True).alias("linked_funding")))
    flagged = (rows.join(back, [*TOKEN, "low", "high"], "left").join(again, [*TOKEN, "buyer"], "left")
               .join(linked, ["low", "high"], "left"))
    flags = {"self_trade": F.col("seller") == F.col("buyer"), "traded_back": F.col("traded_back"),
             "bought_repeatedly": F.col("again") & (F.col("token_standard") == "erc721"), "linked_funding": F.col("linked_funding")}
    out = flagged.select(*TRADE, *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    return out.withColumn("is_wash", F.expr(" OR ".join(flags)))
