"""Wallet activity: the six event sources, tagged by kind, seen per wallet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.scope import parties

# Activity kinds in report column order.
KINDS = ("tx", "internal", "erc20", "erc721", "erc1155")


def activity_sources(tables) -> list[tuple[str, DataFrame, str]]:
    """(kind, rows, time column) for each source of wallet activity.

    Only successful traces count; single and batch ERC-1155 transfers are
    one kind.
    """
    return [
        ("tx", tables.transactions, "block_time"),
        ("internal", tables.traces.where(F.col("success")), "block_time"),
        ("erc20", tables.erc20_transfers, "evt_block_time"),
        ("erc721", tables.erc721_transfers, "evt_block_time"),
        ("erc1155", tables.erc1155_single, "evt_block_time"),
        ("erc1155", tables.erc1155_batch, "evt_block_time"),
    ]


def tagged_union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def activity_events(tables) -> DataFrame:
    """One row per source row and distinct non-NULL party: wallet, kind,
    direction ('out' when the wallet is the sender), time and UTC day."""
    parts = []
    for kind, df, tcol in activity_sources(tables):
        parts.append(df.select(
            F.explode(parties(F.col("from"), F.col("to"))).alias("wallet"),
            F.lit(kind).alias("kind"), F.col("from").alias("__from"),
            F.col(tcol).alias("time")))
    events = tagged_union(parts)
    return events.select(
        "wallet", "kind",
        F.when(F.col("wallet") == F.col("__from"), "out").otherwise("in").alias("direction"),
        "time", F.to_date("time").alias("day"))


def kind_counts(kind_col: str = "kind", names: dict[str, str] | None = None) -> list:
    """Aggregates counting rows per kind, 0 where a kind is absent."""
    names = names or {k: k for k in KINDS}
    return [F.sum(F.when(F.col(kind_col) == k, 1).otherwise(0)).cast("long").alias(names[k])
            for k in KINDS]


def nft_transfer_events(erc721: DataFrame, erc1155_single: DataFrame) -> DataFrame:
    """Single NFT transfers of both standards in one table.

    ERC-721 rows have quantity 1; ERC-1155 rows carry their id and value.
    Batch transfers are not included.
    """
    common = ["contract_address", "evt_tx_hash", "evt_block_time", "evt_block_date", "from", "to"]
    a = erc721.select(F.lit("ERC721").alias("standard"), *common, "token_id",
                      F.lit(1).cast("long").alias("quantity"))
    b = erc1155_single.select(F.lit("ERC1155").alias("standard"), *common,
                              F.col("id").alias("token_id"), F.col("value").cast("long").alias("quantity"))
    return a.unionByName(b)
