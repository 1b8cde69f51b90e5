"""Trails that lead from every node to the next until they end, by pointer doubling.

Each round every open trail jumps over the trail of the node it has reached, which doubles its
length, so the rounds grow with the logarithm of the longest trail. Every round is
checkpointed: the plan does not grow, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.graph import ensure_checkpoint_dir


def trail_ends(steps: DataFrame) -> DataFrame:
    """Where the trail of every node ends: (node, last, steps).

    ``steps`` has ``node`` (unique) and ``next``, another node of the table or NULL where a trail ends. No
    trail may lead back to a node of its own. A node that goes nowhere is its own ``last``, after 0 steps.
    """
    ensure_checkpoint_dir(steps.sparkSession)
    open_ = F.col("next").isNotNull()
    trails = steps.select("node", F.coalesce("next", "node").alias("last"), open_.cast("int").alias("steps"), open_.alias("open")).checkpoint()
    while not trails.where("open").isEmpty():
        onward = trails.select(F.col("node").alias("last"), F.col("last").alias("further"), F.col("steps").alias("more"),
                               F.col("open").alias("still_open"))
        moved = trails.where("open").join(onward, "last").select(
            "node", F.col("further").alias("last"), (F.col("steps") + F.col("more")).alias("steps"), F.col("still_open").alias("open"))
        trails = trails.where("NOT open").unionByName(moved).checkpoint()
    return trails.drop("open")
