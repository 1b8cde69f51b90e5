"""Classes of similar items from buckets of likely matches.

Items that share a bucket key may match. Comparing all pairs of a bucket would
grow with the square of its size, so every member is first compared with a few
pivots of its bucket. Verified matches join items into classes. Where a bucket
still holds different classes, a summary of each member sorts out those that cannot
match. The others are compared with the most central members, which join nearly all
of them. What then remains of small buckets is compared one by one. In large ones
members are told apart by how they deviate from what most of them have in common: two
that match, but are not both close to it, share deviations, and most of those are rare.
No match between items of different classes is missed, and none is cut off.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.staging import stage
from chainlens.operators.graph import component_labels

PIVOTS = 4
PAIRWISE = 50  # open members of a bucket that are compared one by one


def _with_pivots(buckets: DataFrame, central: Column) -> DataFrame:
    """Pairs (a, b), a < b, of every member with pivots of its bucket.

    Pivots are the members with the largest ``central`` (0 to 1) after random deductions of up to
    0.05. These depend on the member alone: similar buckets draw the same pivots, so their pairs coincide.
    """
    drawn = [F.max_by("id", central - F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1 << 30)) / (20 << 30))
             for i in range(PIVOTS)]
    pivots = (buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                         F.array_distinct(F.array(*drawn)).alias("pivots"))
              .where("low < high").select("key", "pivots"))
    return (buckets.join(pivots, "key").select("id", F.explode("pivots").alias("pivot")).where("id != pivot")
            .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())


def _mixed(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The buckets that hold different classes, as (key, id, component)."""
    labelled = buckets.select("key", "id").join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stage(labelled.join(mixed.where("low < high").select("key"), "key"), "mixed")


def _across_classes(mixed: DataFrame, traits: DataFrame, possible: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (a, b), a < b, that share a bucket, stand in different classes and can match."""
    rest = mixed.join(traits, "id").select("key", "id", "component", "trait")
    left, right = rest.toDF("key", "a", "ca", "ta"), rest.toDF("key", "b", "cb", "tb")
    return left.join(right, (left["key"] == right["key"]) & F.expr("a < b AND ca != cb")
                     & possible(F.col("ta"), F.col("tb"))).select("a", "b").distinct()


def _crowds(mixed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The buckets with at most ``PAIRWISE`` members, and the members (id, crowd) of the others.

    Members of one large bucket are always in one crowd.
    """
    sizes = mixed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("low"))
    few = mixed.join(sizes.where(F.col("members") <= PAIRWISE), "key", "left_semi")
    edges = stage(mixed.join(sizes.where(F.col("members") > PAIRWISE), "key").select(
        F.col("id").alias("src"), F.col("low").alias("dst")).distinct(), "crowded")
    if edges.isEmpty():
        return few, edges.toDF("id", "crowd")
    return few, stage(component_labels(edges).toDF("id", "crowd"), "crowds")


def _deviations(crowds: DataFrame, elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How the members of each crowd deviate from the elements that most of them have.

    Returns (crowd, id, element), an element that only this member and a minority have or
    lack, and the members (crowd, id, off): their number of deviations less their ``slack``.
    Two items differ in all deviations that they do not share, so they match
    only if they share half of the sum of their ``off`` or more.
    """
    elements = stage(elements.join(crowds, "id"), "elements")
    sizes = elements.groupBy("crowd").agg(F.count(F.lit(1)).alias("members"))
    usual = stage(elements.select("crowd", F.explode("elements").alias("element")).groupBy("crowd", "element").count()
                  .join(sizes, "crowd").where("count * 2 > members")
                  .groupBy("crowd").agg(F.collect_list("element").alias("usual")), "usual")
    own, most = F.col("elements"), F.coalesce("usual", F.array().cast("array<long>"))
    differing = stage(elements.join(usual, "crowd", "left").select(
        "crowd", "id", "slack", F.concat(F.array_except(own, most), F.array_except(most, own)).alias("elements")), "differing")
    return (differing.select("crowd", "id", F.explode("elements").alias("element")),
            differing.select("crowd", "id", (F.size("elements") - F.col("slack")).alias("off")))


def _to_centre(members: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of each crowd's least deviating member and all that can match it without shared deviations."""
    centre = members.groupBy("crowd").agg(F.min_by("id", "off").alias("centre"), F.min("off").alias("least"))
    return members.join(centre, "crowd").where("id != centre AND off + least <= 0").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))


def _between_classes(rows: DataFrame, keys: list[str], allowed: str) -> DataFrame:
    """Pairs (a, b), a < b, of ``rows`` with equal ``keys`` and different components for which ``allowed`` holds.

    Members of the largest class under a key are only compared with the others.
    """
    classes = rows.groupBy(*keys, "component").count().groupBy(*keys).agg(
        F.max_by("component", "count").alias("largest"), F.count(F.lit(1)).alias("classes"))
    rows = stage(rows.join(classes.where("classes > 1"), keys), "rows")
    left, right = (rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in keys]) for side in "xy")
    return (left.where("component_x != largest_x").join(right, keys).where(f"component_x != component_y AND {allowed}")
            .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")))


def _across_crowds(deviations: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of different classes of a crowd whose deviations allow a match."""
    least = members.groupBy("crowd").agg(F.min("off").alias("least"), F.bool_or(F.col("off").isNull()).alias("unclear"))
    members = stage(members.join(least, "crowd").join(labels.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "members")
    close = _between_classes(members.where("unclear OR off + least <= 0"), ["crowd"], "coalesce(off_x + off_y, 0) <= 0")
    # Two sets that share k elements also share one if the k - 1 most common ones of each are left out.
    by_item = Window.partitionBy("id").orderBy(F.desc("times"), "element")
    shared = deviations.groupBy("crowd", "element").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    rare = (deviations.join(shared, ["crowd", "element"]).withColumn("place", F.row_number().over(by_item))
            .join(members, ["crowd", "id"]).where("place >= (off + least) / 2").drop("times", "least", "unclear"))
    sharing = _between_classes(rare, ["crowd", "element"], "least(place_x, place_y) >= (off_x + off_y) / 2")
    return close.unionAll(sharing).distinct()


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose items stand in different classes."""
    return (pairs.join(labels.toDF("a", "ca"), "a", "left").join(labels.toDF("b", "cb"), "b", "left")
            .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b"))


def matched_classes(buckets: DataFrame, verify: Callable[[DataFrame], DataFrame],
                    traits: Callable[[DataFrame], DataFrame], possible: Callable[[Column, Column], Column],
                    elements: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Join items into classes linked by verified matches.

    ``buckets`` has (key, id), both longs; ``verify`` keeps the true matches of a
    table of pairs (a, b). ``traits`` takes a table of all items that are still open (id)
    and returns (id, trait, central) for those that can match another one of them: a
    cheap summary, and from 0 to 1 how near an item is to the middle of its likes;
    ``possible`` is false only for traits of items that cannot match each other.
    ``elements`` returns (id, elements, slack) for such a table: the set of what an item consists
    of, as longs. Those of two matching items differ in at most the sum of their ``slack``; an
    item with a NULL there may match any other. Returns
    the labels (node, component) of all items with a match, the component being the
    smallest id.
    """
    compared = []

    def compare(pairs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
        """Verify the pairs not compared yet, and label the classes that they make with those of ``labels``."""
        pairs = stage(reduce(lambda new, old: new.join(old, ["a", "b"], "left_anti"), compared, pairs), "pairs")
        compared.append(pairs)
        links = stage(verify(pairs), "links")
        return component_labels((links.unionAll(labels) if labels else links).toDF("src", "dst"))

    labels = compare(_with_pivots(buckets, F.lit(0.0)))
    mixed = _mixed(buckets, labels)
    if mixed.isEmpty():
        return labels
    known = stage(traits(stage(mixed.select("id").distinct(), "open")), "traits")
    labels = compare(_apart(_with_pivots(mixed.join(known, "id"), F.col("central")), labels), labels)
    few, crowds = _crowds(_mixed(mixed.join(known, "id", "left_semi"), labels))
    pairs = _across_classes(few, known, possible)
    if crowds.isEmpty():
        return compare(pairs, labels)
    deviations, members = _deviations(crowds, elements(crowds.select("id")))
    labels = compare(pairs.unionAll(_apart(_to_centre(members), labels)).distinct(), labels)
    return compare(_across_crowds(deviations, members, labels), labels)
