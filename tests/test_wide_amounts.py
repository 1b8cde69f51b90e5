"""Wide numbers against Python's whole numbers."""

import random
from decimal import Decimal, localcontext

from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlens.functions.wide import as_double, by_part, is_positive, narrow, wide, wide_from_digits


def test_sums_of_any_width(spark):
    rng = random.Random(4)
    edges = [0, 1, 10**26 - 1, 10**26, 10**38 - 1, 10**38, 10**52, 2**256 - 1]
    groups = [[v] for v in edges] + [[-v] for v in edges] + [[2**256 - 1, -(2**256 - 1), 5], [10**38 - 1, 1], [10**38 - 1, 10**38 - 1, -(10**38)],
                                                           [-(10**38 - 1), -1], [10**52, -(10**52) + 7], [10**26, -1], [-(10**26), 1]]
    groups += [[rng.choice([1, -1]) * rng.randrange(10 ** rng.randint(1, 77)) for _ in range(rng.randint(1, 6))] for _ in range(300)]
    rows = [(g, str(abs(v)), v < 0) for g, values in enumerate(groups) for v in values]
    number = wide_from_digits(F.col("digits"))
    signed = by_part(lambda part: F.when(F.col("negative"), -part).otherwise(part), number)
    total = spark.createDataFrame(rows, "g int, digits string, negative boolean").groupBy("g").agg(
        by_part(F.sum, signed).alias("total"))
    found = {r.g: r for r in total.select("g", narrow(F.col("total")).alias("value"), is_positive(F.col("total")).alias("up"),
                                          as_double(F.col("total")).alias("size")).collect()}
    for g, values in enumerate(groups):
        value = sum(values)
        assert found[g].value == (Decimal(value) if abs(value) < 10**38 else None), values
        assert found[g].up == (value > 0)
        assert abs(found[g].size - value) <= 1e-14 * abs(value)


def test_amounts_and_running_sums(spark):
    most = 10**38 - 1
    values = [most, most, -most, None, -most, -3, 10**26, -most]
    with localcontext() as exact:
        exact.prec = 60
        rows = [(i, None if v is None else Decimal(v)) for i, v in enumerate(values)]
    running = by_part(lambda part: F.sum(part).over(Window.orderBy("i")), F.col("v"))
    found = (spark.createDataFrame(rows, "i int, amount decimal(38,0)").withColumn("v", wide(F.col("amount")))
             .select("i", narrow(F.col("v")).alias("same"), narrow(running).alias("total")).orderBy("i").collect())
    totals = [sum(v or 0 for v in values[:i + 1]) for i in range(len(values))]
    assert [r.same for r in found] == [r[1] for r in rows]
    assert [r.total for r in found] == [Decimal(t) if abs(t) < 10**38 else None for t in totals]
