"""Running sums that stay spread out when one key holds a large share of rows.

A plain ``sum(...) over (partition by key order by time)`` puts every row of a
key into one task. Here the running sum is split by UTC day: a small per-day
aggregate carries the sum of all earlier days, and a window partitioned by
(key, day) adds the part within the day. The rows are shuffled once, by
(key, day), which also serves the join back and the in-day window; the sums per day
are combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = "__day"
_T = "__t"


def running_sums(df: DataFrame, keys: Sequence[str], time_col: str,
                 values: dict[str, str], strict: bool = False) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over the rows
    of the same ``keys`` whose time is at or before this row's time
    (strictly before with ``strict``). Rows with equal times share a total.
    NULL values are skipped; the result is NULL when no non-NULL value is in
    range. Keys must not be NULL.
    """
    keys = list(keys)
    rows = df.withColumn(_DAY, F.to_date(time_col)).withColumn(_T, F.unix_micros(F.col(time_col)))
    base = rows.repartition(*keys, _DAY)
    daily_aggs = []
    for out, value in values.items():
        daily_aggs += [F.sum(value).alias(f"__ds_{out}"), F.count(value).alias(f"__dn_{out}")]
    daily = rows.groupBy(*keys, _DAY).agg(*daily_aggs)
    earlier_days = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = daily.select(
        *keys, _DAY,
        *[F.sum(f"__ds_{out}").over(earlier_days).alias(f"__ps_{out}") for out in values],
        *[F.sum(f"__dn_{out}").over(earlier_days).alias(f"__pn_{out}") for out in values])
    joined = base.join(prior, on=[*keys, _DAY], how="inner")
    upper = -1 if strict else Window.currentRow
    in_day = Window.partitionBy(*keys, _DAY).orderBy(_T).rangeBetween(
        Window.unboundedPreceding, upper)
    cols = []
    for out, value in values.items():
        s = F.sum(value).over(in_day)
        n = F.count(value).over(in_day)
        pn = F.coalesce(F.col(f"__pn_{out}"), F.lit(0))
        ps = F.coalesce(F.col(f"__ps_{out}"), F.lit(0))
        cols.append(F.when(pn + n > 0, ps + F.coalesce(s, F.lit(0))).alias(out))
    drop = [_DAY, _T] + [f"__{p}_{out}" for out in values for p in ("ps", "pn")]
    return joined.select("*", *cols).drop(*drop)


def next_rows(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str],
              carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: that column of the next
    row of the same ``keys`` in order of ``time_col``, then ``tiebreak``
    (NULL on a key's last row). The order must be unique within a key, and
    keys must not be NULL.

    Split by UTC day like :func:`running_sums`: a window partitioned by
    (keys, day) finds the next row within a day, and the last row of a day
    takes the first row of the key's next active day from a per-day minimum
    and a window over days, so a busy key is never ordered in one task.
    """
    keys = list(keys)
    order = [time_col, *tiebreak]
    fields = list(dict.fromkeys([*order, *carry]))
    row = F.struct(*fields)
    base = df.withColumn(_DAY, F.to_date(time_col)).repartition(*keys, _DAY)
    firsts = base.groupBy(*keys, _DAY).agg(F.min(row).alias("__first"))
    later_days = Window.partitionBy(*keys).orderBy(_DAY)
    next_day = firsts.select(*keys, _DAY, F.lead("__first").over(later_days).alias("__next_day"))
    in_day = Window.partitionBy(*keys, _DAY).orderBy(*order)
    nxt = F.coalesce(F.lead(row).over(in_day), F.col("__next_day"))
    joined = base.join(next_day, on=[*keys, _DAY], how="inner").select("*", nxt.alias("__next"))
    return joined.select(*df.columns, *[F.col("__next").getField(c).alias(prefix + c)
                                        for c in carry])
