"""Daily series: per-day aggregates, running totals and the day label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_LABEL_FORMAT = "yyyy/MM/dd"


def utc_day(time: Column) -> Column:
    """The UTC day of a timestamp (sessions run in UTC)."""
    return F.to_date(time)


def day_label(day: Column) -> Column:
    """A day as text such as ``2024/03/05``."""
    return F.date_format(day, DAY_LABEL_FORMAT)


def running_totals(daily: DataFrame, order_col: str, columns: dict[str, Column],
                   partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add running sums over rows ordered by ``order_col``.

    ``columns`` maps each new column to the expression summed. Rows must be
    unique in (partition, order), as in a per-day aggregate; all sums share one
    window, so Spark sorts once. Without partition columns the window runs in
    one task, which is meant for a single report's few hundred days.
    """
    w = Window.partitionBy(*partition_cols).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("*", *[F.sum(expr).over(w).alias(name) for name, expr in columns.items()])


def newest_first(df: DataFrame, *cols: str) -> DataFrame:
    """Sort descending on the given columns."""
    return df.orderBy(*[F.col(c).desc() for c in cols])
