"""Report periods: the start date that a period label means on a given day.

Two rules exist. The *calendar* rule (daily reports and the ledger) steps back
whole months and years, clamping month ends; the *fixed* rule (the collection
ranking) steps back a fixed number of days. Labels match exactly; any other
label, including NULL, means the last 30 days. 'All Time' starts at the floor
date below, and no period has an end.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of data the reports consider ('All Time').
ALL_TIME_FLOOR = dt.date(2023, 6, 15)

# The five period labels offered to users, shortest first.
PERIOD_LABELS = ("Past Week", "Past Month", "Past 3 Months", "Past Year", "All Time")

# Calendar rule: label -> (days, months) to step back.
_CALENDAR_STEPS = {"Past Week": (7, 0), "Past Month": (0, 1), "Past 3 Months": (0, 3),
                   "Past Year": (0, 12)}
# Fixed rule: label -> days to step back.
_FIXED_DAYS = {"Past Week": 7, "Past Month": 30, "Past 3 Months": 90, "Past Year": 365}
_DEFAULT_DAYS = 30


def _minus_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def calendar_start(period: str | None, as_of: dt.date) -> dt.date:
    """Start date of ``period`` on ``as_of`` under the calendar rule."""
    if period == "All Time":
        return ALL_TIME_FLOOR
    if period in _CALENDAR_STEPS:
        days, months = _CALENDAR_STEPS[period]
        return _minus_months(as_of, months) - dt.timedelta(days=days)
    return as_of - dt.timedelta(days=_DEFAULT_DAYS)


def fixed_start(period: str | None, as_of: dt.date) -> dt.date:
    """Start date of ``period`` on ``as_of`` under the fixed-day rule."""
    if period == "All Time":
        return ALL_TIME_FLOOR
    return as_of - dt.timedelta(days=_FIXED_DAYS.get(period, _DEFAULT_DAYS))


def calendar_start_col(period: Column, as_of: Column) -> Column:
    """Column form of :func:`calendar_start`."""
    expr = F.when(period == "All Time", F.lit(ALL_TIME_FLOOR))
    for label, (days, months) in _CALENDAR_STEPS.items():
        expr = expr.when(period == label,
                         F.date_sub(F.add_months(as_of, -months), days) if days
                         else F.add_months(as_of, -months))
    return expr.otherwise(F.date_sub(as_of, _DEFAULT_DAYS))


def fixed_start_col(period: Column, as_of: Column) -> Column:
    """Column form of :func:`fixed_start`."""
    expr = F.when(period == "All Time", F.lit(ALL_TIME_FLOOR))
    for label, days in _FIXED_DAYS.items():
        expr = expr.when(period == label, F.date_sub(as_of, days))
    return expr.otherwise(F.date_sub(as_of, _DEFAULT_DAYS))


def start_timestamp(start: dt.date) -> dt.datetime:
    """Midnight UTC of ``start``: rows count from this instant on."""
    return dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)


def today_utc() -> dt.date:
    """Today's date in UTC, the default ``as_of``."""
    return dt.datetime.now(dt.timezone.utc).date()
