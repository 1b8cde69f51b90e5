"""Exact sums of whole amounts that need more than 38 digits.

A token amount can have 78 digits, and a sum of shorter ones can pass 38 digits on the way. Such a
number is held in three parts of 26 digits, (high, mid, low), whose sums can't overflow. The
parts of a sum may carry over or differ in sign; the functions that read a wide number settle
that first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = ("high", "mid", "low")
DIGITS = 26
_UNITS = "decimal(38,0)"


def _power(exponent: int) -> Column:
    return F.lit("1" + "0" * exponent).cast(f"decimal({exponent + 1},0)")


def _number(high: Column, mid: Column, low: Column) -> Column:
    return F.struct(*[part.cast(_UNITS).alias(name) for name, part in zip(PARTS, (high, mid, low))])


def _carried(part: Column) -> tuple[Column, Column]:
    """What a part carries over, and the rest from 0 up to 26 digits."""
    rest = F.pmod(part, _power(DIGITS))
    return ((part - rest) / _power(DIGITS)).cast(_UNITS), rest


def wide(amount: Column) -> Column:
    """A whole amount of up to 38 digits as a wide number; all parts of NULL are NULL."""
    amount = amount.cast(_UNITS)
    rest = amount % _power(DIGITS)  # of the amount's sign
    return _number(F.when(amount.isNotNull(), 0), (amount - rest) / _power(DIGITS), rest)


def wide_from_digits(text: Column) -> Column:
    """A whole number of up to 78 written digits as a wide number; all parts of other text are NULL."""
    padded = F.when(text.rlike(f"^[0-9]{{1,{3 * DIGITS}}}$"), F.lpad(text, 3 * DIGITS, "0"))
    return _number(*[F.substring(padded, 1 + i * DIGITS, DIGITS) for i in range(3)])


def by_part(change: Callable[..., Column], *numbers: Column) -> Column:
    """``change`` of each part: a sum, a running sum, a sign, or a difference of two numbers."""
    return _number(*[change(*[n[part] for n in numbers]) for part in PARTS])


def _settled(number: Column) -> tuple[Column, Column, Column]:
    """Parts with the same value, the lower two from 0 up; the high one alone can be negative."""
    carried, low = _carried(number["low"])
    carried, mid = _carried(number["mid"] + carried)
    return number["high"] + carried, mid, low


def settled(number: Column) -> Column:
    """The same number in the one form that sorts by value."""
    return _number(*_settled(number))


def narrow(number: Column) -> Column:
    """The number as ``decimal(38,0)``; NULL if it needs more than 38 digits."""
    high, mid, low = _settled(number)
    base, most = _power(DIGITS), _power(38 - DIGITS)

    def joined(mid: Column, low: Column) -> Column:
        return F.try_add((mid.cast("decimal(12,0)") * base).cast(_UNITS), low.cast(_UNITS))

    return F.when((high == 0) & (mid < most), joined(mid, low)).when(
        (high == -1) & (base - 1 - mid < most), joined(mid - (base - 1), low - base))


def is_positive(number: Column) -> Column:
    """Whether the number is above zero."""
    high, mid, low = _settled(number)
    return (high > 0) | ((high == 0) & ((mid > 0) | (low > 0)))


def as_double(number: Column) -> Column:
    """The number as the nearest double, or nearly so."""
    high, mid, low = _settled(number)
    base = _power(DIGITS)
    below = high < 0  # then all parts are made negative, so that nothing cancels out
    parts = [F.when(below, high + 1).otherwise(high), F.when(below, mid - (base - 1)).otherwise(mid), F.when(below, low - base).otherwise(low)]
    return sum((part.cast("double") * 10.0 ** (DIGITS * i) for i, part in enumerate(parts[1::-1], 1)), parts[2].cast("double"))
