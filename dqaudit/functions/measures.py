"""Derived values the validation rules test: pay band, start age, lengths, embedded dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Take-home pay policy: below the floor is ``under``, above the ceiling ``over``;
# between them four bands of one million each, upper bounds inclusive.
PAY_FLOOR = 8_000_000
PAY_BAND_UPPER_BOUNDS = (("1", 9_000_000), ("2", 10_000_000), ("3", 11_000_000), ("4", 12_000_000))
PAY_CEILING = 12_000_000


def pay_band(thp: str | Column) -> Column:
    """Band of take-home pay as text: ``under``, ``1``..``4`` or ``over``; NULL for NULL pay."""
    x = _col(thp)
    expr = F.when(x < PAY_FLOOR, F.lit("under"))
    for band, upper in PAY_BAND_UPPER_BOUNDS:
        expr = expr.when(x <= upper, F.lit(band))
    return expr.when(x > PAY_CEILING, F.lit("over"))


def ymd(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd."""
    x = _col(d)
    return F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from ``start`` to ``end``, truncated toward zero.

    Works on calendar fields only, so it does not depend on the session time zone,
    and 2000-02-29 to 2018-02-28 gives 17.
    """
    diff = ymd(end) - ymd(start)
    return F.when(diff >= 0, F.floor(diff / 10000)).otherwise(-F.floor(-diff / 10000)).cast("int")


def byte_length(c: str | Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))


def embedded(c: str | Column, start: int, length: int) -> Column:
    """Characters ``start``..``start+length-1`` (1-based) of ``c``; shorter when ``c`` is."""
    return F.substring(_col(c), start, length)
