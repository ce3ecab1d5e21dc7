"""Calendar attributes computed with built-in date functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """The date as the integer yyyymmdd, NULL for a NULL date."""
    d = _col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def monday_week(c: Column | str) -> Column:
    """Week of the year starting on Monday; days before the first Monday are week 0.

    ``weekday`` is 0 for Monday, so this is floor((day_of_year + 6 - weekday) / 7).
    """
    d = _col(c)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def quarter_label(c: Column | str) -> Column:
    """'Q1' to 'Q4' from a date."""
    return F.concat(F.lit("Q"), F.quarter(_col(c)).cast("string"))


def is_leap_year(year: Column) -> Column:
    """Gregorian leap year: divisible by 4, except centuries not divisible by 400."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def month_days(year: Column, month: Column) -> Column:
    """Length of the month in the Gregorian calendar (NULL for a month outside 1-12).

    Pure arithmetic, so any year (including 0) is accepted without raising.
    """
    return (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
    )
