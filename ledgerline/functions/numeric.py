"""Exact ratio and rounding helpers.

Decimal division in Spark rounds the quotient to a fixed scale before any
later ``round``, so rounding a quotient can round twice.  These helpers do the
division on integers instead, so a result never depends on an intermediate
scale or on the partitioning of a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_ratio_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs must be exact numbers (integers or decimals).  The result is a
    decimal with ``places`` fraction digits; NULL when the denominator is 0 or
    NULL.
    """
    scale = 10**places
    num = (numerator * F.lit(scale)).cast(_WIDE)
    den = denominator.cast(_WIDE)
    a = F.abs(num) * 2 + den
    b = den * 2
    q = ((a - F.pmod(a, b)) / b).cast(_WIDE)
    signed = F.when(num < 0, -q).otherwise(q)
    out = (signed / F.lit(scale)).cast(f"decimal(38,{places})")
    return F.when(den > 0, out)


def ratio_as_double(numerator: Column, denominator: Column) -> Column:
    """Both sides cast to double, then divided; NULL for a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
