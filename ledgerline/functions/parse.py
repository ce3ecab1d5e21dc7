"""Strict parsers from landing text to typed values.

Each parser validates the text shape with an anchored regular expression
before converting, so no value is guessed from a partial match and ANSI-mode
casts never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit month, two-digit day, four-digit year, separated by slashes.
MDY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# Optional sign, digits with an optional fraction (or a bare fraction).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str, fmt: str = "MM/dd/yyyy", shape: str = MDY_SHAPE) -> Column:
    """Text of exactly the given shape naming a real calendar day, else NULL."""
    c = _col(c)
    if (fmt, shape) != ("MM/dd/yyyy", MDY_SHAPE):
        return F.when(c.rlike(shape), F.try_to_date(c, fmt))
    # Spark reads ISO dates several times faster than those of a pattern.  There is no year 0.
    year = F.substring(c, 7, 4)
    iso = F.concat(year, F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(shape) & (F.length(c) == 10) & (year != "0000"), iso.try_cast("date"))


def plain_decimal_or_zero(
    c: Column | str, precision: int = 10, scale: int = 2, default: float | None = 0
) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places.

    Text that is not a plain signed decimal (blank, currency sign, thousands
    separator, words) gives ``default`` (0 by default, as the source system
    treated unparseable amounts).  An amount too large for the type gives NULL,
    so that a contract can hold the line back.  Outer spaces are ignored.
    """
    t = F.trim(_col(c))
    wide = t.try_cast(f"decimal(38,{max(scale + 6, 10)})")
    value = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(PLAIN_DECIMAL), value).otherwise(F.lit(default).cast(f"decimal({precision},{scale})"))


def is_plain_decimal(c: Column | str) -> Column:
    """Whether the text is a signed decimal, outer spaces apart; NULL is none."""
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_DECIMAL), F.lit(False))


def is_plain_integer(c: Column | str) -> Column:
    """Whether the text is a signed integer, outer spaces apart; NULL is none."""
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_INTEGER), F.lit(False))


def plain_integer_or_zero(c: Column | str, default: int | None = 0) -> Column:
    """Integer text as an int, NULL if it is too large for one; anything else gives ``default``."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int")).otherwise(F.lit(default).cast("int"))


def digits_padded(c: Column | str, width: int = 5, default_digits: str = "0") -> Column:
    """Unsigned digit text as a number printed with at least ``width`` digits.

    Leading zeros are normalised first (``'0501'`` and ``'501'`` both give
    ``'00501'``) and longer codes keep all their digits.  Works on the text, so
    codes longer than a long never overflow.  Anything that is not all digits
    is read as ``default_digits``.
    """
    c = _col(c)
    digits = F.when(c.rlike(DIGITS), c).otherwise(F.lit(default_digits))
    stripped = F.regexp_replace(digits, "^0+", "")
    number = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    return F.lpad(number, F.greatest(F.lit(width), F.length(number)), "0")


def integer_code_padded(c: Column | str, width: int = 5) -> Column:
    """Integer text printed with at least ``width`` digits, like ``printf('%05d')``.

    Unsigned digits are padded on the text (any length); a signed integer is
    read as a long and printed with its sign; anything else reads as 0.
    """
    c = _col(c)
    signed = F.format_string(f"%0{width}d", c.try_cast("bigint"))
    return (
        F.when(c.rlike(rf"^[0-9]{{{width}}}\z"), c)  # most codes are whole already
        .when(c.rlike(DIGITS), digits_padded(c, width))
        .when(c.rlike(PLAIN_INTEGER) & c.try_cast("bigint").isNotNull(), signed)
        .otherwise(F.lit("0" * width))
    )
