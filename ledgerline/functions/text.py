"""Text expressions that treat only the ASCII space (U+0020) as a space.

Spark's ``trim`` strips only U+0020, which matches how the source data was
repaired: tabs and no-break spaces are kept as ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces."""
    return F.trim(_col(c))


def halve_space_runs(c: Column | str) -> Column:
    """One left-to-right replace of two spaces by one.

    A run of n spaces becomes ceil(n / 2) spaces, which is what a single
    ``replace(x, '  ', ' ')`` pass does.
    """
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def normalize_spaces(c: Column | str) -> Column:
    """Strip outer spaces and collapse every inner run of spaces to one."""
    return F.regexp_replace(F.trim(_col(c)), " {2,}", " ")


def contains_ignore_case(c: Column | str, pattern: str) -> Column:
    """True when ``c`` contains ``pattern``, ignoring letter case.

    Patterns are plain substrings (no wildcards), compared after lower-casing
    both sides, like SQL ``LIKE '%pattern%'`` on ASCII text.
    """
    return F.lower(_col(c)).contains(pattern.lower())
