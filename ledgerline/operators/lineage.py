"""Which values a chain of repairs changes, with the value before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEFORE = "__before"


def remember_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the present values of ``columns`` beside the rows, for :func:`changed_values` to compare with."""
    return df.withColumn(_BEFORE, F.struct(*columns))


def value_before(column: str) -> Column:
    """The remembered value of a column."""
    return F.col(_BEFORE)[column]


def changed_values(df: DataFrame, id_column: str, final: dict[str, Column]) -> DataFrame:
    """``(id, column_name, old_value, new_value)`` for every remembered value that differs from its final one.

    ``final`` gives the final text of each column.  NULL differs from every text.  Equal changes of rows that
    repeat an id count once.
    """
    changes = F.array(*(
        F.struct(F.lit(name).alias("column_name"), value_before(name).alias("old_value"), value.alias("new_value"))
        for name, value in final.items()
    ))
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return df.select(id_column, F.inline(changed)).distinct()
