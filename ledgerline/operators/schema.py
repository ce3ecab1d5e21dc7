"""Conforming landing text to a typed schema in one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def conform_schema(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """Select, convert and rename columns in the order of ``specs``.

    ``specs`` maps each output column to the expression that produces it from
    the landing columns (which are bound by name), so reordered extracts
    conform identically and no value is ever bound by position.
    """
    return df.select(*[expr.alias(name) for name, expr in specs.items()])
