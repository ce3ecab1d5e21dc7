"""Landing extracts: text columns bound by header name, never by position."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stack_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack extracts by column name, keeping repeats (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_landing_parquet(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Read each extract on its own, select ``columns`` by name and stack them.

    Extracts may list their columns in different orders; reading them one by
    one and stacking by name keeps every value under its own header.
    """
    frames = [spark.read.parquet(p).select(*columns) for p in paths]
    return stack_by_name(frames)


def read_landing_csv(
    spark: SparkSession, paths: list[str], header_to_column: dict[str, str], line_breaks: bool = True
) -> DataFrame:
    """Read headered CSV extracts as text.

    Every field stays text; an empty field becomes ``''`` (not NULL); doubled
    quotes inside quoted fields are unescaped; outer spaces are kept.  Each
    file is read without a schema so its own header names the columns.

    Quoted fields may hold line breaks.  Spark then reads each file in one
    task; ``line_breaks=False`` lets it split large files that have none.
    """
    frames = []
    for path in paths:
        raw = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("multiLine", line_breaks)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        frames.append(
            raw.select(
                *[
                    F.coalesce(F.col(f"`{header}`"), F.lit("")).alias(column)
                    for header, column in header_to_column.items()
                ]
            )
        )
    return stack_by_name(frames)
