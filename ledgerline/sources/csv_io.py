"""Headered CSV output that reads back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headered CSV part files under ``path``.

    Fields holding a comma or quote are quoted with doubled inner quotes,
    outer spaces are kept, NULL is an empty field and the empty string is
    written as ``""`` so the two stay distinguishable.  Every part file starts
    with the header line, so the output is written in parallel and any CSV
    reader with a header option reads it back.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_typed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read CSV written by :func:`write_csv`, converting columns to ``like``'s types."""
    # An unquoted empty field is NULL; a quoted "" must stay the empty string,
    # so no text value may be mistaken for the NULL marker on reading.
    # Texts may hold line breaks, so a record can span lines.
    options = dict(CSV_OPTIONS, nullValue="\u0000", multiLine="true")
    return spark.read.options(**options).schema(like.schema).csv(path)
