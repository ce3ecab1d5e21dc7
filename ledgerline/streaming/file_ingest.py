"""Typed ingest of extract files as they arrive, exactly once.

Each source folder is read as a file stream and bound by column name; the
typed rows go to a Parquet file sink.  The sink's commit log and the
checkpoint together make the output exactly-once: after any stop and
restart, every input row is written once, and readers of the table only
see committed files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.sources.csv_io import CSV_OPTIONS


def _csv_stream(spark: SparkSession, src: str, header_to_column: dict[str, str], reader) -> DataFrame:
    """Headered CSV arrivals as text, bound by header name.

    The stream's schema is the header of a file already landed; Spark then
    checks every later file's header against it, so a file with reordered
    columns fails loudly instead of binding values to the wrong names.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(src).columns
    schema = StructType([StructField(h, StringType()) for h in header])
    raw = (
        reader.schema(schema).options(**{k: v for k, v in CSV_OPTIONS.items() if k != "nullValue"})
        .option("enforceSchema", False).csv(src)
    )
    return raw.select(
        *[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(c) for h, c in header_to_column.items()]
    )


#: By default a stream skips files much older than the newest one, and would lose late deliveries.
ANY_AGE = "36500d"


def ingest_files(spark: SparkSession, sources: list[str], columns: list[str],
                 transform: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 csv_headers: dict[str, str] | None = None) -> None:
    """Append the typed rows of all files now present in ``sources`` to ``table_path``.

    Sources are Parquet files, or headered CSV files when ``csv_headers``
    maps each CSV header to its column name.
    """
    streams = []
    for src in sources:
        reader = spark.readStream.option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if csv_headers is not None:
            streams.append(_csv_stream(spark, src, csv_headers, reader).select(*columns))
            continue
        schema = spark.read.parquet(src).schema
        streams.append(reader.schema(schema).parquet(src).select(*columns))
    typed = transform(reduce(lambda a, b: a.unionByName(b), streams))
    query = (
        typed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
