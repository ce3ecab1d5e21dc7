"""Publishing star-schema tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   sort_by: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Write each table under ``root/<name>`` unless it already exists.

    A complete table is left unchanged.  One that an interrupted run left
    without its ``_SUCCESS`` marker raises ``ValueError``: it is neither taken
    for the table nor deleted.  ``sort_by`` maps a table to ``(column,
    tie_breaker)``: it is stored in ranges of both, so that a filter on the
    column skips files and a heavy value is split over several tasks.
    Returns (table_name, row_count) with the size of each stored table.
    """
    sizes = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if _exists(spark, path):
            if not _exists(spark, f"{path}/_SUCCESS"):
                raise ValueError(f"{path} was left incomplete by an interrupted run; remove it to publish again")
        else:
            if name in (sort_by or {}):
                df = df.repartitionByRange(*sort_by[name]).sortWithinPartitions(*sort_by[name])
            df.write.mode("errorifexists").parquet(path)
        sizes.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def register_views(views: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
