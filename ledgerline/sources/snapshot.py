"""Write-once stage snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_table(df: DataFrame, path: str) -> DataFrame:
    """Freeze ``df`` at ``path`` and return the stored copy.

    The write fails if anything already exists at ``path``; an existing
    snapshot is never replaced or appended to.
    """
    df.write.mode("errorifexists").parquet(path)
    return read_snapshot(df.sparkSession, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
