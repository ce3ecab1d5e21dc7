"""A backup copy of the audit log, kept current by a file stream.

New audit files are picked up by a Parquet file stream.  Each micro-batch
is reduced to one record per log id and appended only with the ids the
mirror does not hold yet, so a batch replayed after a failure or restart
adds nothing: the sink is idempotent, and the checkpoint records which
files were already read.

Copies of a record are identical, ``logged_at`` included, so the mirror is
stored partitioned by the UTC day of ``logged_at`` and a batch compares
itself only with the days it touches, not with the whole mirror.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.audit_store import read_log
from ledgerline.streaming.file_ingest import ANY_AGE

DAY_COLUMN = "logged_day"


def logged_day(time_col: str = "logged_at"):
    """Days since 1970-01-01 in UTC, independent of the session time zone."""
    return F.floor(F.unix_seconds(F.col(time_col)) / 86400).cast("int")


def read_mirror(spark: SparkSession, mirror_path: str) -> DataFrame:
    """The mirrored records with their own columns only (no storage partition column)."""
    return spark.read.parquet(mirror_path).drop(DAY_COLUMN)


def on_days(days: list[int | None]) -> Column:
    """Whether a stored record belongs to one of ``days``; None stands for records without a time."""
    found = F.col(DAY_COLUMN).isin([d for d in days if d is not None])
    return found | F.col(DAY_COLUMN).isNull() if None in days else found


def days_of(records: DataFrame) -> list[int | None]:
    return [r[0] for r in records.select(logged_day()).distinct().collect()]


def unmirrored(batch: DataFrame, mirror_path: str, id_col: str = "log_id") -> DataFrame:
    """The records of ``batch`` that the mirror does not hold yet, once each, with their day."""
    unique = batch.dropDuplicates([id_col]).withColumn(DAY_COLUMN, logged_day())
    existing = read_log(batch.sparkSession, mirror_path)
    if existing is None:
        return unique
    return unique.join(existing.filter(on_days(days_of(batch))).select(id_col), id_col, "left_anti").select(*unique.columns)


def append_records(records: DataFrame, mirror_path: str) -> None:
    """Add what :func:`unmirrored` found."""
    records.write.mode("append").partitionBy(DAY_COLUMN).parquet(mirror_path)


def mirror_audit_log(spark: SparkSession, log_path: str, mirror_path: str, checkpoint: str,
                     id_col: str = "log_id", max_files_per_trigger: int | None = None) -> None:
    """Copy every audit record not yet mirrored from ``log_path`` to ``mirror_path``.

    Runs until the files present now are processed (``availableNow``), then
    stops; the next run resumes from ``checkpoint``.  All fields are copied
    unchanged.
    """
    follow_audit_log(
        spark, log_path, lambda batch, _: append_records(unmirrored(batch, mirror_path, id_col), mirror_path), checkpoint, max_files_per_trigger
    )


def follow_audit_log(spark: SparkSession, log_path: str, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Give every file of the log that ``checkpoint`` does not know yet to ``write_batch``, then stop."""
    schema = spark.read.parquet(log_path).schema
    reader = spark.readStream.option("maxFileAge", ANY_AGE).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(log_path)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
