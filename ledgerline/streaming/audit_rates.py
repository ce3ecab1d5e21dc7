"""How many audit records each cleaning rule produces per hour, kept current while records arrive.

Records can arrive twice, and days late, so counts cannot simply be added up, and a watermark would drop the
latecomers.  The stream keeps each record once, stored by day, and counts the days anew that a batch touches.
A batch that is repeated after a failure finds its records stored and arrives at the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.audit_store import read_log
from ledgerline.streaming.audit_mirror import (
    DAY_COLUMN,
    append_records,
    days_of,
    follow_audit_log,
    on_days,
    read_mirror,
    unmirrored,
)

RULE = ["source_table", "attribute", "reason"]


def hourly_rates(records: DataFrame) -> DataFrame:
    """Records per UTC hour and rule, the largest table size they name, and their share of it.

    Every record must occur once.  :data:`DAY_COLUMN` is kept.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("logged_at") / 3600) * 3600)
    counts = records.groupBy(DAY_COLUMN, hour.alias("hour_start"), *RULE).agg(
        F.count(F.lit(1)).alias("record_count"), F.max("total_rows").alias("table_rows")
    )
    return counts.withColumn("hit_share", F.when(F.col("table_rows") > 0, F.col("record_count") / F.col("table_rows")))


def _count_batch(root: str):
    def write_batch(batch: DataFrame, number: int) -> None:
        spark, days = batch.sparkSession, days_of(batch)
        if not days:
            return
        stored = read_log(spark, f"{root}/records")
        new = unmirrored(batch, f"{root}/records").persist()
        if not new.isEmpty():
            if stored is not None:
                # The last day stored holds the latest record so far.
                last = stored.agg(F.max(DAY_COLUMN)).first()[0]
                newest = stored.where(F.col(DAY_COLUMN) == last).agg(F.max("logged_at")).first()[0]
                late = new.where(F.col("logged_at") < F.lit(newest)).drop(DAY_COLUMN)
                late.write.mode("overwrite").parquet(f"{root}/late/batch={number}")
            append_records(new, f"{root}/records")
        new.unpersist()
        rates = hourly_rates(spark.read.parquet(f"{root}/records").where(on_days(days)))
        writer = rates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY_COLUMN).parquet(f"{root}/rates")

    return write_batch


def watch_audit_rates(spark: SparkSession, log_path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Count the records of all files at ``log_path`` that this ``root`` has not seen, then stop."""
    follow_audit_log(spark, log_path, _count_batch(root), f"{root}/checkpoint", max_files_per_trigger)


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all records so far, one row for each hour and rule."""
    return read_mirror(spark, f"{root}/rates")


def read_late_records(spark: SparkSession, root: str) -> DataFrame | None:
    """The records that were older than the newest one when they arrived, with their batch; None if there were none."""
    return read_log(spark, f"{root}/late")
