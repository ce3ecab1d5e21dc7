"""Reports over the stored audit log, and idempotent appends to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import retail
from ledgerline.sources.audit_store import append_audit, read_audit_log
from ledgerline.sources.tables import new_run_dir, read_table

LOG = "audit_log_landing"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, retail.AUDIT_LOG)


def audit_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rule application with the latest time it was logged."""
    keys = ["attribute", "reason", "solution", "source_table", "total_rows", "status_log"]
    return _log(spark, data_dir).groupBy(*keys).agg(F.max("logged_at").alias("last_logged_at"))


AUDIT_RULE_HISTORY_SQL = f"""SELECT attribute, reason, solution, source_table, total_rows, status_log,
  max(logged_at) AS last_logged_at FROM {LOG} GROUP BY ALL"""


def audit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log times with the number of distinct records logged at each."""
    per_record = _log(spark, data_dir).select("logged_at", "log_id").distinct()
    return per_record.groupBy("logged_at").agg(F.count(F.lit(1)).alias("record_count"))


AUDIT_TIMELINE_SQL = f"SELECT logged_at, count(DISTINCT log_id)::BIGINT AS record_count FROM {LOG} GROUP BY logged_at"


def scorecard(log: DataFrame) -> DataFrame:
    """Per audited rule: distinct records, distinct affected lines, first and last time.

    Repeated deliveries share a log id and are identical, so records are
    first reduced to one per log id (a shuffle on the id only).
    """
    records = log.dropDuplicates(["log_id"])
    return records.groupBy("source_table", "attribute", "reason").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("row_id").alias("affected_rows"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of the landed audit log."""
    return scorecard(_log(spark, data_dir))


QUALITY_SCORECARD_SQL = f"""SELECT source_table, attribute, reason, count(DISTINCT log_id)::BIGINT AS record_count,
  count(DISTINCT row_id)::BIGINT AS affected_rows, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM {LOG} GROUP BY ALL"""


def audit_append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed audit records to a new, empty log and return the stored log."""
    path = new_run_dir(spark, "audit_log")
    append_audit(spark, _log(spark, data_dir), path)
    return read_audit_log(spark, path)


AUDIT_APPEND_LOG_SQL = f"""SELECT DISTINCT * FROM (
  SELECT arg_min(log_id, log_id) AS log_id, arg_min(logged_at, log_id) AS logged_at, row_id, attribute, reason, solution,
         source_table, total_rows, arg_min(status_log, log_id) AS status_log
  FROM {LOG} WHERE row_id IS NOT NULL AND attribute IS NOT NULL AND reason IS NOT NULL AND solution IS NOT NULL
    AND source_table IS NOT NULL AND total_rows IS NOT NULL
  GROUP BY row_id, attribute, reason, solution, source_table, total_rows)
UNION ALL SELECT DISTINCT * FROM {LOG} WHERE row_id IS NULL OR attribute IS NULL OR reason IS NULL OR solution IS NULL
    OR source_table IS NULL OR total_rows IS NULL"""
