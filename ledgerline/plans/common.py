"""Helpers shared by the retail jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.audit import AuditRule, audit_capture, to_log_records
from ledgerline.sources.audit_store import append_audit
from ledgerline.sources.tables import new_run_dir


def log_rules(spark: SparkSession, df: DataFrame, rules: list[AuditRule], source_table: str,
              log_path: str | None = None, total_rows: Column | None = None) -> str:
    """Capture the records of ``rules`` on ``df`` and append them to an audit log.

    Without ``log_path`` a new log is started in the work folder.  Returns
    the log's path.  ``total_rows`` is the table size to record where ``df``
    holds only a part of the table.
    """
    path = log_path or new_run_dir(spark, "audit_log")
    captured = audit_capture(df, rules, "row_id", source_table, total_rows)
    append_audit(spark, to_log_records(captured, F.current_timestamp()), path)
    return path
