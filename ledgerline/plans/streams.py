"""Streaming and merge jobs of the retail pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import retail
from ledgerline.plans.landing_reports import INGEST_EXTRACTS_SQL, typed_sql
from ledgerline.sources.ranged import RangedTable
from ledgerline.sources.tables import arrival_pattern, new_run_dir
from ledgerline.streaming.audit_mirror import mirror_audit_log, read_mirror
from ledgerline.streaming.audit_rates import read_rates, watch_audit_rates
from ledgerline.streaming.file_ingest import ingest_files


def schema_of_log(spark: SparkSession, source: str) -> list[str]:
    return spark.read.parquet(source).columns


def audit_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the audit log into a new backup log, then restart once; return the backup.

    The second run resumes from the checkpoint and must copy nothing.
    """
    root = new_run_dir(spark, "audit_mirror")
    source = arrival_pattern(data_dir, retail.AUDIT_LOG)
    for _ in range(2):
        mirror_audit_log(spark, source, f"{root}/mirror", f"{root}/checkpoint")
    return read_mirror(spark, f"{root}/mirror").select(*schema_of_log(spark, source))


AUDIT_MIRROR_STREAM_SQL = "SELECT DISTINCT * FROM audit_log_landing"


def audit_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the arriving audit records by hour and rule in a new folder, restart once, and return the counts."""
    root, source = new_run_dir(spark, "audit_rates"), arrival_pattern(data_dir, retail.AUDIT_LOG)
    for _ in range(2):
        watch_audit_rates(spark, source, root)
    return read_rates(spark, root)


AUDIT_RATE_STREAM_SQL = """WITH r AS (SELECT date_trunc('hour', logged_at) AS hour_start, source_table, attribute, reason,
  count(DISTINCT log_id)::BIGINT AS record_count, max(total_rows)::BIGINT AS table_rows FROM audit_log_landing GROUP BY ALL)
SELECT *, CASE WHEN table_rows > 0 THEN record_count::DOUBLE / table_rows END AS hit_share FROM r"""


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both extracts as file streams into a new raw table, restart once, return the table."""
    root = new_run_dir(spark, "raw_stream")
    sources = [arrival_pattern(data_dir, t) for t in retail.EXTRACTS]
    for _ in range(2):
        ingest_files(spark, sources, retail.ORDER_COLUMNS, retail.conform, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


STREAM_ORDER_INGEST_SQL = INGEST_EXTRACTS_SQL


def upsert_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both extracts by row id into a new raw table, the later version of a line replacing the earlier one."""
    table = RangedTable(spark, new_run_dir(spark, "raw_orders"), retail.ID)
    for name in retail.EXTRACTS:
        table.merge(retail.conform(retail.landing_extract(spark, data_dir, name)))
    return table.read()


UPSERT_RAW_ORDERS_SQL = f"""WITH a AS {typed_sql('order_extract_q1')}, b AS {typed_sql('order_extract_q2')}
SELECT DISTINCT * FROM b
UNION ALL SELECT DISTINCT * FROM a WHERE row_id NOT IN (SELECT row_id FROM b WHERE row_id IS NOT NULL)"""
