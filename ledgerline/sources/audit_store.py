"""Append-only audit log stored as Parquet.

Appends are idempotent: a record whose uniqueness key is already stored is
skipped.  Parquet has no transactions, so each log has exactly one writer at
a time; readers only ever see whole committed files.

The log is stored partitioned by table and table size, both part of the
uniqueness key: a record can only collide with records in its
own partition, so an append reads just the few partitions its batch touches
(one per table size of the run), not the whole log.  The folders carry values
of their own, since a folder name cannot tell an empty text from NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.audit import AUDIT_COLUMNS, AUDIT_KEY
from ledgerline.sources.tables import materialize

AUDIT_SCHEMA = (
    "log_id bigint, logged_at timestamp, row_id bigint, attribute string, reason string, "
    "solution string, source_table string, total_rows bigint, status_log string"
)


def _folders() -> dict[str, Column]:
    """The partition columns of the stored log."""
    return {"table_folder": F.concat(F.lit("table-"), F.col("source_table")), "size_folder": F.col("total_rows")}


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """Any Parquet log at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_audit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored audit log with its nine columns in order, or None if empty."""
    stored = _with_folders(spark, path)
    return None if stored is None else stored.select(*AUDIT_COLUMNS)


def _with_folders(spark: SparkSession, path: str) -> DataFrame | None:
    if read_log(spark, path) is None:
        return None
    return spark.read.schema(f"{AUDIT_SCHEMA}, table_folder string, size_folder bigint").parquet(path)


def unique_batch(records: DataFrame, key: list[str] = AUDIT_KEY, id_col: str = "log_id") -> DataFrame:
    """One record per non-NULL key (smallest id); NULL-key records kept once each.

    NULLs never collide, so every record with a NULL in its key is kept,
    except that identical repeats count once.
    """
    full_key = None
    for k in key:
        e = F.col(k).isNotNull()
        full_key = e if full_key is None else full_key & e
    others = [c for c in records.columns if c != id_col]
    keyed = (
        records.filter(full_key)
        .groupBy(*key)
        .agg(F.min(F.struct(id_col, *[c for c in others if c not in key])).alias("__r"))
        .select(*key, "__r.*")
        .select(*records.columns)
    )
    loose = records.filter(~full_key).distinct()
    return keyed.unionByName(loose)


def new_records(spark: SparkSession, records: DataFrame, path: str,
                key: list[str] = AUDIT_KEY, id_col: str = "log_id") -> DataFrame:
    """Records of ``records`` not yet stored in the log at ``path``."""
    batch = unique_batch(records.select(*AUDIT_COLUMNS), key, id_col)
    existing = _with_folders(spark, path)
    if existing is None:
        return batch
    touched = None
    # Dropping repeated records empties no folder, so the folders are read off the records as they came.
    for row in records.select(*(c.alias(name) for name, c in _folders().items())).distinct().collect():
        same = F.col("table_folder").eqNullSafe(F.lit(row[0])) & F.col("size_folder").eqNullSafe(
            F.lit(row[1]).cast("bigint")
        )
        touched = same if touched is None else touched | same
    if touched is None:
        return batch
    existing = existing.filter(touched)
    stored_keys = existing.select(*key).dropna()
    keyed = batch.dropna(subset=key).join(stored_keys, key, "left_anti")
    loose = batch.filter(F.greatest(*[F.col(k).isNull() for k in key])).join(
        existing.select(id_col), id_col, "left_anti"
    )
    return keyed.unionByName(loose)


def append_run(spark: SparkSession, repeated: list[DataFrame], unique: list[DataFrame],
               sizes: set[tuple[str, int]], path: str) -> str:
    """Append the records that one run captured to the log at ``path``; return ``path``.

    Records of ``repeated`` may occur twice.  Those of ``unique`` have keys of their own, so they are written
    without being compared.  ``sizes`` has the table names and sizes of all records: if the log has none
    of these yet, every record is written as it is captured.
    """
    existing = _with_folders(spark, path)
    everything = [*repeated, *unique]
    if existing is not None:
        touched = reduce(lambda a, b: a | b, [
            (F.col("table_folder") == f"table-{table}") & (F.col("size_folder") == size) for table, size in sizes
        ])
        if existing.filter(touched).limit(1).count():
            return append_audit(spark, materialize(_stacked(everything), spark, "audit-records"), path)
    new = [unique_batch(_stacked(repeated).select(*AUDIT_COLUMNS))] if repeated else []
    _write(_stacked([*new, *unique]), path)
    return path


def _stacked(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _write(new: DataFrame, path: str) -> None:
    new.withColumns(_folders()).write.mode("append").partitionBy(*_folders()).parquet(path)


def append_audit(spark: SparkSession, records: DataFrame, path: str) -> str:
    """Append the records not yet present to the log at ``path``; return ``path``."""
    _write(new_records(spark, records, path), path)
    return path
