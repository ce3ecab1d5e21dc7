"""Audit records: one record per (rule, affected row), captured in one pass.

A rule holds the predicate that selects affected rows together with the
texts that explain it, so the same object drives the repair and its audit
record.  All rules of a stage are evaluated in a single projection and the
matching ones exploded, instead of one scan per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_KEY = ["row_id", "attribute", "reason", "solution", "source_table", "total_rows"]
AUDIT_COLUMNS = [
    "log_id", "logged_at", "row_id", "attribute", "reason", "solution",
    "source_table", "total_rows", "status_log",
]


@dataclass(frozen=True)
class AuditRule:
    """A logged rule: ``predicate`` selects the affected rows.

    ``reason`` may be a Column to log a per-row reason (such as the label
    of the first broken business rule).
    """

    step: int
    name: str
    attribute: str
    predicate: Column
    reason: str | Column
    solution: str
    status: str | None = None


def rule_hits(rules: list[AuditRule]) -> Column:
    """The rules that a row matches as one number, with a bit for each rule."""
    return reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(F.coalesce(r.predicate, F.lit(False)), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(rules)
    ])


def stored_rules(rules: list[AuditRule], hits: str) -> list[AuditRule]:
    """``rules`` for a table that keeps their :func:`rule_hits` in the column ``hits``, not the columns they read."""
    return [replace(r, predicate=F.col(hits).bitwiseAND(F.lit(1 << i)) != 0) for i, r in enumerate(rules)]


def audit_capture(df: DataFrame, rules: list[AuditRule], id_col: str, source_table: str,
                  total_rows: Column | None = None) -> DataFrame:
    """Records (step, rule, row_id, attribute, reason, solution, source_table, total_rows, status_log).

    ``total_rows`` defaults to the row count of ``df`` (a one-row aggregate
    joined by broadcast).  A row matching several rules yields one record
    per rule.
    """
    hits = [F.coalesce(r.predicate, F.lit(False)) for r in rules]
    # Rows are repeated by rule number only; the texts are looked up for the records that remain.
    number = F.explode(F.array(*[F.when(hit, F.lit(i)) for i, hit in enumerate(hits)])) if len(rules) > 1 else F.lit(0)
    row_reasons = {i: r.reason for i, r in enumerate(rules) if isinstance(r.reason, Column)}
    matched = df.filter(reduce(lambda a, b: a | b, hits)).select(
        F.col(id_col).cast("bigint").alias("row_id"),
        *(reason.cast("string").alias(f"__reason_{i}") for i, reason in row_reasons.items()),
        number.alias("__rule"),
    ).filter(F.col("__rule").isNotNull())

    def of_rule(values: list[Column]) -> Column:
        return F.element_at(F.array(*values), F.col("__rule") + 1)

    reason = of_rule([F.lit(None if i in row_reasons else r.reason).cast("string") for i, r in enumerate(rules)])
    for i in row_reasons:
        reason = F.when(F.col("__rule") == i, F.col(f"__reason_{i}")).otherwise(reason)
    if total_rows is None:
        size = df.agg(F.count(F.lit(1)).alias("total_rows"))
        matched = matched.crossJoin(F.broadcast(size))
        total = F.col("total_rows")
    else:
        total = total_rows
    return matched.select(
        of_rule([F.lit(r.step) for r in rules]).alias("step"),
        of_rule([F.lit(r.name) for r in rules]).alias("rule"),
        "row_id",
        of_rule([F.lit(r.attribute) for r in rules]).alias("attribute"),
        reason.alias("reason"),
        of_rule([F.lit(r.solution) for r in rules]).alias("solution"),
        F.lit(source_table).alias("source_table"),
        total.cast("bigint").alias("total_rows"),
        of_rule([F.lit(r.status).cast("string") for r in rules]).alias("status_log"),
    )


def to_log_records(captured: DataFrame, logged_at: Column) -> DataFrame:
    """Shape captured records as audit-log rows.

    ``log_id`` is a 64-bit hash of the log's uniqueness key, so the same
    record captured twice gets the same id and an append can skip it.
    """
    log_id = F.xxhash64(*[F.col(c) for c in AUDIT_KEY])
    return captured.select(
        log_id.alias("log_id"),
        logged_at.cast("timestamp").alias("logged_at"),
        *AUDIT_COLUMNS[2:],
    )
