"""Row rules, date checks and business-rule classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_days
from ledgerline.functions.numeric import round_ratio_half_away
from ledgerline.functions.parse import MDY_SHAPE, PLAIN_DECIMAL


def _unpivot(df: DataFrame, entries: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*entries)))


def check_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each distinct (column, text) labelled 'Real' if it is a plain number, else 'Not Real'.

    A plain number, ignoring outer spaces, is an optional sign and digits
    with an optional decimal point; currency signs, separators, exponents
    and empty text are not numbers.
    """
    long = _unpivot(
        df, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    ).distinct()
    real = F.coalesce(F.trim(F.col("value")).rlike(PLAIN_DECIMAL), F.lit(False))
    return long.withColumn("label", F.when(real, F.lit("Real")).otherwise(F.lit("Not Real")))


def numeric_subsets(df: DataFrame, whole_col: str, negative_col: str) -> DataFrame:
    """Distinct whole-number amounts of one column and every negative amount of another."""
    amount_type = df.schema[whole_col].dataType.simpleString()
    whole = (
        df.select(F.col(whole_col).alias("amount"))
        .filter(F.col("amount") == F.floor(F.col("amount")))
        .distinct()
        .select(F.lit("whole_sales").alias("kind"), "amount")
    )
    negative = df.filter(F.col(negative_col) < 0).select(
        F.lit("negative_profit").alias("kind"), F.col(negative_col).cast(amount_type).alias("amount")
    )
    return whole.unionByName(negative)


def check_date_order(df: DataFrame, start: str, end: str, keep: list[str]) -> DataFrame:
    """Rows ending before they start, or with a missing date."""
    ok = F.coalesce(F.col(start) <= F.col(end), F.lit(False))
    return df.filter(~ok).select(*keep)


def lead_time_classes(df: DataFrame, start: str, end: str, limit_days: int = 7) -> DataFrame:
    """Distinct delays in days, 'Normal' up to ``limit_days`` (negatives too), else 'Delay'."""
    delays = df.select(F.datediff(F.col(end), F.col(start)).alias("delay_days")).distinct()
    normal = F.coalesce(F.col("delay_days") <= limit_days, F.lit(False))
    return delays.withColumn(
        "delay_class", F.when(normal, F.lit("Normal")).otherwise(F.lit("Delay"))
    )


def year_gap_summary(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end falls in the start's year, the next year, or later.

    Exactly three rows, empty buckets included; ``pct`` is relative to all
    rows (2 places, half away from zero).  Missing dates and negative gaps
    fall in no bucket.
    """
    gap = F.year(F.col(end)) - F.year(F.col(start))
    totals = df.agg(
        F.count_if(gap == 0).alias("g0"),
        F.count_if(gap == 1).alias("g1"),
        F.count_if(gap >= 2).alias("g2"),
        F.count(F.lit(1)).alias("total"),
    )
    buckets = [
        ("same year", "g0", "valid"),
        ("next year", "g1", "valid with explanation"),
        ("later", "g2", "invalid"),
    ]
    rows = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("bucket"),
                        F.col(c).alias("row_count"),
                        round_ratio_half_away(F.col(c) * 100, F.col("total"), 2)
                        .cast("double")
                        .alias("pct"),
                        F.lit(verdict).alias("verdict"),
                    )
                    for name, c, verdict in buckets
                ]
            )
        )
    )
    return rows


def check_calendar(df: DataFrame, cols: list[str]) -> DataFrame:
    """Year-months whose largest day in MM/DD/YYYY text exceeds the month's length."""
    long = _unpivot(
        df, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in cols]
    )
    t = F.col("text")
    shaped = long.filter(t.rlike(MDY_SHAPE)).select(
        "column_name",
        F.substring(t, 7, 4).cast("int").alias("year"),
        F.substring(t, 1, 2).cast("int").alias("month"),
        F.substring(t, 4, 2).cast("int").alias("day"),
    )
    per_month = (
        shaped.filter(F.col("month").between(1, 12))
        .groupBy("column_name", "year", "month")
        .agg(F.max("day").alias("max_day"))
    )
    return per_month.withColumn(
        "month_days", month_days(F.col("year"), F.col("month"))
    ).filter(F.col("max_day") > F.col("month_days"))


def check_embedded_codes(
    df: DataFrame,
    code_col: str,
    segments: list[tuple[str, int, int, str]],
    keep: list[str],
) -> DataFrame:
    """Rows whose code segments disagree with the columns they encode.

    ``segments`` lists ``(status_col, start, length, source_col)``: the code's
    characters at ``start`` for ``length`` must equal the upper-cased first
    ``length`` characters of ``source_col``.
    """
    statuses = {}
    for status_col, start, length, source in segments:
        same = F.substring(F.col(code_col), start, length) == F.upper(
            F.substring(F.col(source), 1, length)
        )
        statuses[status_col] = F.when(F.coalesce(same, F.lit(False)), F.lit("OK")).otherwise(
            F.lit("MISMATCH")
        )
    checked = df.select(*keep, *[v.alias(k) for k, v in statuses.items()])
    any_bad = None
    for k in statuses:
        bad = F.col(k) == "MISMATCH"
        any_bad = bad if any_bad is None else any_bad | bad
    return checked.filter(any_bad)


def check_hierarchy(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Per child value: distinct parents, whether there is exactly one, and padding."""
    return (
        df.groupBy(child)
        .agg(F.count_distinct(F.col(parent)).alias("parent_count"))
        .select(
            child,
            "parent_count",
            (F.col("parent_count") == 1).alias("single_parent"),
            (F.col(child) != F.trim(F.col(child))).alias("padded"),
        )
    )


@dataclass(frozen=True)
class BusinessRule:
    """A row rule: a label when ``predicate`` holds; ``deletes`` if the row must go.

    ``delete_predicate`` narrows deletion when only part of the labelled
    rows are removed; by default the label predicate is used.
    """

    label: str
    predicate: Column
    deletes: bool = True
    delete_predicate: Column | None = None

    def deleting(self) -> Column | None:
        if not self.deletes:
            return None
        return self.delete_predicate if self.delete_predicate is not None else self.predicate


def first_rule_label(rules: list[BusinessRule], ok_label: str) -> Column:
    """The label of the first rule whose predicate holds (NULL comparisons never hold)."""
    expr = None
    for r in rules:
        hit = F.coalesce(r.predicate, F.lit(False))
        expr = F.when(hit, F.lit(r.label)) if expr is None else expr.when(hit, F.lit(r.label))
    return expr.otherwise(F.lit(ok_label))


def classify_invalid(df: DataFrame, rules: list[BusinessRule], ok_label: str = "Data OK",
                     label_col: str = "label") -> DataFrame:
    """Add the label of the first broken rule, or ``ok_label``."""
    return df.withColumn(label_col, first_rule_label(rules, ok_label))


def delete_condition(rules: list[BusinessRule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        d = r.deleting()
        if d is not None:
            cond = cond | F.coalesce(d, F.lit(False))
    return cond


def drop_invalid(df: DataFrame, rules: list[BusinessRule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, removed) by the deleting rules."""
    cond = delete_condition(rules)
    return df.filter(~cond), df.filter(cond)


def invalid_summary(df: DataFrame, rules: list[BusinessRule], ok_label: str = "Data OK") -> DataFrame:
    """Row count per first-broken-rule label."""
    return (
        df.select(first_rule_label(rules, ok_label).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
