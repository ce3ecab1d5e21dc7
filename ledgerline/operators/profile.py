"""Profiling reports: one scan and one aggregate each, however many columns.

Per-column statistics are computed as a single wide aggregate and then
turned into rows with ``inline``, so profiling n columns costs one pass over
the data instead of n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_ratio_half_away
from ledgerline.functions.text import normalize_spaces


def _rows_from_columns(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def profile_issues(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: NULLs, blanks after trimming, inner double spaces, ``--``.

    Returns ``column_name, null_count, blank_count, double_space_count,
    dash_count``.  Only the ASCII space counts as a space.
    """
    cols = cols or df.columns
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("string")
        trimmed = F.trim(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(trimmed == "").alias(f"b{i}"),
            F.count_if(trimmed.contains("  ")).alias(f"s{i}"),
            F.count_if(v.contains("--")).alias(f"d{i}"),
        ]
    totals = df.agg(*aggs)
    return _rows_from_columns(
        totals,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"b{i}").alias("blank_count"),
                F.col(f"s{i}").alias("double_space_count"),
                F.col(f"d{i}").alias("dash_count"),
            )
            for i, c in enumerate(cols)
        ],
    )


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The value domain of a column or a tuple of columns, exactly as stored."""
    return df.select(*cols).distinct()


def _unpivot(df: DataFrame, entries: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*entries)))


def length_profile(df: DataFrame, templates: dict[str, int]) -> DataFrame:
    """Row count per observed character length, beside each column's template length."""
    long = _unpivot(
        df,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.length(F.col(c)).alias("length"),
                F.lit(t).alias("template_length"),
            )
            for c, t in templates.items()
        ],
    )
    return long.groupBy("column_name", "length", "template_length").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def segment_profile(df: DataFrame, segments: dict[str, list[tuple[int, int]]]) -> DataFrame:
    """Distinct values at fixed (start, length) positions of code columns."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(start).alias("segment_start"),
            F.lit(length).alias("segment_length"),
            F.substring(F.col(c), start, length).alias("segment_value"),
        )
        for c, parts in segments.items()
        for start, length in parts
    ]
    return _unpivot(df, entries).distinct()


def symbol_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Counts of amounts containing '-', '$', ',', '.', and of those without '.'."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"t{i}"),
            F.count_if(v.contains("-")).alias(f"m{i}"),
            F.count_if(v.contains("$")).alias(f"u{i}"),
            F.count_if(v.contains(",")).alias(f"c{i}"),
            F.count_if(v.contains(".")).alias(f"p{i}"),
            F.count_if(~v.contains(".")).alias(f"q{i}"),
        ]
    totals = df.agg(*aggs)
    return _rows_from_columns(
        totals,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"t{i}").alias("total_rows"),
                F.col(f"m{i}").alias("minus_count"),
                F.col(f"u{i}").alias("dollar_count"),
                F.col(f"c{i}").alias("comma_count"),
                F.col(f"p{i}").alias("point_count"),
                F.col(f"q{i}").alias("no_point_count"),
                (F.col(f"p{i}") + F.col(f"q{i}")).alias("point_plus_no_point"),
            )
            for i, c in enumerate(cols)
        ],
    )


def whitespace_profile(df: DataFrame, col: str) -> DataFrame:
    """Per distinct value: stored and space-normalised length, status, row count."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    stored = F.length(F.col(col))
    normalized = F.length(normalize_spaces(F.col(col)))
    return counts.select(
        F.col(col),
        stored.alias("stored_length"),
        normalized.alias("normalized_length"),
        F.when(stored == normalized, F.lit("OK")).otherwise(F.lit("EXTRA SPACES")).alias("status"),
        "row_count",
    )


def missing_share(df: DataFrame, missing: Column, threshold_pct: float = 5) -> DataFrame:
    """Missing count, total, percentage (2 places) and whether rows must be kept.

    At ``threshold_pct`` percent or more the rows carrying the gap are too
    many to drop and must be repaired instead.
    """
    totals = df.agg(
        F.count_if(missing).alias("missing_rows"), F.count(F.lit(1)).alias("total_rows")
    )
    pct = round_ratio_half_away(F.col("missing_rows") * 100, F.col("total_rows"), 2).cast(
        "double"
    )
    return totals.select(
        "missing_rows",
        "total_rows",
        pct.alias("missing_pct"),
        (pct >= F.lit(threshold_pct)).alias("must_keep"),
    )


def group_stats(
    df: DataFrame, keys: list[str], measures: dict[str, int]
) -> DataFrame:
    """Sum, min, max and mean per group.

    ``measures`` maps a column to the decimal places of its mean; the mean is
    the exact sum divided by the row count, rounded half away from zero.  A
    mean with 0 places is returned as a long, others as decimal(14, places).
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for m in measures:
        aggs += [
            F.sum(m).alias(f"{m}_sum"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for m, places in measures.items():
        mean = round_ratio_half_away(F.col(f"{m}_sum"), F.col("__n"), places)
        mean = mean.cast("bigint") if places == 0 else mean.cast(f"decimal(14,{places})")
        out += [
            F.col(f"{m}_sum"),
            F.col(f"{m}_min"),
            F.col(f"{m}_max"),
            mean.alias(f"{m}_avg"),
        ]
    return grouped.select(*out)
