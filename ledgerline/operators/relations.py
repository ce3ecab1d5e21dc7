"""Checks across rows and against lookup lists.

Determinant checks ("does a key map to several values?") use
``min(rhs) != max(rhs)`` instead of a distinct count: it is a plain partial
aggregate that combines map-side, so a hot key never gathers its rows in
one task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_lookup


def _unpivot(df: DataFrame, entries) -> DataFrame:
    return df.select(F.inline(F.array(*entries)))


def check_domain(df: DataFrame, domains: dict[str, str], allowed: DataFrame,
                 domain_col: str = "value_domain", value_col: str = "allowed_value") -> DataFrame:
    """Observed values of coded columns compared with their allowed lists.

    One row per (domain, observed value): its length, whether it is allowed
    exactly, the length of the allowed value equal to it after trimming,
    its row count and the table's row count.  Values outside the list are
    kept.  One scan of ``df`` serves every domain; the observed and allowed
    values are joined as distinct sets, so neither side is ever packed into
    one row, whatever the size of a list.
    """
    long = _unpivot(
        df,
        [F.struct(F.lit(d).alias("value_domain"), F.col(c).alias("value")) for d, c in domains.items()],
    )
    observed = long.groupBy("value_domain", "value").agg(F.count(F.lit(1)).alias("row_count"))
    totals = observed.groupBy("value_domain").agg(F.sum("row_count").alias("total_rows"))
    lists = allowed.select(
        F.col(domain_col).alias("a_domain"), F.col(value_col).alias("a_value")
    ).filter(F.col("a_value").isNotNull()).distinct()
    exact = lists.select("a_domain", "a_value", F.lit(True).alias("in_list"))
    trimmed = lists.select(
        F.col("a_domain").alias("t_domain"), F.col("a_value").alias("t_value"),
        F.length("a_value").alias("expected_length"),
    )
    o = observed.alias("o")
    joined = (
        o.join(exact, (F.col("o.value_domain") == F.col("a_domain")) & (F.col("o.value") == F.col("a_value")), "left")
        .join(trimmed, (F.col("o.value_domain") == F.col("t_domain")) & (F.trim(F.col("o.value")) == F.col("t_value")),
              "left")
        .join(totals, "value_domain")
    )
    return joined.select(
        "value_domain",
        "value",
        F.length("value").alias("value_length"),
        F.coalesce(F.col("in_list"), F.lit(False)).alias("in_list"),
        F.col("expected_length"),
        "row_count",
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def domain_coverage(observed: DataFrame, allowed: DataFrame, name_col: str = "state_name",
                    length_col: str = "state_length") -> DataFrame:
    """Names in either single-column set: 'available', 'not in data' or 'not allowed'."""
    o = observed.toDF("v").filter(F.col("v").isNotNull()).distinct().withColumn("in_o", F.lit(True))
    a = allowed.toDF("v").filter(F.col("v").isNotNull()).distinct().withColumn("in_a", F.lit(True))
    both = o.join(a, "v", "full")
    status = (
        F.when(F.col("in_o") & F.col("in_a"), F.lit("available"))
        .when(F.col("in_a"), F.lit("not in data"))
        .otherwise(F.lit("not allowed"))
    )
    return both.select(
        F.col("v").alias(name_col), F.length("v").alias(length_col), status.alias("status")
    )


def unmatched_values(df: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Distinct values of ``df`` columns absent from a lookup column.

    ``pairs`` lists ``(label, column, lookup_column)``.  An empty value is
    a value like any other; NULL is none and is not listed.
    """
    parts = []
    for label, col, lookup_col in pairs:
        ref = lookup.select(F.col(lookup_col).alias("value")).distinct()
        observed = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
        parts.append(
            observed.join(ref, "value", "left_anti").select(F.lit(label).alias("column_name"), "value")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def unmatched_whitespace(df: DataFrame, col: str, lookup_values: DataFrame) -> DataFrame:
    """Values missing from a lookup whose length changes when spaces are normalised."""
    from ledgerline.functions.text import normalize_spaces

    ref = lookup_values.toDF("ref").filter(F.col("ref").isNotNull()).distinct()
    observed = df.select(F.col(col).alias("city")).distinct()
    unmatched = observed.join(ref, F.col("city") == F.col("ref"), "left_anti")
    candidates = unmatched.select(
        "city",
        F.length("city").alias("stored_length"),
        normalize_spaces(F.col("city")).alias("normalized"),
    ).withColumn("normalized_length", F.length("normalized")).filter(
        F.col("stored_length") != F.col("normalized_length")
    )
    matched = candidates.join(
        ref.withColumn("hit", F.lit(True)), F.col("normalized") == F.col("ref"), "left"
    )
    return matched.select(
        "city",
        "stored_length",
        "normalized_length",
        F.coalesce(F.col("hit"), F.lit(False)).alias("matched_after"),
    ).withColumnRenamed("city", col)


def imputation_coverage(df: DataFrame, key: str, col: str, missing_value: str) -> DataFrame:
    """Per key: rows with a known value, rows with the missing marker, all rows."""
    unknown = F.col(col).eqNullSafe(F.lit(missing_value))
    return df.groupBy(key).agg(
        F.count_if(~unknown).alias("known_rows"),
        F.count_if(unknown).alias("unknown_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def peer_donors(df: DataFrame, col: str, keys: list[str], missing_value: str) -> DataFrame:
    """Smallest known value of ``col`` per key, one row per key."""
    return (
        df.filter(~F.col(col).eqNullSafe(F.lit(missing_value)))
        .select(*keys, col)
        .distinct()  # hashed, while the smallest text of a group is found by sorting
        .groupBy(*keys)
        .agg(F.min(col).alias("__donor"))
    )


def impute_from_peers(df: DataFrame, col: str, keys: list[str], missing_value: str,
                      salt_source=None, peers: DataFrame | None = None) -> DataFrame:
    """Fill the missing marker from rows of ``peers`` (by default ``df``) with the same keys (smallest donor).

    Without a donor the marker stays.  The donor table has one row per key
    and is attached with a size-checked broadcast or a salted join.
    """
    donors = peer_donors(df if peers is None else peers, col, keys, missing_value)
    joined = join_lookup(df, donors, keys, "left", salt_source=salt_source)
    is_missing = F.col(col).eqNullSafe(F.lit(missing_value))
    filled = F.when(is_missing, F.coalesce(F.col("__donor"), F.col(col))).otherwise(F.col(col))
    return joined.withColumn(col, filled).drop("__donor").select(*df.columns)


def violating_determinants(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Values of ``lhs`` that occur with two or more distinct non-NULL ``rhs`` values."""
    return (
        df.groupBy(lhs)
        .agg(F.min(rhs).alias("__lo"), F.max(rhs).alias("__hi"))
        .filter(F.col("__lo") != F.col("__hi"))
        .select(lhs)
    )


def dependency_violation_keys(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per rule ``(name, lhs, rhs)``: determinant values with several dependents.

    Lists the dependents in ascending order joined by ','.  Pairs are made
    distinct first, so each determinant's list holds its distinct dependents
    only, never one entry per row.
    """
    parts = []
    for name, lhs, rhs in rules:
        pairs = df.select(F.col(lhs).alias("lhs_value"), F.col(rhs).alias("rhs")).filter(
            F.col("rhs").isNotNull()
        ).distinct()
        grouped = pairs.groupBy("lhs_value").agg(
            F.count(F.lit(1)).alias("dependent_count"),
            F.array_join(F.sort_array(F.collect_list("rhs")), ",").alias("dependents"),
        )
        parts.append(
            grouped.filter(F.col("dependent_count") > 1).select(
                F.lit(name).alias("rule"), "lhs_value", "dependent_count", "dependents"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def dependency_violation_rows(df: DataFrame, rules: list[tuple[str, str, str]], id_col: str) -> DataFrame:
    """Rows whose determinant maps to several dependents, one row per (rule, row)."""
    parts = []
    for name, lhs, rhs in rules:
        bad = violating_determinants(df, lhs, rhs).withColumn("__bad", F.lit(True))
        rows = df.select(id_col, lhs, rhs)
        hit = join_lookup(rows, bad, [lhs], "inner", salt_source=F.xxhash64(F.col(id_col)))
        parts.append(
            hit.select(
                F.lit(name).alias("rule"),
                F.col(id_col),
                F.col(lhs).alias("lhs_value"),
                F.col(rhs).alias("rhs_value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def unconfirmed_ambiguity(df: DataFrame, lookup: DataFrame, key: str, parent: str) -> DataFrame:
    """(parent, key) pairs whose key spans several parents and which the lookup lacks."""
    pairs = df.select(parent, key).distinct()
    ambiguous = violating_determinants(pairs, key, parent)
    ref = lookup.select(parent, key).filter(
        F.col(parent).isNotNull() & F.col(key).isNotNull()
    ).distinct()
    return pairs.join(ambiguous, key, "left_semi").join(ref, [parent, key], "left_anti").select(parent, key)


def label_overlap_counts(spark: SparkSession, df: DataFrame, label_col: str, a: str, b: str,
                         attrs: list[str]) -> DataFrame:
    """Per attribute: distinct values under label a or b, and under both."""
    labelled = df.filter(F.col(label_col).isin(a, b))
    long = _unpivot(
        labelled,
        [
            F.struct(
                F.lit(x).alias("attribute"),
                F.col(x).cast("string").alias("value"),
                (F.col(label_col) == a).alias("is_a"),
                (F.col(label_col) == b).alias("is_b"),
            )
            for x in attrs
        ],
    ).filter(F.col("value").isNotNull())
    per_value = long.groupBy("attribute", "value").agg(
        F.bool_or("is_a").alias("a"), F.bool_or("is_b").alias("b")
    )
    counts = per_value.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("total_values"),
        F.count_if(F.col("a") & F.col("b")).alias("shared_values"),
    )
    names = spark.createDataFrame([(x,) for x in attrs], "attribute string")
    return names.join(counts, "attribute", "left").select(
        "attribute",
        F.coalesce(F.col("total_values"), F.lit(0)).cast("bigint").alias("total_values"),
        F.coalesce(F.col("shared_values"), F.lit(0)).cast("bigint").alias("shared_values"),
    )


def label_overlap_rows(df: DataFrame, label_col: str, a: str, b: str, attrs: list[str]) -> DataFrame:
    """Distinct attribute tuples found under both labels (one aggregate, no self-join)."""
    return (
        df.filter(F.col(label_col).isin(a, b))
        .groupBy(*attrs)
        .agg(
            F.bool_or(F.col(label_col) == a).alias("__a"),
            F.bool_or(F.col(label_col) == b).alias("__b"),
        )
        .filter(F.col("__a") & F.col("__b"))
        .select(*attrs)
    )


def year_coverage(df: DataFrame, a: str, b: str, names: tuple[str, str]) -> DataFrame:
    """Distinct years of two date columns aligned by a full outer join."""
    ya = df.select(F.year(a).alias("y")).filter(F.col("y").isNotNull()).distinct().withColumn(names[0], F.col("y"))
    yb = df.select(F.year(b).alias("y")).filter(F.col("y").isNotNull()).distinct().withColumn(names[1], F.col("y"))
    return ya.join(yb, "y", "full").select(names[0], names[1])


def cardinality_parity(stages: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Per stage ``(name, df, id_col, name_col)``: distinct ids and names, and whether equal."""
    parts = []
    for stage, df, id_col, name_col in stages:
        parts.append(
            df.agg(
                F.count_distinct(F.col(id_col)).alias("distinct_ids"),
                F.count_distinct(F.col(name_col)).alias("distinct_names"),
            ).select(
                F.lit(stage).alias("stage"),
                "distinct_ids",
                "distinct_names",
                (F.col("distinct_ids") == F.col("distinct_names")).alias("equal"),
            )
        )
    return reduce(lambda x, y: x.unionByName(y), parts)
