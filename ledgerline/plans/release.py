"""Checks to pass before the star schema is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import checks, dedup
from ledgerline.plans import mart, retail

#: Columns that may differ between copies of one order line.
IDENTITY_COLUMNS = [retail.ID, "product_id", "canonical_id"]


def _lines_per(lines: DataFrame, key: str, broken: Column) -> DataFrame:
    """How many lines have a ``key`` for which the aggregate ``broken`` holds."""
    groups = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"), broken.alias("broken"))
    return groups.where("broken").agg(F.sum("lines").alias("violating_rows"))


def _several(column: str) -> Column:
    return F.min(column) != F.max(column)


def _matches(lines: DataFrame, dimension: DataFrame, key: str, wrong: str) -> DataFrame:
    """How many lines have a number of rows in a dimension for which the condition ``wrong`` on ``rows`` holds."""
    used = lines.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    rows = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    found = used.join(rows, key, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return found.where(wrong).agg(F.sum("lines").alias("violating_rows"))


def check_release(validated: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(check_name, violating_rows, passed)`` for the validated lines and the star tables built from them.

    The checks look for copies of lines, invalid lines, missing or reversed dates, products without one name
    and one id, and keys that would multiply or lose lines when facts meet dimensions.
    """
    label = checks.first_rule_label(retail.business_rules(), retail.OK_LABEL)
    dated = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull() & (F.col("ship_date") >= F.col("order_date"))
    count = lambda broken: validated.agg(F.count_if(broken).alias("violating_rows"))
    fact, tuple_columns = tables["fact_orders"], [c for c in validated.columns if c not in IDENTITY_COLUMNS]
    results = {
        "duplicate_line": dedup.duplicate_count(validated, tuple_columns).select(F.col("surplus_rows").alias("violating_rows")),
        "invalid_line": count(label != retail.OK_LABEL),
        "date_order": count(~F.coalesce(dated, F.lit(False))),
        "name_several_ids": _lines_per(validated, "product_name", _several("product_id_std")),
        "id_several_names": _lines_per(validated, "product_id_std", _several("product_name")),
        "product_fan_out": _matches(fact, tables["dim_product"], "product_key", "rows > 1"),
        "location_fan_out": _matches(fact, tables["dim_location"], "location_key", "rows > 1"),
        "date_unmatched": _matches(fact, tables["dim_date"], "date_key", "rows = 0"),
    }
    violating = F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint")
    return reduce(DataFrame.unionByName, (
        found.select(F.lit(name).alias("check_name"), violating.alias("violating_rows"), (violating == 0).alias("passed"))
        for name, found in results.items()
    ))


def release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each check of the validated table and its star schema."""
    validated = retail.validated_snapshot(spark, data_dir)
    return check_release(validated, mart.star(validated))
