"""Every value that cleaning changes, with the text it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import digits_padded, is_plain_decimal, is_plain_integer, strict_date
from ledgerline.operators import lineage, relations, repair
from ledgerline.plans import retail


def line_changes(landing: DataFrame) -> DataFrame:
    """``(row_id, column_name, old_value, new_value)`` for each value of the landing lines that cleaning changes.

    The old value is the landing text, the new one the text after all repairs, so a value that ends as it began
    is not listed.  Dates and amounts are listed where they cannot be read: dates become NULL, amounts 0.
    Lines that later steps remove are included.
    """
    changing = [c for c in retail.ORDER_COLUMNS if c != retail.ID]
    lines = lineage.remember_values(landing.select(*retail.ORDER_COLUMNS), changing)
    marked = repair.mark_missing(lines, {
        "discount": (F.col("discount") == "", retail.BLANK_MARK),
        "region": ((F.col("region") == "") | F.col("region").contains("--"), retail.UNKNOWN_REGION),
    }).withColumn("postal_code", digits_padded("postal_code"))
    spaced = repair.trim_all(repair.collapse_spaces(marked, ["product_name"], passes=2), changing)
    recoded = repair.recode_values(spaced, "category", retail.CATEGORY_SYNONYMS).withColumn(
        "discount", F.when(F.col("discount") == retail.BLANK_MARK, F.lit("0")).otherwise(F.col("discount"))
    )
    placed = relations.impute_from_peers(
        recoded, "region", ["state", "postal_code"], retail.UNKNOWN_REGION, salt_source=F.xxhash64(retail.ID, "order_id")
    )
    repaired = repair.rewrite_text(placed, "product_name", retail.NAME_REWRITES)

    final = {c: F.col(c) for c in changing}
    before = lineage.value_before
    for date in ("order_date", "ship_date"):
        final[date] = F.when(strict_date(before(date)).isNotNull(), before(date))
    for amount, readable in (("sales", is_plain_decimal), ("quantity", is_plain_integer), ("profit", is_plain_decimal)):
        final[amount] = F.when(readable(before(amount)), before(amount)).otherwise(F.lit("0"))
    return lineage.changed_values(repaired.withColumn(retail.ID, F.col(retail.ID).try_cast("bigint")), retail.ID, final)


def line_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new text of every changed value of both extracts, which the audit log does not record."""
    return line_changes(retail.landing(spark, data_dir))
