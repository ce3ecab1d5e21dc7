"""Customers and typical sales for any period, from small stored summaries of single months.

Distinct customers and medians of months cannot be added up.  Each summary therefore holds sketches, which can be
merged: a theta sketch of the customers and a quantile sketch of the sales.  A period is answered from the
summaries of its months, without the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import retail
from ledgerline.sources.audit_store import read_log
from ledgerline.sources.tables import new_run_dir

#: Customers are counted exactly up to 2**14 and with a standard error of 0.8 % beyond.
CUSTOMER_SKETCH = 14
#: The median's rank is off by less than 0.5 %.
SALES_SKETCH = 800


def summarize_months(lines: DataFrame) -> DataFrame:
    """One summary for each category and month of the trusted lines with an order date."""
    trusted = (F.col("flag_percentiles") == "OK") & (F.col("discount_flag") == "YES") & F.col("order_date").isNotNull()
    cents = (F.col("sales") * 100).cast("bigint")
    return lines.where(trusted).groupBy(F.trunc("order_date", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
        F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"), F.kll_sketch_agg_bigint(cents, SALES_SKETCH).alias("sales"),
    )


def add_months(lines: DataFrame, path: str) -> DataFrame:
    """Store the summaries of the months in ``lines`` that ``path`` does not hold yet, and return all.

    Give whole months: a stored month is never changed.
    """
    spark, new = lines.sparkSession, summarize_months(lines)
    stored = read_log(spark, path)
    if stored is not None:
        new = new.join(F.broadcast(stored.select("month").distinct()), "month", "left_anti")  # twelve rows a year
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def trailing_figures(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Figures of the periods of ``months`` months, for each category and last month that has a summary."""
    covered = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda later: F.add_months("month", later)))
    own = F.max(F.col("month") == F.col("last_month"))
    merged = summaries.withColumn("last_month", covered).groupBy("category", "last_month").agg(
        own.alias("has_last"), F.sum("line_count").alias("line_count"), F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"),
        F.theta_union_agg("customers", CUSTOMER_SKETCH).alias("customers"), F.kll_merge_agg_bigint("sales", SALES_SKETCH).alias("sales"),
    )
    median = F.kll_sketch_get_quantile_bigint("sales", F.lit(0.5).cast("double"))
    return merged.where("has_last").select(
        "category", F.date_format("last_month", "yyyy-MM").alias("last_month"), "line_count", "total_sales",
        F.theta_sketch_estimate("customers").alias("customer_count"),
        (median.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("median_sales"),
    )


def mergeable_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sales and the median sale of each category over every twelve months."""
    return trailing_figures(add_months(retail.validated_snapshot(spark, data_dir), new_run_dir(spark, "monthly-summaries")))
