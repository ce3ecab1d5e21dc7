"""Where sales lose money, and which customers come back.

Each public function takes ``(spark, data_dir)`` and reads the validated order lines.  The ``*_SQL`` constants
state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import retail

_MONEY = "decimal(20,2)"
_TRUSTED_SQL = "orders_validated_snapshot WHERE flag_percentiles = 'OK' AND discount_flag = 'YES'"


def _trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are no outlier and have an original discount."""
    return retail.validated_snapshot(spark, data_dir).where("flag_percentiles = 'OK' AND discount_flag = 'YES'")


def _total(value: Column) -> Column:
    """The sum of an amount, 0 where there is none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(_MONEY)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a loss in total, and the profit of their lines without discount.

    Where that is positive, only the discounts make the product lose money.
    """
    totals = _trusted(spark, data_dir).groupBy("product_id_std").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales").cast(_MONEY).alias("total_sales"), F.sum("profit").cast(_MONEY).alias("total_profit"),
        F.sum(F.when(F.col("discount") == 0, F.col("profit"))).cast(_MONEY).alias("full_price_profit"),
    )
    margin = F.when(F.col("total_sales") > 0, F.col("total_profit").cast("double") / F.col("total_sales").cast("double"))
    return totals.where("total_profit < 0").select(
        "product_id_std", "line_count", "total_sales", "total_profit", margin.alias("profit_margin"), "full_price_profit"
    )


LOSS_MAKING_PRODUCTS_SQL = f"""SELECT product_id_std, count(*)::BIGINT AS line_count, sum(sales)::DECIMAL(20,2) AS total_sales,
  sum(profit)::DECIMAL(20,2) AS total_profit, CASE WHEN sum(sales) > 0 THEN sum(profit)::DOUBLE / sum(sales)::DOUBLE END AS profit_margin,
  (sum(profit) FILTER (WHERE discount = 0))::DECIMAL(20,2) AS full_price_profit
FROM {_TRUSTED_SQL} GROUP BY product_id_std HAVING sum(profit) < 0"""


def profit_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-category, the smallest discount from which every discount loses money in total.

    ``cliff_discount`` is NULL where the highest discount still makes no loss.
    """
    group = ["category", "sub_category"]
    # Discounts have two places, so a group has at most 101 of them.
    discounts = _trusted(spark, data_dir).where(F.col("discount").between(0, 1)).groupBy(*group, "discount").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    safe = F.max(F.when(F.coalesce(F.col("profit"), F.lit(0)) >= 0, F.col("discount"))).over(Window.partitionBy(*group))
    beyond = F.col("safe").isNull() | (F.col("discount") > F.col("safe"))
    return discounts.withColumn("safe", safe).groupBy(*group).agg(
        F.min(F.when(beyond, F.col("discount"))).alias("cliff_discount"), _total(F.when(~beyond, F.col("profit"))).alias("profit_before"),
        _total(F.when(beyond, F.col("profit"))).alias("profit_beyond"), _total(F.when(beyond, F.col("sales"))).alias("sales_beyond"),
    )


PROFIT_CLIFF_SQL = f"""WITH t AS (SELECT * FROM {_TRUSTED_SQL} AND discount BETWEEN 0 AND 1),
d AS (SELECT category, sub_category, discount, sum(profit) AS p FROM t GROUP BY ALL),
c AS (SELECT category, sub_category, min(discount) AS cliff FROM d WHERE NOT EXISTS (SELECT 1 FROM d AS e
    WHERE e.category IS NOT DISTINCT FROM d.category AND e.sub_category IS NOT DISTINCT FROM d.sub_category
      AND e.discount >= d.discount AND coalesce(e.p, 0) >= 0) GROUP BY ALL)
SELECT t.category, t.sub_category, any_value(cliff) AS cliff_discount,
  coalesce(sum(profit) FILTER (WHERE cliff IS NULL OR discount < cliff), 0)::DECIMAL(20,2) AS profit_before,
  coalesce(sum(profit) FILTER (WHERE discount >= cliff), 0)::DECIMAL(20,2) AS profit_beyond,
  coalesce(sum(sales) FILTER (WHERE discount >= cliff), 0)::DECIMAL(20,2) AS sales_beyond
FROM t LEFT JOIN c ON t.category IS NOT DISTINCT FROM c.category AND t.sub_category IS NOT DISTINCT FROM c.sub_category GROUP BY ALL"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many order in each later month, and for how much."""
    months = (
        retail.validated_snapshot(spark, data_dir).where("order_date is not null")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    )
    # One row for each month of a customer, so a window over a customer stays small.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort").cast("int")
    active = months.withColumn("cohort", first).groupBy("cohort", later.alias("months_later")).agg(
        F.count("customer_id").alias("active_customers"), F.sum("sales").cast(_MONEY).alias("total_sales")
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_later", "cohort_size", "active_customers",
        F.try_divide("active_customers", "cohort_size").alias("retention"), "total_sales",
    )


CUSTOMER_RETENTION_SQL = """WITH l AS (SELECT customer_id, date_trunc('month', order_date) AS m, sales,
    min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS c FROM orders_validated_snapshot WHERE order_date IS NOT NULL),
s AS (SELECT c, count(DISTINCT customer_id)::BIGINT AS n FROM l GROUP BY c)
SELECT strftime(l.c, '%Y-%m') AS cohort_month, date_diff('month', l.c, m)::INTEGER AS months_later, any_value(n) AS cohort_size,
  count(DISTINCT customer_id)::BIGINT AS active_customers, count(DISTINCT customer_id) / any_value(n) AS retention, sum(sales)::DECIMAL(20,2) AS total_sales
FROM l JOIN s ON l.c = s.c GROUP BY l.c, m"""
