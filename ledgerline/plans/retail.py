"""Retail order-line configuration: columns, typing, rules and patterns.

This is the only module that knows the order-line column names.  The jobs in
``ledgerline.plans`` combine it with the generic operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import (
    integer_code_padded,
    plain_decimal_or_zero,
    plain_integer_or_zero,
    strict_date,
)
from ledgerline.operators.audit import AuditRule
from ledgerline.operators.checks import BusinessRule
from ledgerline.operators.contract import Contract
from ledgerline.operators.repair import TextPattern, TextRewrite
from ledgerline.operators.schema import conform_schema
from ledgerline.sources.landing import read_landing_csv, read_landing_parquet
from ledgerline.sources.tables import read_table, table_path

# The two landing extracts of the order-line system.
EXTRACTS = ("order_extract_q1", "order_extract_q2")
PLACE_LIST = "state_city_raw"
ALLOWED_VALUES = "allowed_values"
CLEAN_SNAPSHOT = "orders_clean_snapshot"
VALIDATED_SNAPSHOT = "orders_validated_snapshot"
AUDIT_LOG = "audit_log_landing"

# Order-line columns in table order.
ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "country", "state", "city", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
]
ID = "row_id"
# Every column but the id: rows equal on these are duplicates.
TUPLE_COLUMNS = [c for c in ORDER_COLUMNS if c != ID]

# CSV headers of the extracts and the column each one fills.
CSV_HEADERS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date",
    "Ship Date": "ship_date", "Ship Mode": "ship_mode", "Customer ID": "customer_id",
    "Country": "country", "State": "state", "City": "city", "Postal Code": "postal_code",
    "Region": "region", "Product ID": "product_id", "Category": "category",
    "Sub-Category": "sub_category", "Product Name": "product_name", "Sales": "sales",
    "Quantity": "quantity", "Discount": "discount", "Profit": "profit",
}

# Code layouts: template lengths and (start, length) segments.
TEMPLATE_LENGTHS = {
    "order_id": 14, "order_date": 10, "ship_date": 10,
    "customer_id": 8, "product_id": 15, "postal_code": 5,
}
SEGMENTS = {
    "order_id": [(1, 2), (3, 1), (4, 4), (8, 1), (9, 6)],
    "customer_id": [(1, 2), (3, 1), (4, 5)],
    "product_id": [(1, 3), (4, 1), (5, 2), (7, 1), (8, 8)],
}

# Category synonyms and their proper names.
CATEGORY_SYNONYMS = {
    "Tech": "Technology",
    "technologies": "Technology",
    "Furni": "Furniture",
    "OfficeSupply": "Office Supplies",
}

# Columns checked against the allowed-value lists, by domain.
DOMAIN_COLUMNS = {
    "ship_mode": "ship_mode", "category": "category", "country": "country",
    "region": "region", "state": "state",
}

# Product-name rewrites, first match wins (matching ignores case).
NAME_REWRITES = [
    TextRewrite("highb", "Highback", "High-Back"),
    TextRewrite("high b", "High Back", "High-Back"),
    TextRewrite("low b", "Low Back", "Low-Back"),
    TextRewrite(" & ", " & ", " And "),
    TextRewrite("w/o", "w/o", "Without "),
    TextRewrite(" w/", "w/", "With "),
    TextRewrite("DAX Wood Document Frame", ".", ""),
    TextRewrite("GBC Standard Plastic Binding Systems",
                constant="GBC Standard Plastic Binding Systems Combs"),
]
# Substrings (ignoring case) that mark a name for the spelling audit.
SPELLING_AUDIT_PATTERNS = ["highb", "high b", "low-b", "low b", " & ", "w/o", "w/"]
# Substrings that mark one product sold under several name variants.
VARIANT_AUDIT_PATTERNS = ["DAX Wood Document Frame", "GBC Standard Plastic Binding Systems"]

# Suspicious spellings listed for review, first match gives the status.
NAME_REVIEW_PATTERNS = [
    TextPattern("highb", "HIGHBACK"),
    TextPattern("high b", "HIGH BACK"),
    TextPattern("low b", "LOW BACK"),
    TextPattern(" & ", "AND"),
    TextPattern("w/o", "WITHOUT"),
    TextPattern(" w/ ", "WITH"),
    TextPattern("DAX Wood Document Frame.", "DAX"),
    TextPattern("GBC Standard Plastic Binding System", "GBC",
                except_value="GBC Standard Plastic Binding Systems Combs"),
]

# The postal-code fix: rows with this code and city get the corrected city.
POSTAL_PATCH = {"postal_code": "92024", "city": "San Diego", "new_city": "Encinitas"}

UNKNOWN_REGION = "Unknown"
BLANK_MARK = "BLANK"
OK_LABEL = "Data OK"
PERCENTILE_GROUP = ["sub_category"]
METRIC_ORDER = ["unit_price", "sales", "profit", "margin"]
WORDS_PER_NAME = 15
# Discount bands: (label, inclusive upper edge); above the last edge is '>60%'.
DISCOUNT_BANDS = [("0%", "0"), ("0-20%", "0.20"), ("20-40%", "0.40"), ("40-60%", "0.60")]
TOP_DISCOUNT_BAND = ">60%"


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts as text, stacked by column name, repeats kept."""
    return read_landing_parquet(
        spark, [table_path(data_dir, t) for t in EXTRACTS], ORDER_COLUMNS
    )


def landing_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Headered CSV extracts as landing text, bound by header name, stacked.

    Each file may order its columns differently; blanks stay ``''``.
    """
    return read_landing_csv(spark, paths, CSV_HEADERS)


def place_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """The place list from a headered CSV file of one column, whatever its header; an empty entry stays ``''``."""
    return read_landing_csv(spark, [path], {spark.read.option("header", True).csv(path).columns[0]: "state_city"})


def landing_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select(*ORDER_COLUMNS)


def typed_columns() -> dict[str, Column]:
    """Typing of landing text into the raw table (blank or bad amounts read as 0)."""
    return {
        "row_id": F.col("row_id").try_cast("bigint"),
        "order_id": F.col("order_id"),
        "order_date": strict_date("order_date"),
        "ship_date": strict_date("ship_date"),
        "ship_mode": F.col("ship_mode"),
        "customer_id": F.col("customer_id"),
        "country": F.col("country"),
        "state": F.col("state"),
        "city": F.col("city"),
        "postal_code": integer_code_padded("postal_code", 5),
        "region": F.col("region"),
        "product_id": F.col("product_id"),
        "category": F.col("category"),
        "sub_category": F.col("sub_category"),
        "product_name": F.col("product_name"),
        "sales": plain_decimal_or_zero("sales"),
        "quantity": plain_integer_or_zero("quantity"),
        "discount": F.col("discount"),
        "profit": plain_decimal_or_zero("profit"),
    }


def conform(df: DataFrame) -> DataFrame:
    """Landing text to the 19 typed raw columns, in table order."""
    return conform_schema(df, typed_columns())


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(landing(spark, data_dir))


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLEAN_SNAPSHOT)


def validated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VALIDATED_SNAPSHOT)


def discount_value(text: Column) -> Column:
    """Discount text as decimal(4,2); non-numbers give NULL."""
    return plain_decimal_or_zero(text, 4, 2, default=None)


def clean_contract() -> Contract:
    """Constraints of the clean stage, checked on the typed raw lines."""
    required = [c for c in ORDER_COLUMNS if c not in ("order_date", "ship_date")]
    return Contract(
        unique=["row_id"],
        required=required,
        lengths={"order_id": 14, "customer_id": 8, "product_id": 15},
        non_negative=["sales", "quantity"],
    )


def business_rules(keep_discount_above_one: bool = True) -> list[BusinessRule]:
    """Invalid-row rules in label order.

    A discount above 1 is labelled but not
    removed unless ``keep_discount_above_one`` is False.
    """
    q, d, p, s = F.col("quantity"), F.col("discount"), F.col("profit"), F.col("sales")
    return [
        BusinessRule("INVALID quantity <= 0", q <= 0),
        BusinessRule(
            "INVALID discount < 0",
            (d < 0) | (d > 1),
            delete_predicate=(d < 0) if keep_discount_above_one else None,
        ),
        BusinessRule("INVALID profit > sales", p > s),
        BusinessRule("INVALID profit < -sales", p < -s),
        BusinessRule("INVALID Sales", (s == 0) & (q >= 1) & (d < 1) & (p >= 0)),
    ]


def percentile_population() -> Column:
    return (F.col("quantity") > 0) & (F.col("sales") >= 0)


def percentile_metrics() -> dict[str, Column]:
    """Metrics as doubles: unit price, sales, profit and margin (NULL for zero sales)."""
    s = F.col("sales").cast("double")
    return {
        "unit_price": F.try_divide(s, F.col("quantity").cast("double")),
        "sales": s,
        "profit": F.col("profit").cast("double"),
        "margin": F.when(F.col("sales") != 0, F.try_divide(F.col("profit").cast("double"), s)),
    }


def discount_band(d: Column) -> Column:
    """'0%', '0-20%', '20-40%', '40-60%' (upper edges inclusive) or '>60%' (NULL too)."""
    expr = None
    for label, edge in DISCOUNT_BANDS:
        e = F.lit(edge).cast("decimal(4,2)")
        cond = (d == e) if label == "0%" else (d <= e)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TOP_DISCOUNT_BAND))


# Audit texts per rule, in execution order.
RAW_TABLE = "raw_orders"
CLEAN_TABLE = "clean_orders"


def raw_stage_rules() -> list[AuditRule]:
    """Rules logged against the raw table before its repairs (steps 1-4)."""
    return [
        AuditRule(1, "discount_blank", "discount", F.col("discount") == "", "BLANK", "flag as BLANK"),
        AuditRule(2, "region_blank", "region", F.col("region") == "", "region is blank", "set to Unknown"),
        AuditRule(3, "region_dashes", "region", F.col("region").contains("--"),
                  "region contains dashes", "set to Unknown"),
        AuditRule(4, "name_spaces_raw", "product_name", F.col("product_name").contains("  "),
                  "double spaces in name", "replace with single space"),
    ]


def category_rules() -> list[AuditRule]:
    c = F.col("category")
    return [
        AuditRule(7, "category_synonym", "category", c.isin("Tech", "technologies"),
                  "category synonym", "recode category"),
        AuditRule(8, "category_tech", "category", c == "Tech", "category Tech", "recode to Technology"),
        AuditRule(9, "category_technologies", "category", c == "technologies",
                  "category technologies", "recode to Technology"),
        AuditRule(10, "category_furni", "category", c == "Furni", "category Furni", "recode to Furniture"),
        AuditRule(11, "category_office", "category", c == "OfficeSupply",
                  "category OfficeSupply", "recode to Office Supplies"),
    ]
