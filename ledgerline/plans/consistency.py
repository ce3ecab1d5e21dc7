"""Which order columns determine others, and which values to change where they should but do not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import dependencies
from ledgerline.operators.dependencies import Dependency
from ledgerline.plans import retail
from ledgerline.sources.snapshot import snapshot_table
from ledgerline.sources.tables import new_run_dir, temporary_tables

# Columns that can determine others or be determined; the rest are amounts and the line number.
DESCRIBING_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "state", "city", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name",
]

# What must hold between customers, places and product groups, in the order of repair.
ORDER_RULES = [
    Dependency("order_id", "customer_id"),
    Dependency("postal_code", "state", missing="00000"),
    Dependency("postal_code", "city", missing="00000"),
    Dependency("state", "region", unknown=retail.UNKNOWN_REGION),
    Dependency("product_name", "sub_category"),
    Dependency("sub_category", "category"),
]


class InconsistentRepair(ValueError):
    """Rows break a rule even after the suggested changes."""


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules between order columns that hold for at least 95 % of the lines that can break them."""
    found = dependencies.discover_dependencies(retail.clean_snapshot(spark, data_dir), DESCRIBING_COLUMNS)
    return snapshot_table(found, new_run_dir(spark, "dependencies"))


def repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value changes that make customers, places and product groups consistent, stored for review.

    The order lines stay as they are.  The changes are tried on a copy first, which must keep all rules.
    """
    with temporary_tables(spark):
        suggestions, repaired = dependencies.suggest_repairs(retail.clean_snapshot(spark, data_dir), retail.ID, ORDER_RULES)
        if broken := dependencies.broken_rules(repaired, ORDER_RULES):
            raise InconsistentRepair(f"still broken: {broken}")
        return snapshot_table(suggestions, new_run_dir(spark, "repair-suggestions"))
