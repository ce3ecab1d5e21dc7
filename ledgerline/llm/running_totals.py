"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import Workspace

#: Rows that one window task orders, on average.
SLOT_ROWS = 50_000


def with_running_total(
    rows: DataFrame, groups: list[str], draw: str, amount: Column, total: str, work: Workspace, slot_rows: int = SLOT_ROWS
) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the rows of the same group that come earlier.

    Rows are ordered by ``draw``, a column of evenly spread 64-bit hashes.  A window over a whole group
    would put it into one task, so ``draw`` is cut into equal ranges first: each window orders one range
    of one group, and a second window adds up the ranges, of which there is one for every ``slot_rows``
    rows.  Null keys form groups of their own.
    """
    slots = max(1, -(-rows.count() // slot_rows))
    slot = F.shiftright((F.shiftright(draw, 32) + 2**31) * slots, 32)
    placed = work.store(rows.withColumn("_amount", amount).withColumn("_slot", slot), "placed")
    sums = placed.groupBy(*groups, "_slot").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *(F.col(name).alias(f"_group{i}") for i, name in enumerate(groups)),
        F.col("_slot").alias("_offset_slot"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
    )
    same = F.col("_slot") == F.col("_offset_slot")
    for i, name in enumerate(groups):
        same = same & F.col(name).eqNullSafe(F.col(f"_group{i}"))
    within = Window.partitionBy(*groups, "_slot").orderBy(draw).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn(total, F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .join(offsets, same)
        .withColumn(total, (F.col(total) + F.col("_offset")).cast("long"))
        .select(*rows.columns, total)
    )
