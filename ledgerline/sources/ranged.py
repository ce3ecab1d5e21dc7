"""A table of rows with whole-number ids that takes one delivery after another.

The rows are stored in a folder for each range of ids.  A merge rewrites only the folders in which a delivery
adds or changes a row, so its cost follows the delivery and not the table.

Lost executors do no harm.  If the driver itself dies while a merge replaces folders, a folder can be missing
afterwards; its new content is then still in the staging folder beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.sources.audit_store import read_log
from ledgerline.sources.tables import materialize

#: Ids in a folder.
RANGE_WIDTH = 1_000_000
_RANGE, _LINE = "id_range", "__line"


@dataclass(frozen=True)
class MergeReport:
    """What a delivery brought: its rows, its ids by whether the table knew them, and the rows it added or changed."""

    delivered_rows: int
    new_ids: int
    known_ids: int
    changed_rows: int


class RangedTable:
    """The table stored at ``path``.  It has one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, id_column: str, width: int = RANGE_WIDTH):
        self.spark, self.path, self.id_column, self.width = spark, path, id_column, width

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """The rows now stored; a table without any delivery has the columns of ``like`` and no rows."""
        return self._stored(like).drop(_RANGE)

    def _stored(self, like: DataFrame | None) -> DataFrame:
        found = read_log(self.spark, self.path)
        if found is None and like is not None:
            return like.limit(0).withColumn(_RANGE, F.lit(None).cast("long"))
        # Folder names alone would give the range another type.
        schema = StructType([f for f in self.spark.read.parquet(self.path).schema if f.name != _RANGE])
        return self.spark.read.schema(schema.add(StructField(_RANGE, LongType()))).parquet(self.path)

    def merge(self, delivery: DataFrame) -> MergeReport:
        """Add the rows of ``delivery``; a row whose id is already there replaces the stored one.

        Rows that repeat an id within a delivery are taken for copies and count once.  A row without an id can
        replace nothing: it is added unless an equal row is stored.  Merging a delivery again writes nothing.
        """
        columns, number = delivery.columns, F.col(self.id_column)
        # Rows without an id are told apart by their content.
        line = F.when(number.isNull(), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))
        placed = lambda df: df.withColumns({_RANGE: F.floor(number / self.width).cast("long"), _LINE: line})
        batch = materialize(placed(delivery), self.spark, "delivery")
        ranges = [row[0] for row in batch.select(_RANGE).distinct().collect()]  # one for each range of ids
        stored = placed(self._stored(delivery).where(self._in(ranges)))

        # Both sides move once, by range, and stay in that order for the table's folders.
        both = batch.withColumn("arrives", F.lit(True)).unionByName(stored.withColumn("arrives", F.lit(False)))
        whole, arrives = F.struct(*columns), F.col("arrives")
        compared = both.repartition(_RANGE).groupBy(_RANGE, number, _LINE).agg(
            F.count_if(arrives).alias("copies"), F.max(F.when(arrives, whole)).alias("new"), F.max(F.when(~arrives, whole)).alias("old")
        ).select(
            _RANGE, "copies", F.col("old").isNotNull().alias("known"), F.coalesce("new", "old").alias("row"),
            (F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).alias("changed"),
        )
        compared = materialize(compared, self.spark, "compared")
        delivered = F.col(f"row.{self.id_column}").isNotNull() & (F.col("copies") > 0)
        report = MergeReport(*compared.agg(
            F.coalesce(F.sum("copies"), F.lit(0)), F.count_if(delivered & ~F.col("known")), F.count_if(delivered & F.col("known")), F.count_if("changed")
        ).first())
        if report.changed_rows:
            touched = self._in([row[0] for row in compared.where("changed").select(_RANGE).distinct().collect()])
            writer = compared.where(touched).select("row.*", _RANGE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(_RANGE).parquet(self.path)
        return report

    @staticmethod
    def _in(ranges: list[int | None]):
        found = F.col(_RANGE).isin([r for r in ranges if r is not None])
        return found | F.col(_RANGE).isNull() if None in ranges else found
