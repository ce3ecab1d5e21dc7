"""Loading order deliveries one after another into lasting tables.

An :class:`OrderStore` is a folder with the merged order lines, one audit log, and the snapshots and star tables
of each load.  Every load cleans and validates all lines received so far, since a new line can change the product
identity, the regions and the outlier bounds of old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import jobs, retail
from ledgerline.plans.landing_reports import place_lookup
from ledgerline.plans.mart import publish_star
from ledgerline.sources.audit_store import read_audit_log, read_log
from ledgerline.sources.ranged import RANGE_WIDTH, RangedTable
from ledgerline.sources.tables import new_run_dir, temporary_tables

LOAD_COLUMNS = (
    "delivery int, source_table string, delivered_rows long, new_lines long, known_lines long, "
    "raw_rows long, validated_rows long, audit_records long"
)
#: A checksum of the merged lines that a load covered, and its folder.
_STATE = ", content long, folder string"


class OrderStore:
    """The lasting tables at ``root``; opening a folder that holds a store continues it."""

    def __init__(self, spark: SparkSession, root: str, range_width: int = RANGE_WIDTH):
        self.spark, self.root = spark, root.rstrip("/")
        self.raw = RangedTable(spark, f"{self.root}/raw_orders", retail.ID, range_width)
        self.audit_log = f"{self.root}/audit_log"

    def loads(self) -> DataFrame:
        """One row for each delivery that changed the store, with the folder of its snapshots and star tables."""
        stored = read_log(self.spark, f"{self.root}/loads")
        return self.spark.createDataFrame([], LOAD_COLUMNS + _STATE) if stored is None else stored

    def load(self, source_table: str, lines: DataFrame, lookup: DataFrame) -> DataFrame:
        """Merge typed order lines, then bring every table up to date; return :meth:`loads`.

        A delivery that brings nothing new, such as one loaded before, changes no table.  If a load is
        interrupted after its merge, loading the delivery again finishes it.
        """
        spark = self.spark
        with temporary_tables(spark):
            merged = self.raw.merge(lines)
        raw = self.raw.read(lines)
        raw_rows, content = raw.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*raw.columns))).first()
        last, seen_rows, seen_content = self.loads().agg(
            F.max("delivery"), F.max_by("raw_rows", "delivery"), F.max_by("content", "delivery")
        ).first()
        if (raw_rows, content) == (seen_rows or 0, seen_content):
            return self.loads()
        number = (last or 0) + 1
        run = jobs.Run(new_run_dir(spark, f"load-{number}"), F.current_timestamp(), self.audit_log)
        with temporary_tables(spark):
            clean, validated = jobs.clean_and_validate(spark, raw, run)
            jobs.place_report(clean, lookup, run)
        publish_star(spark, validated, f"{run.root}/star")
        logged = read_audit_log(spark, self.audit_log)
        row = (
            number, source_table, merged.delivered_rows, merged.new_ids, merged.known_ids,
            raw_rows, validated.count(), 0 if logged is None else logged.count(), content, run.root,
        )
        spark.createDataFrame([row], LOAD_COLUMNS + _STATE).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return self.loads()


def quarterly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both extracts as successive deliveries into a new store; one row for each with the sizes it left."""
    store, lookup = OrderStore(spark, new_run_dir(spark, "orders")), place_lookup(spark, data_dir)
    for name in retail.EXTRACTS:
        loads = store.load(name, retail.conform(retail.landing_extract(spark, data_dir, name)), lookup)
    return loads.drop("content", "folder")
