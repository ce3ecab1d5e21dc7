"""Missing ids between 1 and the largest id.

Gap runs are found with ``lead`` inside fixed-width id buckets, so every
window partition holds at most one bucket of ids.  Runs that cross bucket
borders are found on a hierarchy of bucket summaries: at each level the
non-empty children of one parent (at most ``fanout`` of them) are ordered
in a window partitioned by the parent.  Two consecutive non-empty buckets
are neighbouring children of their lowest common parent, so every run is
found exactly once, and no window ever holds more than one bucket of ids
or ``fanout`` summaries, however sparse the ids are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
DEFAULT_FANOUT = 1 << 10
LONG_RANGE = 1 << 63


def distinct_ids(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(F.col(id_col).try_cast("bigint").alias("id")).filter(F.col("id").isNotNull()).distinct()


def id_gap_summary(ids: DataFrame) -> DataFrame:
    """Per digit count: ids expected in 1..max, distinct ids present, missing; plus a total row.

    ``ids`` is a single column ``id`` of distinct longs.
    """
    spark = ids.sparkSession
    pos = ids.filter(F.col("id") >= 1)
    top = pos.agg(F.max("id").alias("m"))
    digits = spark.range(1, 20).select(F.col("id").cast("int").alias("digit_count"))
    lo = F.pow(F.lit(10), F.col("digit_count") - 1).cast("bigint")
    hi = F.least(F.pow(F.lit(10), F.col("digit_count")).cast("decimal(38,0)") - 1, F.col("m").cast("decimal(38,0)"))
    frame = digits.crossJoin(F.broadcast(top)).filter(
        F.col("m").isNotNull() & (F.col("digit_count") <= F.length(F.col("m").cast("string")))
    ).select("digit_count", F.greatest(hi - lo + 1, F.lit(0)).cast("bigint").alias("expected_ids"))
    present = pos.groupBy(F.length(F.col("id").cast("string")).cast("int").alias("digit_count")).agg(
        F.count(F.lit(1)).alias("present_ids")
    )
    per_digit = frame.join(present, "digit_count", "left").select(
        "digit_count",
        "expected_ids",
        F.coalesce(F.col("present_ids"), F.lit(0)).cast("bigint").alias("present_ids"),
    ).withColumn("missing_ids", F.col("expected_ids") - F.col("present_ids"))
    total = per_digit.agg(
        F.lit(None).cast("int").alias("digit_count"),
        F.sum("expected_ids").cast("bigint").alias("expected_ids"),
        F.sum("present_ids").cast("bigint").alias("present_ids"),
        F.sum("missing_ids").cast("bigint").alias("missing_ids"),
    )
    return per_digit.unionByName(total)


def id_gap_ranges(ids: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                  fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Maximal runs of missing ids in 1..max as (gap_start, gap_end, gap_size)."""
    pos = ids.filter(F.col("id") >= 1).withColumn("b", F.floor(F.col("id") / bucket_width).cast("bigint"))
    w = Window.partitionBy("b").orderBy("id")
    runs = (
        pos.withColumn("nxt", F.lead("id").over(w))
        .filter(F.col("nxt") - F.col("id") > 1)
        .select((F.col("id") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end"))
    )
    level = pos.groupBy(F.col("b").alias("key")).agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    # Climb only until one parent covers every id: the largest id bounds the levels needed.
    top = pos.agg(F.max("id")).collect()[0][0] or 0
    width = bucket_width
    while True:
        parent = F.floor(F.col("key") / fanout).cast("bigint")
        children = level.withColumn("parent", parent)
        wl = Window.partitionBy("parent").orderBy("key")
        runs = runs.unionByName(
            children.withColumn("next_lo", F.lead("lo").over(wl))
            .filter(F.col("next_lo") - F.col("hi") > 1)
            .select((F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
        )
        width *= fanout
        if width >= LONG_RANGE or width > top:
            break
        level = children.groupBy(F.col("parent").alias("key")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    head = (
        pos.agg(F.min("id").alias("first"))
        .filter(F.col("first") > 1)
        .select(F.lit(1).cast("bigint").alias("gap_start"), (F.col("first") - 1).alias("gap_end"))
    )
    return runs.unionByName(head).withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)


def explain_id_gaps(ids: DataFrame, audit: DataFrame, id_col: str = "row_id",
                    time_col: str = "logged_at", log_id_col: str = "log_id",
                    detail: tuple[str, ...] = ("attribute", "reason", "solution")) -> DataFrame:
    """Missing ids that the audit log mentions, with the latest record's detail.

    An id qualifies when it lies in 1..max of ``ids``, is absent from
    ``ids`` and has an audit record; the record with the latest time (then
    the largest log id) gives the detail.
    """
    top = ids.agg(F.max("id").alias("m"))
    mentioned = audit.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.struct(time_col, log_id_col, *detail)).alias("__r")
    )
    in_range = mentioned.crossJoin(F.broadcast(top)).filter(
        (F.col("id") >= 1) & (F.col("id") <= F.col("m"))
    )
    missing = in_range.join(ids, "id", "left_anti")
    return missing.select(F.col("id").alias(id_col), *[F.col("__r")[d].alias(d) for d in detail])
