"""Join strategies for attaching per-key results back to large row sets.

Rows are often skewed: one product or one place can carry a large share of
all order lines.  A plain shuffle join sends every row of such a key to one
task.  These helpers either broadcast a lookup whose size has been checked,
or split the hot keys so one key's rows are spread over many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import materialize

# Lookups up to this many rows are broadcast once their size is known (and their bytes are
# within the session's spark.sql.autoBroadcastJoinThreshold).
DEFAULT_BROADCAST_ROWS = 200_000
_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}
# Copies of each lookup row in a uniformly salted join.
DEFAULT_SALT_BUCKETS = 32
# Rows of one key that a single join task should receive at most.
DEFAULT_ROWS_PER_TASK = 1_000_000
# Hot keys (more rows than one task should take) are at most rows / DEFAULT_ROWS_PER_TASK.
DEFAULT_MAX_HOT_KEYS = 100_000

_SALT = "__salt"


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    buckets: int = DEFAULT_SALT_BUCKETS,
    salt_source: Column | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` (unique on ``on``) with a salted key.

    Each ``big`` row gets a salt from a hash of ``salt_source`` (by default
    all of its columns), and ``small`` is replicated once per salt value, so
    the rows of one hot key are split over ``buckets`` tasks.
    """
    if salt_source is None:
        salt_source = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn(_SALT, F.pmod(salt_source, F.lit(buckets)))
    salted_small = small.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>"))
    )
    return salted_big.join(salted_small, on + [_SALT], how).drop(_SALT)


def hot_key_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    salt_source: Column | None = None,
    rows_per_task: int | None = None,
    max_hot_keys: int | None = None,
) -> DataFrame:
    """Shuffle join that splits only the hot keys of ``big``.

    A partial aggregate counts ``big``'s rows per key.  A key with more than
    ``rows_per_task`` rows gets ceil(rows / rows_per_task) salt values and its
    ``small`` rows are replicated that many times; every other key keeps one
    salt and one copy.  The hot-key list holds at most
    rows / ``rows_per_task`` entries and is broadcast after its size is
    checked; beyond ``max_hot_keys`` the join falls back to uniform salting.
    """
    spark = big.sparkSession
    rows_per_task = rows_per_task or DEFAULT_ROWS_PER_TASK
    max_hot_keys = max_hot_keys or DEFAULT_MAX_HOT_KEYS
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("__rows"))
    hot = materialize(
        counts.filter(F.col("__rows") > rows_per_task).select(
            *on, F.ceil(F.col("__rows") / rows_per_task).cast("int").alias("__nb")
        ),
        spark,
        "hot-keys",
    )
    if hot.count() > max_hot_keys:
        return salted_join(big, small, on, how, DEFAULT_SALT_BUCKETS, salt_source)
    if salt_source is None:
        salt_source = F.xxhash64(*[F.col(c) for c in big.columns])
    spread = F.coalesce(F.col("__nb"), F.lit(1))
    salted_big = (
        big.join(F.broadcast(hot), on, "left")
        .withColumn(_SALT, F.pmod(salt_source, spread.cast("bigint")))
        .drop("__nb")
    )
    salted_small = (
        small.join(F.broadcast(hot), on, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), (spread - 1).cast("bigint"))))
        .drop("__nb")
    )
    return salted_big.join(salted_small, on + [_SALT], how).drop(_SALT)


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    max_broadcast_rows: int | None = None,
    salt_source: Column | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Attach a per-key lookup to a large, possibly skewed frame.

    The lookup is written once to the shared work folder, so measuring it
    does not recompute its lineage; ``is_stored`` says that it already comes
    from stored files.  It is broadcast when it has at most
    ``max_broadcast_rows`` rows and its bytes are within the session's
    broadcast threshold; otherwise the join splits the hot keys of ``big``
    (see :func:`hot_key_join`).
    """
    spark = big.sparkSession
    if max_broadcast_rows is None:
        max_broadcast_rows = DEFAULT_BROADCAST_ROWS
    stored = small if is_stored else materialize(small, spark, "lookup")
    if _fits(stored, max_broadcast_rows):
        return big.join(F.broadcast(stored), on, how)
    return hot_key_join(big, stored, on, how, salt_source)


def broadcast_byte_limit(spark) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is switched off."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not match or match.group(2) not in _UNITS:
        return 10 << 20
    value = int(match.group(1)) * _UNITS[match.group(2)]
    return max(value, 0)


def _fits(df: DataFrame, max_rows: int) -> bool:
    limit = broadcast_byte_limit(df.sparkSession)
    if limit == 0:
        return False
    rows, size = measure(df)
    return rows <= max_rows and size <= limit


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and approximate data size in bytes, from one aggregate.

    Text counts its UTF-8 bytes and every other value 8 bytes, a bound on
    what a broadcast of ``df`` has to ship.
    """
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(8)
        for f in df.schema.fields
    ]
    per_row = widths[0] if len(widths) == 1 else sum(widths[1:], widths[0])
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(per_row), F.lit(0))).collect()[0]
    return int(row[0]), int(row[1])

