"""Duplicate detection and removal without windows over the duplicate key.

Duplicates are rare, so every row first gets a 64-bit hash of its tuple and
only the hash is counted (a narrow shuffle of longs).  A row whose hash
occurs once has a unique tuple and is kept without further work.  Rows that
share a hash (real duplicates, plus any hash collisions) are then grouped
exactly on the full tuple, so the result never depends on the hash.

Those candidate rows are collapsed to (tuple, id, copies) by a partial
aggregate, and each tuple's representative id is found by a second
aggregate.  Both combine map-side, so even a duplicate group holding a large
share of the table never lands in one task before the shuffle.  The
representative is attached with a join on (tuple, id), which is unique on
both sides, so a big group's many ids hash to many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import joins
from ledgerline.operators.joins import join_lookup
from ledgerline.sources.tables import materialize

_HASH, _SHARED, _OPEN = "__tuple_hash", "__shared", "__open"
# Lookups of one number a row are broadcast up to this many times the usual rows, within the session's byte limit.
NARROW_ROWS = 10


# Largest count expanded by one task; larger counts are split and spread first.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (the count column is dropped).

    Counts up to ``chunk`` are expanded in place.  Larger counts are first
    cut into chunks, which a shuffle spreads over tasks, so a single row with
    a huge count is never expanded by one task.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.filter(n <= chunk).withColumn(
        "__k", F.explode(F.array_repeat(F.lit(1), n.cast("int")))
    ).select(*cols)
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))
    large = (
        df.filter(n > chunk)
        .withColumn("__part", F.explode(parts))
        .repartition(F.col("__part"), *[F.col(c) for c in cols])
        .withColumn("__size", F.least(F.lit(chunk).cast("bigint"), n - F.col("__part") * chunk))
        .withColumn("__k", F.explode(F.array_repeat(F.lit(1), F.col("__size").cast("int"))))
        .select(*cols)
    )
    return small.unionByName(large)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def with_shared_mark(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` plus ``__shared``: whether another row has the same hash over ``cols``.

    A row without the mark has a tuple that no other row shares.  Marked rows
    still need an exact comparison.  Rows that share a hash very often are
    spread over tasks by their position, since copies may not differ in any
    column; ``df`` should therefore come row by row from stored files, where a
    repeated task meets the same rows in the same order.
    """
    hashed = df.withColumn(_HASH, F.xxhash64(*[F.col(c) for c in cols]))
    shared = (
        hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select(_HASH, F.lit(True).alias(_SHARED))
    )
    flagged = join_lookup(hashed, shared, [_HASH], "left", NARROW_ROWS * joins.DEFAULT_BROADCAST_ROWS,
                          salt_source=F.monotonically_increasing_id())
    return flagged.select(*df.columns, F.coalesce(_SHARED, F.lit(False)).alias(_SHARED))


def open_ids(keys: DataFrame, id_col: str, hash_col: str) -> DataFrame:
    """Stored ids of the rows that share their id or their tuple's hash with another row.

    ``keys`` has only the id and the hash of each row, so a wide table need not be stored or moved to find
    them.  All rows of a tuple that occurs twice have such an id; a row without one is unique in both.
    """
    by_hash = with_shared_mark(keys.select(id_col, hash_col), [hash_col]).filter(_SHARED).select(id_col)
    by_id = keys.groupBy(id_col).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).select(id_col)
    return materialize(by_hash.unionByName(by_id).distinct(), keys.sparkSession, "open-ids")


def split_by_ids(df: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``(others, listed)``: the rows of ``df`` whose id is not in the stored ``ids``, and those whose id is.

    An id on very many rows is split by their position, as in :func:`with_shared_mark`.
    """
    marked = join_lookup(df, ids.select(id_col, F.lit(True).alias(_OPEN)), [id_col], "left",
                         NARROW_ROWS * joins.DEFAULT_BROADCAST_ROWS, F.monotonically_increasing_id(), is_stored=True)
    return tuple(marked.filter(of).select(*df.columns) for of in (F.col(_OPEN).isNull(), F.col(_OPEN).isNotNull()))


def copy_counts(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """(tuple, id, copies): identical rows collapsed with their multiplicity."""
    return df.groupBy(*cols, id_col).agg(F.count(F.lit(1)).alias("__copies"))


def duplicate_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """Total rows, distinct tuples over ``cols`` and surplus rows."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("unique_rows"),
    )
    return groups.select("*", (F.col("total_rows") - F.col("unique_rows")).alias("surplus_rows"))


def group_representatives(counts: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Per tuple: smallest id, group size and the sorted (id, copies) list."""
    return counts.groupBy(*cols).agg(
        F.min(id_col).alias("__rep"),
        F.sum("__copies").alias("__size"),
    )


def duplicate_groups(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Groups of more than one row: representative id, size and member ids.

    Member ids are listed in ascending numeric order, an id repeated as often
    as its rows occur.  The list is built from the collapsed (id, copies)
    pairs, so identical copies cost one entry each.
    """
    counts = copy_counts(with_shared_mark(df, cols).filter(_SHARED), cols, id_col)
    grouped = counts.groupBy(*cols).agg(
        F.min(id_col).alias("rep_row_id"),
        F.sum("__copies").cast("bigint").alias("group_size"),
        F.sort_array(F.collect_list(F.struct(F.col(id_col).alias("id"), F.col("__copies").alias("n")))).alias("__m"),
    ).filter(F.col("group_size") > 1)
    members = F.array_join(
        F.flatten(
            F.transform(
                "__m", lambda m: F.array_repeat(m["id"].cast("string"), m["n"].cast("int"))
            )
        ),
        ",",
    )
    return grouped.select("rep_row_id", "group_size", members.alias("member_ids"))


def duplicate_flags(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """(tuple, id, ``__kept``, ``__removed``) per distinct (tuple, id).

    ``__kept`` is 1 for the representative (smallest id) of each tuple, and
    ``__removed`` counts the copies of that (tuple, id) that are surplus.
    Both kept and removed rows derive from this result, which is read from
    stored files: the marked rows, moved at most once, and the few that share a
    hash after their exact comparison.
    """
    marked = materialize(with_shared_mark(df, cols), df.sparkSession, "duplicate-marks")
    counts = copy_counts(marked.filter(_SHARED), cols, id_col)
    reps = group_representatives(counts, cols, id_col)
    flagged = reps.select(*cols, F.col("__rep").alias(id_col), F.lit(1).alias("__is_rep"))
    c, f = counts.alias("c"), flagged.alias("f")
    kept = F.coalesce(f["__is_rep"], F.lit(0))
    exact = c.join(f, _null_safe_on(c, f, cols + [id_col]), "left").select(
        *[c[x] for x in cols + [id_col]],
        kept.alias("__kept"),
        (c["__copies"] - kept).cast("bigint").alias("__removed"),
    )
    exact = materialize(exact, df.sparkSession, "duplicate-groups")
    alone = marked.filter(~F.col(_SHARED)).select(*cols, id_col, F.lit(1).alias("__kept"), F.lit(0).cast("bigint").alias("__removed"))
    return alone.unionByName(exact)


def split_flags(flags: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(kept, removed)`` rows, in ``columns`` order, from :func:`duplicate_flags`."""
    kept = flags.filter(F.col("__kept") == 1).select(*columns)
    removed = expand_counts(
        flags.filter(F.col("__removed") > 0).drop("__kept"), "__removed"
    ).select(*columns)
    return kept, removed


def drop_duplicates(df: DataFrame, cols: list[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """Keep one row per group of rows equal on ``cols``: the one with the smallest id.

    Returns ``(kept, removed)``.  ``kept`` has one full row per group in the
    input's column order.  ``removed`` holds every other row (surplus ids and
    extra identical copies of the kept row), one row per removed input row.
    NULLs compare equal, as in grouping.
    """
    return split_flags(duplicate_flags(df, cols, id_col), df.columns)


def duplicate_status(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """One (id, status) row per input row: 'kept' for one row per group, else 'removed'."""
    kept, removed = drop_duplicates(df, cols, id_col)
    return kept.select(id_col, F.lit("kept").alias("status")).unionByName(
        removed.select(id_col, F.lit("removed").alias("status"))
    )
