"""Product identity resolution: one canonical and one unique id per name.

All decisions are made on the (name, id) pair counts, a table with one row
per distinct pair that a partial aggregate builds without moving the order
lines.  The resulting name map is attached back to the rows with a
size-checked broadcast or a salted join, because a best-selling product can
carry a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_lookup


def pair_counts(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    return df.groupBy(name_col, id_col).agg(F.count(F.lit(1)).alias("__n"))


def canonical_ids(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Per name: the id with the most rows (ties to the smallest id), id and row counts."""
    pairs = pair_counts(df, name_col, id_col)
    best = F.min(F.struct((-F.col("__n")).alias("k"), F.col(id_col).alias("v")))
    return pairs.groupBy(name_col).agg(
        best["v"].alias("canonical_id"),
        F.count(F.col(id_col)).alias("id_count"),
        F.sum("__n").cast("bigint").alias("row_count"),
    )


def disambiguate_ids(names: DataFrame, name_col: str, id_col: str = "canonical_id",
                     out_col: str = "product_id_std") -> DataFrame:
    """Give every name sharing an id that id plus '_1', '_2', ... in name order.

    Works on the name map (one row per name), so the window holds only the
    names of one shared id, never order lines.
    """
    w = Window.partitionBy(id_col)
    ranked = names.withColumn("__names", F.count(F.lit(1)).over(w)).withColumn(
        "__rank", F.row_number().over(w.orderBy(F.col(name_col)))
    )
    std = F.when(
        F.col("__names") > 1, F.concat(F.col(id_col), F.lit("_"), F.col("__rank").cast("string"))
    ).otherwise(F.col(id_col))
    return ranked.withColumn(out_col, std).drop("__names", "__rank")


def product_identity_map(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """One row per name: canonical id, standardised id, distinct id count, row count."""
    return disambiguate_ids(canonical_ids(df, name_col, id_col), name_col).select(
        name_col, "canonical_id", "product_id_std", "id_count", "row_count"
    )


def attach_identity(df: DataFrame, identity: DataFrame, name_col: str, row_key: str,
                    cols: list[str]) -> DataFrame:
    """Add ``cols`` of the name map to every row (salted on ``row_key`` if large)."""
    lookup = identity.select(name_col, *cols)
    return join_lookup(df, lookup, [name_col], "left", salt_source=F.xxhash64(F.col(row_key)))
