"""Connected components of a link table, computed with joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import Workspace


def _point_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("target"))
    return (
        both.where("low > high")
        .join(smallest, "high")
        .select(F.col("low").alias("high"), F.col("target").alias("low"))
    )


def _point_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("target"))
    moved = edges.join(smallest, "high").where("low > target")
    return moved.select(F.col("low").alias("high"), F.col("target").alias("low")).unionByName(
        smallest.select("high", F.col("target").alias("low"))
    )


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return ``(node, component)`` for every linked node; component is its smallest reachable node.

    ``links`` holds two columns of one orderable type; order, repeats and self-links do not matter,
    and a link with a null end is ignored.  An empty table gives an empty result.

    Alternates the two pointing steps until the links no longer change, which leaves each component
    as a star around its smallest node.  The number of rounds grows with the logarithm of the longest
    chain.  Each round is stored in the shared work folder, so a lost executor costs one round, and a
    node with very many links is only aggregated and joined, never gathered in a task.
    """
    first, second = links.columns
    edges = work.store(
        links.where(f"`{first}` <> `{second}`")
        .select(
            F.greatest(first, second).alias("high"),
            F.least(first, second).alias("low"),
        )
        .distinct(),
        "links",
    )
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = seen
        edges = work.store(
            _point_smaller_neighbours(_point_larger_neighbours(edges).distinct()).distinct(), "links"
        )
        work.drop("links", keep_latest=True)
