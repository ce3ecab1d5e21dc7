"""Divide documents among shards of nearly equal bytes, keeping equal texts together.

Karmarkar-Karp differencing starts with every group of equal texts as a partition of its own: one filled
shard and empty ones.  It repeatedly takes the two partitions with the largest spread and adds the fullest
shard of one to the emptiest of the other, so that their differences cancel out.  The method works on
partitions of any origin, so each task combines the groups it holds, and later levels combine what the
tasks left over, a bounded number at a time.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.running_totals import with_running_total
from ledgerline.sources.tables import Workspace


def difference(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partitions into one by largest differencing.

    ``sizes[i, s]`` is the size of shard s in partition i.  Returns the sizes of the combined shards and, in
    the shape of ``sizes``, the combined shard that each shard went to.
    """
    count, shards = sizes.shape
    # A node is a sorted tuple of shard sizes; ``order`` says which of its own shards each place holds.
    orders = [np.argsort(-row, kind="stable") for row in sizes]
    totals = [row[order] for row, order in zip(sizes, orders)]
    heap = [(-float(total[0] - total[-1]), node) for node, total in enumerate(totals)]
    heapq.heapify(heap)
    parents: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, first = heapq.heappop(heap)
        _, second = heapq.heappop(heap)
        total = totals[first] + totals[second][::-1]
        order = np.argsort(-total, kind="stable")
        parents.append((first, second, order))
        totals[first] = totals[second] = None
        totals.append(total[order])
        heapq.heappush(heap, (-float(totals[-1][0] - totals[-1][-1]), len(totals) - 1))
    places: dict[int, np.ndarray] = {len(totals) - 1: np.arange(shards)}
    for node in range(len(totals) - 1, count - 1, -1):
        first, second, order = parents[node - count]
        mine = np.empty(shards, dtype=np.int64)
        mine[order] = places.pop(node)
        places[first], places[second] = mine, mine[::-1]
    assigned = np.empty((count, shards), dtype=np.int64)
    for node in range(count):
        assigned[node, orders[node]] = places[node]
    return totals[-1], assigned


def balanced_groups(
    groups: DataFrame, shards: int, work: Workspace, task_groups: int = 20_000, fan_in: int = 200
) -> DataFrame:
    """Give each row ``(key, size)`` a ``shard`` so that the shards' total sizes are nearly equal.

    Keys are dealt by ``bucket``-sized hash ranges: a task combines about ``task_groups`` of them, and each
    later level combines up to ``fan_in`` partitions.  The last partition's shards are the result, and every
    level's choice is carried back to the keys through one small join.
    """
    buckets = max(1, -(-groups.count() // task_groups))
    bucketed = groups.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))

    def first_level(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = np.zeros((len(rows), shards), dtype=np.int64)
        sizes[:, 0] = rows["size"]
        return rows.assign(part=difference(sizes)[1][:, 0])

    placed = work.store(
        bucketed.groupBy("bucket").applyInPandas(first_level, f"key {dict(groups.dtypes)['key']}, size long, bucket long, part long"),
        "placed_groups",
    )
    route = placed.groupBy("bucket", "part").agg(F.sum("size").alias("size")).withColumn("slot", F.col("part"))
    route = route.select("bucket", "part", F.col("bucket").alias("node"), "slot", "size")

    def next_level(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, index = np.unique(rows["node"].to_numpy(), return_inverse=True)
        sizes = np.zeros((len(nodes), shards), dtype=np.int64)
        np.add.at(sizes, (index, rows["slot"].to_numpy()), rows["size"].to_numpy())
        combined = difference(sizes)[1]
        return pd.DataFrame({"above": rows["above"], "node": rows["node"], "slot": rows["slot"], "next": combined[index, rows["slot"]]})

    while buckets > 1:
        buckets = -(-buckets // fan_in)
        route = work.store(route.withColumn("above", F.floor(F.col("node") / fan_in)), "route")
        totals = route.groupBy("above", "node", "slot").agg(F.sum("size").alias("size"))
        moved = totals.groupBy("above").applyInPandas(next_level, "above long, node long, slot long, next long")
        route = route.join(moved, ["above", "node", "slot"]).select(
            "bucket", "part", F.col("above").alias("node"), F.col("next").alias("slot"), "size"
        )
    return placed.join(route.select("bucket", "part", F.col("slot").alias("shard")), ["bucket", "part"]).select("key", "size", "shard")


def shard_documents(
    docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text", overhead: int = 16
) -> DataFrame:
    """Give every document a shard, with nearly equal bytes per shard and equal texts in one shard.

    Returns ``id_column``, ``size`` (bytes of the text in UTF-8 plus ``overhead`` for its record),
    ``text_crc32``, ``shard`` and ``slot`` (a number from 0 in its shard, without gaps).  A null text counts
    as an empty one.  Repeated rows each get a slot.  A text whose copies hold more than a shard's share makes
    its shard larger than the others, since copies are not separated.  An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = work.store(
        docs.select(
            F.col(f"`{id_column}`").alias("id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("key"),
        ),
        "rows",
    )
    sums = rows.groupBy("key").agg(F.sum("size").alias("size"))
    groups = work.store(balanced_groups(work.store(sums, "groups"), shards, work).select("key", "shard"), "shards")
    placed = rows.join(groups, "key").withColumn("draw", F.xxhash64("id", "key", F.monotonically_increasing_id()))
    placed = work.store(placed.drop("key"), "sharded")
    return with_running_total(placed, ["shard"], "draw", F.lit(1), "slot", work).select(
        F.col("id").alias(id_column), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 40 of nearly equal bytes."""
    sharded = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
