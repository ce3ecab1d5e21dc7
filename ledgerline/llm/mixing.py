"""Mix document sources to target weights and deal the mix to output shards.

Everything is built-in DataFrame operations.  First each source gets a target number of words.  Its documents
are put into random order and cut into blocks, of which a quota makes up the target.  A splitting tree divides
the quotas among the shards: at every node the blocks of all sources are shuffled and the left half takes its
share, so the counts per source follow a multivariate hypergeometric distribution and add up exactly.  Each
shard then draws as many blocks as it was dealt, and no two shards draw the same one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.running_totals import with_running_total
from ledgerline.sources.tables import Workspace

WEIGHTS = (5, 2, 1)
#: Rows of a shard that one task shuffles and writes, on average.
PLACE_ROWS = 20_000
SHARDS = 16


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], growth: float, most_copies: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the words that the mix should take of each source.

    The sources in code-point order, null last, get the weights in turn and share ``growth`` times all
    words by weight.  None gets more than ``most_copies`` times its own words; what it cannot take is
    shared by the others in the same way.  The result is ``least(limit, level * weight)`` with one level
    for all sources, found by going through them in the order in which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * most_copies
    )
    reached = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    onwards = reached.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(growth) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onwards))
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    level = F.max(free).over(everything)
    return levels.select(
        "source", "source_size", F.coalesce(F.least(F.col("most"), level * F.col("weight")), F.col("most")).cast("double").alias("target")
    )


def _split_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``(source, is_long, blocks)`` to shards: one row ``(source, is_long, block, shard)`` for each block.

    Each shard draws the next blocks of a source that no other shard has drawn.
    """
    part = ["source", "is_long"]
    nodes = quotas.select(*part, "blocks", F.lit(0).alias("first"), F.lit(shards).alias("last"))
    width = shards
    while width > 1:
        node = Window.partitionBy("first", "last")
        units = nodes.select("*", F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int"))).alias("unit"))
        shuffled = node.orderBy(F.xxhash64(F.lit(seed), "first", "last", *part, "unit"), F.col("source").asc_nulls_last(), "is_long", "unit")
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        share = F.count("*").over(node) * (middle - F.col("first")) / (F.col("last") - F.col("first"))
        # A node of one shard keeps all its blocks: its middle is its first shard, so its share is 0.
        left = F.row_number().over(shuffled) <= F.round(share)
        nodes = (
            units.select(*part, F.when(left, F.col("first")).otherwise(middle).alias("f"), F.when(left, middle).otherwise(F.col("last")).alias("last"))
            .groupBy(*part, F.col("f").alias("first"), "last")
            .agg(F.count("*").alias("blocks"))
        )
        width = -(-width // 2)
    of_part = Window.partitionBy(*part).orderBy("shard")
    return nodes.select(*part, F.col("first").alias("shard"), F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int")))).select(
        *part, (F.row_number().over(of_part) - 1).alias("block"), "shard"
    )


def _with_blocks(running: DataFrame, quotas: DataFrame, most_copies: int) -> DataFrame:
    """Add ``drawn``: the blocks, among those of its part's quota, that hold the copies of a document.

    The documents of a part follow each other in random order, ``most_copies`` times over, and are cut into blocks
    of ``want / blocks`` words.  A document belongs to the block that holds its middle.
    """
    small = quotas.select(F.col("source").alias("_source"), F.col("is_long").alias("_long"), "part_size", "want", "blocks")
    placed = running.join(small, F.col("source").eqNullSafe(F.col("_source")) & (F.col("is_long") == F.col("_long")), "left")
    middles = (F.col("part_size") * turn + F.col("start") + F.col("size") / 2 for turn in range(most_copies))
    blocks = F.array(*(F.floor(middle * F.col("blocks") / F.col("want")) for middle in middles))
    drawn = F.filter(blocks, lambda block: (F.col("size") > 0) & (block < F.col("blocks")))
    return placed.withColumn("drawn", F.coalesce(drawn, F.array().cast("array<bigint>"))).select(*running.columns, "drawn")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    weights: tuple[int, ...] = WEIGHTS,
    growth: float = 1.5,
    most_copies: int = 2,
    shards: int = SHARDS,
    shard_blocks: int = 32,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document enters the mix and to which shards its copies go.

    Adds to every row of ``docs``, whose ``size_column`` counts its words: ``source_size`` (words of its
    source), ``target`` (words to take of that source) and ``shards`` (one shard number for each copy, so
    an empty array leaves the document out).  A null source is a source of its own.  A document of no
    words is never drawn.  Each source is off its target by at most half a document of no more than
    average length, unless its longer documents leave too little to even out.  A rerun decides alike.

    ``shards`` and ``shard_blocks`` bound the blocks that the splitting tree handles, whatever the data.
    """
    work = Workspace(docs.sparkSession, "mix")
    columns = [F.col(f"d.`{name}`") for name in docs.columns if name not in ("source_size", "target", "shards")]
    rows = work.store(
        docs.select(
            F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("d"),
            F.col(f"`{source_column}`").alias("source"),
            F.coalesce(F.col(f"`{size_column}`").cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), F.col(f"`{size_column}`")).alias("draw"),
        ),
        "sized",
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    targets = source_targets(sources.select("source", "source_size"), weights, growth, most_copies)
    means = sources.select(F.col("source").alias("s"), "mean")
    plan = work.store(targets.join(means, targets["source"].eqNullSafe(means["s"])).drop("s"), "targets")
    plan = plan.withColumnRenamed("source", "of_source")
    marked = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").withColumn("is_long", F.col("size") > F.col("mean"))
    running = work.store(with_running_total(marked, ["source", "is_long"], "draw", F.col("size"), "start", work), "running")

    # Each source has two parts.  The longer documents are cut at their share; the shorter ones then even out the rest.
    parts = work.store(running.groupBy("source", "is_long", "source_size", "target").agg(F.sum("size").alias("part_size")), "parts")
    all_words = parts.agg(F.sum(F.col("target") * F.col("part_size") / F.greatest("source_size", F.lit(1)))).first()[0] or 1

    def quota(part: DataFrame, want: Column) -> DataFrame:
        blocks = F.greatest(F.lit(1), F.round(F.col("want") * shards * shard_blocks / all_words)).cast("long")
        return part.withColumn("want", want).where("want > 0").select("source", "is_long", "part_size", "want", blocks.alias("blocks"))

    long_quotas = quota(parts.where("is_long"), F.col("target") * F.col("part_size") / F.col("source_size"))
    long_words = (
        _with_blocks(running.where("is_long"), long_quotas, most_copies)
        .groupBy(F.col("source").alias("long_source"))
        .agg(F.sum(F.col("size") * F.size("drawn")).alias("long_words"))
    )
    short = parts.where("not is_long").join(long_words, F.col("source").eqNullSafe(F.col("long_source")), "left")
    quotas = work.store(long_quotas.unionByName(quota(short, F.col("target") - F.coalesce("long_words", F.lit(0)))), "quotas")
    work.drop("sized", "placed")

    # A copy enters the mix if the tree has dealt its block to a shard.
    dealt = work.store(_split_blocks(quotas, shards, seed), "blocks")
    placed = _with_blocks(running, quotas, most_copies)
    for copy in range(most_copies):
        side = dealt.select(F.col("source").alias(f"s{copy}"), F.col("is_long").alias(f"l{copy}"), F.col("block").alias(f"b{copy}"), F.col("shard").alias(f"shard{copy}"))
        same = F.col("source").eqNullSafe(F.col(f"s{copy}")) & (F.col("is_long") == F.col(f"l{copy}"))
        placed = placed.join(side, same & (F.get("drawn", F.lit(copy)) == F.col(f"b{copy}")), "left")
    return placed.select(
        *columns, "source_size", "target", F.array_compact(F.array(*(F.col(f"shard{copy}") for copy in range(most_copies)))).alias("shards")
    )


def deal_mix(docs: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, once for each copy, dealt to shards and shuffled there.

    ``size`` counts the words of a row; ``options`` are those of ``mix_sources``.  Rows of a shard lie together
    in runs of a random order; the columns are those of ``docs``.  The choice is made on ids, sources and sizes
    alone, and joined to the rows by a hash of all their columns, so whole texts move only with their own copies.
    Equal rows are told apart by a number.
    """
    turn = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    row = F.xxhash64(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    small = docs.select(row, F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").alias("source"), size.alias("size"))
    mixed = mix_sources(small.withColumn("turn", turn), "id", **options).where(F.size("shards") > 0)
    chosen = mixed.select(F.col("row").alias("mixed_row"), F.col("turn").alias("mixed_turn"), "shards")
    whole = docs.select(row, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")).withColumn("turn", turn)
    # The difference keeps the turn out of the join's keys, so the rows stay where the numbering put them.
    copies = whole.join(chosen, (F.col("row") == F.col("mixed_row")) & (F.col("turn") - F.col("mixed_turn") == 0)).select(
        "document", "row", F.posexplode("shards").alias("copy", "shard")
    )
    places = places_per_shard(docs.count(), options.get("shards", SHARDS))
    dealt = copies.withColumn("place", F.xxhash64(F.lit(options.get("seed", 17)), "row", "copy"))
    return dealt.repartition("shard", F.pmod("place", F.lit(places))).sortWithinPartitions("shard", "place").select("document.*")


def places_per_shard(rows: int, shards: int) -> int:
    """Into how many parts the rows of a shard are spread, so that a part keeps its size as the table grows."""
    return max(8, -(-rows // (shards * PLACE_ROWS)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )
