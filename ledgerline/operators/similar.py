"""Texts that differ in few characters, found with joins instead of comparing all pairs.

Cut the shorter of two texts into more parts than there may be edits, and some parts appear in the other text
unchanged, moved by no more places than there are edits.  So both texts give keys made of their parts, and only
texts that share a key are compared.  Parts that very many texts have in common tell little.  Texts that meet
only there are joined again on keys of two parts, then of three.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import materialize

#: A key that more texts than this share is replaced by keys of more parts.
CROWD = 500
#: Parts in a key at most.
MOST_PARTS = 3


def _moves(edits: int, parts: int) -> list[tuple[int, tuple[int, ...], tuple[int, ...]]]:
    """How ``parts`` unchanged parts can lie in the longer text: its extra length, the parts and their moves."""
    found = []
    for extra in range(edits + 1):
        for moves in product(range(-edits, edits + 1), repeat=parts):
            # Each change of the distance between parts takes an edit.
            if sum(abs(b - a) for a, b in zip((0, *moves), (*moves, extra))) <= edits:
                found += [(extra, chosen, moves) for chosen in combinations(range(edits + parts), parts)]
    return found


def _keys(text: str, within: Column, edits: int, parts: int, of_shorter: bool) -> Column:
    """An array of keys, each a hash of some parts of ``text``, of their numbers and of the shorter text's length."""
    cases = [case for case in _moves(edits, parts) if not of_shorter or case[0] == 0 and not any(case[2])]
    listed = F.array(*(
        F.struct(
            F.lit(extra).alias("extra"),
            F.array(*(F.struct(F.lit(p).alias("part"), F.lit(m).alias("move")) for p, m in zip(chosen, moves))).alias("cuts"),
        )
        for extra, chosen, moves in cases
    ))
    count, value = edits + parts, F.col(text)

    def key(case: Column) -> Column:
        length = F.length(value) - case["extra"]
        start = lambda part: F.floor(part * length / count).cast("int")
        cut = lambda c: F.substring(value, start(c["part"]) + c["move"] + 1, start(c["part"] + 1) - start(c["part"]))
        return F.xxhash64(within, length, case["cuts"]["part"], F.transform(case["cuts"], cut))

    return F.array_distinct(F.transform(listed, key))


def similar_texts(texts: DataFrame, column: str, edits: int = 3, within: Column | None = None) -> DataFrame:
    """``(a, b, distance)`` for each two texts of ``column`` at most ``edits`` characters apart, a before b.

    An edit inserts, deletes or replaces one character.  Repeated texts count once and NULL is no text.
    ``within`` is an expression on ``column``: only texts with equal values of it are compared.
    """
    spark = texts.sparkSession
    within = F.lit(0) if within is None else within
    searched = materialize(texts.select(column).where(F.col(column).isNotNull()).distinct(), spark, "texts")
    left, right = searched, searched
    pairs = None
    for parts in range(1, MOST_PARTS + 1):
        shorter = left.select(F.col(column).alias("a"), F.explode(_keys(column, within, edits, parts, True)).alias("key"))
        longer = right.select(F.col(column).alias("b"), F.explode(_keys(column, within, edits, parts, False)).alias("key"))
        crowded = None
        if parts < MOST_PARTS:
            crowded = materialize(shorter.groupBy("key").count().where(F.col("count") > CROWD).select("key"), spark, "crowded")
            crowded = None if crowded.isEmpty() else crowded
        met = (shorter if crowded is None else shorter.join(crowded, "key", "left_anti")).join(longer, "key").where("a <> b")
        near = (
            met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .withColumn("distance", F.levenshtein("a", "b", edits))
            .where("distance >= 0")
        )
        pairs = near if pairs is None else pairs.unionByName(near)
        if crowded is None:
            break
        left, right = (
            materialize(side.join(crowded, "key", "left_semi").select(F.col(name).alias(column)).distinct(), spark, "crowd")
            for side, name in ((shorter, "a"), (longer, "b"))
        )
    return pairs.distinct()
