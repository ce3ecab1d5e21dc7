"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

Two texts that share most of their word shingles get 64-bit fingerprints that differ in few bits.
Instead of comparing all pairs, each fingerprint is cut into two 32-bit segments.  If two
fingerprints differ in at most ``r`` bits, one of their segments differs in few bits, so it is
enough to enumerate a small Hamming ball around each segment, look its members up in a table of
segments, and verify the complete distance of what is found.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.operators.joins import join_lookup
from ledgerline.sources.tables import Workspace

SEED = 42
SEGMENT_BITS = 32
SEGMENTS = 2

#: Shingles hashed at a time, which bounds the memory that one very long text needs.
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 for a null or blank text.

    Words are runs of anything but ASCII white space, after lower-casing A-Z only.  A text of fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    shingle = b" ".join([b"%b"] * shingle_words).__mod__
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        joined = (
            map(shingle, zip(*(part[k:] for k in range(shingle_words))))
            if len(part) >= shingle_words
            else [b" ".join(part)]
        )
        hashes = np.fromiter(map(digest, joined), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """A column of SimHash fingerprints (long) of whole texts."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    return F.arrow_udf(of_batch, "long")(text)


def _masks(most_bits: int) -> list[int]:
    """All patterns of up to ``most_bits`` flipped bits in a segment."""
    return [
        sum(1 << bit for bit in chosen)
        for size in range(most_bits + 1)
        for chosen in combinations(range(SEGMENT_BITS), size)
    ]


def _segment(value: Column, index: int) -> Column:
    return F.shiftrightunsigned(value, SEGMENT_BITS * index).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _ball(value: Column, segment: int, radius: int) -> Column:
    """The keys within ``radius`` bits of one segment, with the flipped bits."""
    own = _segment(value, segment)
    return F.transform(
        F.array(*(F.lit(mask).cast("long") for mask in _masks(radius))),
        lambda mask: F.struct(F.lit(segment).alias("segment"), own.bitwiseXOR(mask).alias("key"), mask.alias("mask")),
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int, work: Workspace, bucket_limit: int = 256) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``fingerprints`` has one long column without repeats.  With ``r = 2 q + s`` (s is 0 or 1), the
    first ``s + 1`` segments are searched to radius q and the other to radius q - 1: if none of these
    balls held the partner, the segments' distances would add up to more than r.

    A segment value that over ``bucket_limit`` fingerprints share is not compared pair by pair.
    There the remaining bit flips are enumerated too, so that each probe names one full fingerprint
    and the work per fingerprint stays constant however large the bucket is.
    """
    radius, rest = divmod(max_distance, SEGMENTS)
    radii = [radius if index <= rest else radius - 1 for index in range(SEGMENTS)]
    searched = [index for index, r in enumerate(radii) if r >= 0]
    value = F.col("fingerprint")
    table = fingerprints.select(
        value.alias("b"),
        F.explode(F.array(*(F.struct(F.lit(k).alias("segment"), _segment(value, k).alias("key")) for k in searched))).alias("at"),
    ).select("b", "at.segment", "at.key")
    # Of two differing segments only the smaller one probes, so each pair is met from one side.
    probes = fingerprints.select(
        value.alias("a"), F.explode(F.flatten(F.array(*(_ball(value, k, radii[k]) for k in searched)))).alias("at")
    ).select("a", "at.*")
    own = F.when(F.col("segment") == 0, _segment(F.col("a"), 0)).otherwise(_segment(F.col("a"), 1))
    probes = probes.where(F.col("key") >= own)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)

    crowded = work.store(table.groupBy("segment", "key").count().where(F.col("count") > bucket_limit), "crowded")
    if crowded.isEmpty():
        return probes.join(table, ["segment", "key"]).where(near).select("a", "b")
    crowded = crowded.select("segment", "key")
    sparse = probes.join(table.join(crowded, ["segment", "key"], "left_anti"), ["segment", "key"])
    flips = F.array(*(F.lit(mask).cast("long") for mask in _masks(max_distance)))
    flipped = F.explode(
        F.filter(flips, lambda mask: F.bit_count(mask) + F.bit_count(F.col("mask")) <= max_distance)
    ).alias("other")

    def placed(mask: Column, segment: Column) -> Column:
        return F.when(segment == 0, mask).otherwise(F.shiftleft(mask, SEGMENT_BITS))

    exact = (
        probes.join(crowded, ["segment", "key"])
        .select("a", "segment", "mask", flipped)
        .select(
            "a",
            F.col("a")
            .bitwiseXOR(placed(F.col("mask"), F.col("segment")))
            .bitwiseXOR(placed(F.col("other"), 1 - F.col("segment")))
            .alias("b"),
        )
        .join(fingerprints.select(value.alias("b")), "b")
    )
    return sparse.where(near).select("a", "b").unionByName(exact.where(near).select("a", "b"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Give each row its fingerprint and the smallest id among the documents it is linked to.

    Returns ``id_column``, ``fingerprint`` (long) and ``component_id``, one row per input row, whatever
    other columns the input has.  Rows are linked if their fingerprints differ in at most
    ``max_distance`` bits, directly or through others.  Null and blank texts share fingerprint 0 and
    are linked like any other text.  A null id never names a component unless all its ids are null.
    An empty table gives an empty result.

    Equal fingerprints are collapsed before the search, so thousands of copies of one text cost one
    entry in the index.
    """
    found = _rows_with_component(docs, id_column, text_column, shingle_words, max_distance, bucket_limit)
    return found.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def _rows_with_component(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """``(id, text_hash, fingerprint, component_id)`` for every row."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    text = F.col(f"`{text_column}`")
    rows = work.store(
        docs.select(
            F.col(f"`{id_column}`").alias("id"),
            F.xxhash64(text).alias("text_hash"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    groups = work.store(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "groups")
    links = fingerprint_links(groups.select("fingerprint"), max_distance, work, bucket_limit)
    members = connected_components(links, work).withColumnRenamed("node", "fingerprint")
    names = (
        members.join(groups, "fingerprint").groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    renamed = members.join(names, "component").select("fingerprint", "component_id")
    named = groups.join(renamed, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least_id").alias("component_id")
    )
    # A text with very many copies is one key here; the position of its rows tells them apart.
    return join_lookup(rows, named, ["fingerprint"], "inner", salt_source=F.monotonically_increasing_id())


def keep_one_per_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Keep one row of each near-duplicate component, with all its columns.

    The row with the smallest id stays.  If several rows repeat that id, the one with the smallest
    text hash stays, and of fully repeated (id, text) pairs one row.  A row without an id stays only if
    no row of its component has one.
    """
    rows = _rows_with_component(docs, id_column, text_column, shingle_words, max_distance, bucket_limit)
    # Rows without any id have no component name; their fingerprint tells such groups apart.
    kept = (
        rows.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
        .agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("kept"),
        )
        .select(F.col("kept.id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash"))
    )
    copies = (
        rows.groupBy("id", "text_hash")
        .count()
        .where("count > 1")
        .select(F.col("id").alias("_copied_id"), F.col("text_hash").alias("_copied_hash"))
    )
    own_id, own_hash = docs[f"`{id_column}`"], F.xxhash64(docs[f"`{text_column}`"])
    chosen = docs.join(kept, own_id.eqNullSafe(F.col("_kept_id")) & (own_hash == F.col("_kept_hash")), "left_semi")
    repeated = own_id.eqNullSafe(F.col("_copied_id")) & (own_hash == F.col("_copied_hash"))
    return chosen.join(copies, repeated, "left_anti").unionByName(
        chosen.join(copies, repeated, "left_semi").dropDuplicates([id_column, text_column])
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, with its fingerprint as 16 hex digits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
