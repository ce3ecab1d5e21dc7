"""Rank documents for short texts by the terms they share.

A document's score adds up the weights of the matched terms, each damped by how often it occurs and by the
document's length.  Documents are indexed in blocks that list, for each searched term, the documents holding it.
In a block, the documents of a search that match the same set of terms form a group, and the terms of a group
bound its scores.  The groups are scored in order of falling bounds, until no later one can reach the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.sources.tables import Workspace

#: Documents in a block of the index.
BLOCK_DOCS = 4096
#: Terms that are searched in one pass over the documents; more searches take several passes.
PASS_TERMS = 500_000
#: Stands for a missing document id, which ranks last among equal scores.
_NO_ID = 2**63 - 1

#: Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


_INDEX = "ids binary, lengths binary, n_docs long, n_terms long, terms array<int>, held array<int>, docs binary, counts binary"


def _index(numbers: dict[bytes, int], block_docs: int):
    """A function from ``(id, text)`` rows to blocks of the index for the numbered terms.

    ``docs`` and ``counts`` go through the documents of ``terms[0]``, then of ``terms[1]`` and so on;
    ``held`` says how many each term has.
    """

    def block(ids: list[int], lengths: list[int], found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        term, doc, count = np.array(sorted(found), np.int64).reshape(-1, 3).T
        terms, held = np.unique(term, return_counts=True)
        return pa.RecordBatch.from_pydict({
            "ids": [np.array(ids, np.int64).tobytes()], "lengths": [np.array(lengths, np.int64).tobytes()],
            "n_docs": [len(ids)], "n_terms": [sum(lengths)],
            "terms": pa.array([terms.astype(np.int32)], pa.list_(pa.int32())), "held": pa.array([held.astype(np.int32)], pa.list_(pa.int32())),
            "docs": [doc.astype(np.int32).tobytes()], "counts": [count.tobytes()],
        })

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found = [], [], []
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                terms = terms_of(text.as_py())
                if terms:
                    found += [(numbers[t], len(ids), n) for t, n in Counter(filter(numbers.__contains__, terms)).items()]
                    ids.append(number.as_py())
                    lengths.append(len(terms))
                if len(ids) == block_docs:
                    yield block(ids, lengths, found)
                    ids, lengths, found = [], [], []
        if ids:
            yield block(ids, lengths, found)

    return of_batches


def _same_terms(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the columns of a table of booleans by equal content: the first of each group, and each one's group."""
    bits = np.packbits(present, axis=0)
    bits = np.pad(bits, ((0, -len(bits) % 8), (0, 0)))
    masks = np.ascontiguousarray(bits.T).view(np.uint64)
    first, group = np.zeros(1, int), np.zeros(len(masks), np.int64)
    for part in masks.T:
        _, code = np.unique(part, return_inverse=True)
        _, first, group = np.unique(group * (code.max() + 1) + code, return_index=True, return_inverse=True)
    return first, group


class _Best:
    """The k best documents found so far for one search."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def bar(self) -> int:
        """The least score that can still matter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.bar
        scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class _Block:
    """One block of the index with the part of each score that does not depend on the search."""

    def __init__(self, row: dict, docs: int, tokens: int, terms: int):
        self.ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int64)
        self.docs, self.held = np.frombuffer(row["docs"], np.int32), np.array(row["held"], np.int64)
        self.ends = np.cumsum(self.held)
        self.place = np.full(terms, -1)
        self.place[row["terms"]] = np.arange(len(self.held))
        # Python's integers, as a long text in a large corpus exceeds 64 bits.
        damping = np.array([50 + 50 * n * docs // tokens for n in np.frombuffer(row["lengths"], np.int64).tolist()], np.int64)
        self.parts = 1_000_000_000 * counts // (1000 * counts + 20 * damping[self.docs])
        self.most = np.maximum.reduceat(self.parts, self.ends - self.held) if len(counts) else counts

    def search(self, terms: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        """Add the documents of this block that belong to the best for a search."""
        places = self.place[terms]
        weights, places = weights[terms][places >= 0], places[places >= 0]
        most = weights * self.most[places]
        if most.sum() < best.bar:
            return
        parts = np.zeros((len(places), len(self.ids)), np.int64)
        for row, place in zip(parts, places):
            own = slice(self.ends[place] - self.held[place], self.ends[place])
            row[self.docs[own]] = self.parts[own]
        present = parts > 0
        first, group = _same_terms(present)
        bounds = (most @ present[:, first])[group]
        order = np.argsort(-bounds, kind="stable")
        done, size = 0, 4 * best.k
        while done < len(order) and bounds[order[done]] >= best.bar:
            some = order[done : done + size]
            best.add(weights @ parts[:, some], self.ids[some])
            done, size = done + size, 2 * size


def _best_of_blocks(searches: list[np.ndarray], weights: np.ndarray, docs: int, tokens: int, k: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in searches]
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, docs, tokens, len(weights))
                for terms, found in zip(searches, best):
                    block.search(terms, weights, found)
        for number, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_pydict({"search": [number] * len(found.ids), "id": found.ids, "score": found.scores})

    return of_batches


def rank_documents(
    docs: DataFrame, searches: DataFrame, id_column: str = "doc_id", search_column: str = "item_id", text_column: str = "text", k: int = 50
) -> DataFrame:
    """The k best documents for the text of each row of ``searches``, compared with all ``docs``.

    Both tables have a ``text_column``; the ids of documents are whole numbers.  Returns ``search_column``,
    ``rank`` (from 1), ``id_column`` and ``score``, for scores above 0.  Equal scores are in order of the id,
    rows without an id last.  Rows that repeat an id are documents or searches of their own.  Null texts
    have no terms, and texts without terms take no part.  An empty table on either side gives no rows.

    With N documents that have terms, and L terms in them, a term that df documents hold weighs
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``.  It adds its weight times
    ``10**9 tf / (1000 tf + 20 m)`` to the score of a document in which it occurs tf times, where m is
    ``50 + 50 n N / L`` for a document of n terms, all rounded down.

    The searches go to the workers in passes of about ``PASS_TERMS`` terms, so any number of them can be ranked.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "lexical-search")
    as_array = F.arrow_udf(lambda texts: pa.array([sorted(set(terms_of(t.as_py()))) for t in texts], pa.list_(pa.binary())), "array<binary>")
    asked = searches.select(F.col(f"`{search_column}`").alias("name"), as_array(F.col(f"`{text_column}`")).alias("terms"))
    asked = work.store(asked.where(F.size("terms") > 0).withColumn("draw", F.xxhash64("name", "terms")), "searches")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    name_type, id_type = searches.schema[search_column].dataType, docs.schema[id_column].dataType
    result = StructType([StructField(search_column, name_type), StructField("rank", LongType()), StructField(id_column, id_type), StructField("score", LongType())])
    found = spark.createDataFrame([], result).withColumn("rank", F.col("rank").cast("int"))
    texts = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_NO_ID)).alias("id"), F.col(f"`{text_column}`").alias("text"))
    for number in range(passes):
        rows = asked.where(F.pmod("draw", F.lit(passes)) == number).collect()  # about PASS_TERMS terms
        numbers = {term: i for i, term in enumerate(sorted({bytes(t) for row in rows for t in row.terms}))}
        index = work.store(texts.mapInArrow(_index(numbers, BLOCK_DOCS), _INDEX), "index")
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        weights = np.zeros(len(numbers), np.int64)
        held = index.select(F.inline(F.arrays_zip("terms", "held"))).groupBy("terms").agg(F.sum("held").alias("df"))
        for row in held.collect():  # one row for each searched term
            weights[row.terms] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.df + 1)))
        terms = [np.array([numbers[bytes(t)] for t in row.terms]) for row in rows]
        best = index.mapInArrow(_best_of_blocks(terms, weights, n_docs, n_terms, k), "search long, id long, score long")
        order = Window.partitionBy("search").orderBy(F.col("score").desc(), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row.name) for i, row in enumerate(rows)], StructType([StructField("search", LongType()), StructField("name", name_type)]))
        found = found.unionByName(ranked.join(names, "search").select(
            F.col("name").alias(search_column), "rank", F.nullif("id", F.lit(_NO_ID)).cast(id_type).alias(id_column), "score"
        ))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find texts that give its answers away."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
