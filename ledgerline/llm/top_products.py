"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length into buckets, longest first.  A query's best products so far give a bar that
others must pass; divided by the lengths of the query and of a bucket's longest vector, it becomes a bar on
their cosine.  Where that bar is above 1 the bucket is skipped, where it is high single coordinates already
rule vectors out, and where it is low only the lengths do.  What remains is multiplied out, in whole numbers.

Queries meet buckets in tasks of bounded size: some blocks of queries and a shelf of neighbouring buckets.  Within
a task each bucket raises the bars for the next, and shelves whose vectors are too short for a block never meet it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import Workspace

BUCKET_ROWS, QUERY_ROWS = 8192, 1024
#: The most buckets and, on average, blocks of queries that one task holds, and the shelves wanted for even work.
SHELF_BUCKETS, TEAM_BLOCKS, SHELVES = 32, 128, 64
#: From this cosine on, coordinates are checked before products.
COORDINATE_COSINE = 0.7

_ROW = "id long, mark long, asks boolean, width int, length double, vector binary"
_BUCKET = "width int, part long, place int, longest double, ids binary, marks binary, vectors binary"
_BEST = "best array<struct<mark:bigint,query_id:bigint,id:bigint,score:bigint>>"
_ASKED = "width int, part long, place int, ids binary, marks binary, vectors binary, bars binary, needs double, " + _BEST


def _packed(whole: np.ndarray) -> bytes:
    """Whole numbers in 16 bits each where they fit, else as doubles."""
    return whole.astype(np.int16 if (np.abs(whole) < 2**15).all() else np.float64).tobytes()


def _unpacked(data: bytes, numbers: int) -> np.ndarray:
    return np.frombuffer(data, np.int16 if len(data) == 2 * numbers else np.float64).astype(np.float64)


def _whole_numbers(scale: float):
    """A function that turns vectors into whole numbers and leaves out those that cannot take part."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for number, asks, vector in zip(*(column.to_pylist() for column in batch.columns)):
                mark += 1
                if number is not None and vector is not None and None not in vector:
                    whole = np.floor(np.array(vector, np.float64) * scale)
                    if np.isfinite(whole).all():
                        rows.append((number, mark, asks, len(whole), float(np.linalg.norm(whole)), _packed(whole)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 6, _KINDS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "asks", "width", "length", "vector"])

    return of_batches


_KINDS = pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.float64(), pa.binary()


def _pack_rows(most: int):
    """A function that packs consecutive rows of equal width into matrices of at most ``most`` rows."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, int, bytes]]] = {}
        part, made = TaskContext.get().partitionId(), 0

        def bucket(width: int) -> pa.RecordBatch:
            ids, marks, vectors = zip(*held.pop(width))
            rows = np.array([_unpacked(vector, width) for vector in vectors]).reshape(len(ids), width)
            longest = float(np.sqrt((rows**2).sum(axis=1)).max())
            columns = [[width], [part], [made], [longest], *([np.array(x, np.int64).tobytes()] for x in (ids, marks)), [_packed(rows)]]
            kinds = pa.int32(), pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.binary()
            names = ["width", "part", "place", "longest", "ids", "marks", "vectors"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for number, mark, width, vector in zip(*(column.to_pylist() for column in batch.columns)):
                held.setdefault(width, []).append((number, mark, vector))
                if len(held[width]) >= most:
                    yield bucket(width)
                    made += 1
        for width in list(held):
            yield bucket(width)
            made += 1

    return of_batches


class _Matrix:
    def __init__(self, width: int, ids: bytes, marks: bytes, vectors: bytes):
        self.ids, self.marks = np.frombuffer(ids, np.int64), np.frombuffer(marks, np.int64)
        self.vectors = _unpacked(vectors, len(self.ids) * width).reshape(len(self.ids), width)
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))

    @cached_property
    def single(self) -> np.ndarray:
        return self.vectors.astype(np.float32)


def _products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products of whole numbers; doubles are exact as long as all sums stay below 2**53, floats below 2**24."""
    if bound < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = lambda rows: np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape)
    return np.clip(whole(left) @ whole(right).T, -(2**63), 2**63 - 1).astype(np.int64)


def best_in_bucket(queries: _Matrix, bucket: _Matrix, bars: np.ndarray, k: int) -> list[tuple[int, int, int, int]]:
    """``(query's mark, query's id, id, score)`` of up to k vectors per query that reach its bar.

    Rows of a bucket are in order of falling length.  A vector with a query's own mark is the query itself.
    """
    found, longest = [], float(bucket.lengths.max())
    lengths = np.maximum(queries.lengths, 1e-300)
    slack = 1 - 1e-9  # bars are whole numbers, lengths are rounded
    cosine = np.where(bars > 0, bars / (lengths * max(longest, 1e-300)) * slack, -np.inf)
    by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1)
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    bound = float(lengths.max() * longest * 1.01)
    asking, stored = (queries.single, bucket.single) if bound < 2**24 else (queries.vectors, bucket.vectors)

    def keep(query: int, at: np.ndarray, scores: np.ndarray) -> None:
        valid = (bucket.marks[at] != queries.marks[query]) & (scores >= bars[query])
        at, scores = at[valid], scores[valid]
        if len(at) > k:
            least = np.partition(scores, len(scores) - k)[-k]
            at, scores = at[scores >= least], scores[scores >= least]
        for place in np.lexsort((bucket.ids[at], -scores))[:k]:
            found.append((int(queries.marks[query]), int(queries.ids[query]), int(bucket.ids[at[place]]), int(scores[place])))

    if len(by_length):
        least = np.where(bars > 0, bars / lengths * slack, -np.inf)[by_length].min()
        reach = int(np.searchsorted(-bucket.lengths, -least, side="right")) if np.isfinite(least) else len(bucket.ids)
        for start in range(0, len(by_length), 256):
            some = by_length[start : start + 256]
            products = _products(asking[some], stored[:reach], bound)
            for row in np.flatnonzero((products >= bars[some, None]).any(axis=1)):
                keep(some[row], np.arange(reach), products[row])
    if by_coordinate.any():
        units = bucket.vectors / np.maximum(bucket.lengths, 1e-300)[:, None]
        for query in np.flatnonzero(by_coordinate):
            unit, bar = queries.vectors[query] / lengths[query], cosine[query]
            possible = np.ones(len(bucket.ids), bool)
            # A unit vector this close to the query differs little from it in each coordinate.
            for axis in np.argsort(-np.abs(unit))[:4]:
                room = np.sqrt(max(0.0, (1 - unit[axis] ** 2) * (1 - bar**2))) + 1e-9
                possible &= units[:, axis] * np.sign(unit[axis]) >= abs(unit[axis]) * bar - room
            at = np.flatnonzero(possible)
            if len(at):
                keep(query, at, _products(asking[query : query + 1], stored[at], bound)[0])
    return found


class _Asking:
    """A block of queries with their best products so far and the bars that these set."""

    def __init__(self, row, k: int):
        self.row, self.k = row, k
        self.bars = np.frombuffer(row.bars, np.float64).copy() if row.bars else np.full(len(row.ids) // 8, -np.inf)
        self.best: dict[int, list[tuple[int, int, int]]] = {}

    def meet(self, bucket: _Matrix) -> None:
        queries = _Matrix(self.row.width, self.row.ids, self.row.marks, self.row.vectors)
        raised = set()
        for mark, query, number, score in best_in_bucket(queries, bucket, self.bars, self.k):
            self.best.setdefault(mark, []).append((-score, number, query))
            raised.add(mark)
        for place, mark in enumerate(queries.marks.tolist()):
            if mark in raised:
                self.best[mark] = sorted(self.best[mark])[: self.k]
                if len(self.best[mark]) == self.k:
                    self.bars[place] = max(self.bars[place], float(-self.best[mark][-1][0]))

    def needs(self) -> float:
        """The length below which no vector can pass any of the bars."""
        queries = _Matrix(self.row.width, self.row.ids, self.row.marks, self.row.vectors)
        return float(np.where(self.bars > 0, self.bars / np.maximum(queries.lengths, 1e-300) * (1 - 1e-9), 0).min())

    def found(self) -> list[dict]:
        return [
            {"mark": mark, "query_id": query, "id": number, "score": -score}
            for mark, best in self.best.items() for score, number, query in best
        ]


def _meet(asked: pd.DataFrame, shelf: pd.DataFrame, k: int) -> list[_Asking]:
    """Let blocks of queries meet the buckets of a shelf, those with the longest vectors first."""
    blocks = [_Asking(row, k) for row in asked.itertuples()] if len(shelf) else []
    for row in shelf.sort_values("number").itertuples() if blocks else ():
        bucket = _Matrix(row.width, row.ids, row.marks, row.vectors)
        for block in blocks:
            block.meet(bucket)
    return blocks


def top_products(vectors: DataFrame, queries: str, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 5, scale: float = 256.0) -> DataFrame:
    """For each row where the SQL condition ``queries`` holds, the k other rows with the largest scores.

    Returns ``query_id``, ``rank`` (from 1), the found row's ``id_column`` and ``score``: the inner product of
    the vectors after turning each component x into floor(scale * x).  Ties go to the smaller id.  Null
    vectors, vectors with a null or non-finite component and rows without an id take no part, and vectors of
    different widths do not meet.  Rows that repeat an id are rows of their own.  Scores outside the range of
    a long are cut to it.
    """
    work = Workspace(vectors.sparkSession, "top-products")
    given = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.coalesce(F.expr(queries), F.lit(False)).alias("asks"),
        F.col(f"`{vector_column}`").alias("vector"),
    )
    rows = work.store(given.mapInArrow(_whole_numbers(scale), _ROW), "rows")
    packed = ("id", "mark", "width", "vector")
    by_length = (F.col("length").desc(), F.col("mark"))
    parts = max(1, rows.count() // (4 * BUCKET_ROWS))
    buckets = rows.repartitionByRange(parts, *by_length).sortWithinPartitions(*by_length).select(*packed)
    buckets = work.store(buckets.mapInArrow(_pack_rows(BUCKET_ROWS), _BUCKET), "buckets")
    # One row per bucket, not per vector: the longest vectors of each width are in number 1.
    order = Window.partitionBy("width").orderBy("part", "place")
    numbers = work.store(buckets.select("width", "part", "place", "longest", F.row_number().over(order).alias("number")), "numbers")
    buckets = buckets.drop("longest").join(F.broadcast(numbers.drop("longest")), ["width", "part", "place"]).drop("part", "place")
    asked = work.store(rows.where("asks").select(*packed).mapInArrow(_pack_rows(QUERY_ROWS), _BUCKET).drop("longest"), "asked")
    blocks, last = asked.count(), numbers.agg(F.max("number")).first()[0] or 0

    def teamed(asking: DataFrame, teams: int) -> DataFrame:
        return asking.withColumn("team", F.pmod(F.xxhash64("part", "place"), F.lit(teams)))

    def for_all(shelves: DataFrame, teams: int) -> DataFrame:
        return shelves.withColumn("team", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(teams - 1).cast("long"))))

    def start(asking: pd.DataFrame, shelf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*b.row[1:7], b.bars.tobytes(), b.needs(), b.found()) for b in _meet(asking, shelf, k)],
            columns=["width", "part", "place", "ids", "marks", "vectors", "bars", "needs", "best"],
        )

    def search(asking: pd.DataFrame, shelf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"best": pd.Series([b.found() for b in _meet(asking, shelf, k)], dtype=object)})

    teams = 1 + blocks // 4
    columns = ["width", "part", "place", "ids", "marks", "vectors", "bars"]
    opening = teamed(asked.withColumn("bars", F.lit(None).cast("binary")).select(*columns), teams).groupBy("width", "team")
    longest = for_all(buckets.where("number = 1"), teams).groupBy("width", "team")
    first = work.store(opening.cogroup(longest).applyInPandas(start, _ASKED), "first")

    teams, size = 1 + blocks // TEAM_BLOCKS, min(SHELF_BUCKETS, 1 + last // SHELVES)
    shelf = F.floor((F.col("number") - 2) / size).alias("shelf")
    shelves = numbers.where("number > 1").groupBy("width", shelf).agg(F.max("longest").alias("longest"))
    others = first.join(F.broadcast(shelves), "width").where("needs <= longest").select(*columns, "shelf")
    others = teamed(others, teams).groupBy("width", "shelf", "team")
    remaining = for_all(buckets.where("number > 1").select("*", shelf), teams).groupBy("width", "shelf", "team")
    rest = others.cogroup(remaining).applyInPandas(search, _BEST)
    ranked = Window.partitionBy("mark").orderBy(F.col("score").desc(), "id")
    return (
        first.select("best")
        .unionByName(rest)
        .select(F.inline("best"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products for every vector whose id is divisible by 50, against all others."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
