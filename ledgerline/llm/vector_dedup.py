"""Near-duplicate vectors by cosine, found with an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of codes form a grid of cells.  A vector
lives in the cell of its two nearest codes and looks for partners in the nearest cells, in the order of their
distance.  How many cells it visits is learned from near-duplicates that some vectors have in the whole table,
so that the visits reach a wanted share of them.  Whatever is found is verified with the exact cosine.

Equal vectors are collapsed first and take part as one vector with a count, so copies are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.sources.tables import Workspace

#: Vectors of a cell that meet in one task; larger cells are compared part by part.
PART_ROWS = 2048
#: Vectors whose near-duplicates are looked up in the whole table, to learn how many cells must be visited.
PROBES = 5000
#: Rows that are compared with all of them at a time.
BLOCK_ROWS = 512
#: Cells of different widths are numbered apart by this.
_GRID_CELLS = 1 << 44


def codebook(half: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """At most ``codes`` different centres of ``half`` by k-means, started from evenly spaced rows."""
    centres = half[np.linspace(0, len(half) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        step = max(1, 2**24 // codes)
        nearest = np.concatenate([_distances(half[at : at + step], centres).argmin(axis=1) for at in range(0, len(half), step)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        counts = np.bincount(nearest, minlength=codes)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centres.round(12), axis=0)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def nearest_cells(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of each vector, the nearest first.

    A cell of the i-th nearest code of one half and the j-th of the other has i * j - 1 cells that are no
    farther, so only cells whose product is at most ``visits`` are put in order.
    """
    middle, (left, right) = units.shape[1] // 2, map(len, books)
    visits = min(visits, left * right)
    i, j = np.array([(i, j) for i in range(min(left, visits)) for j in range(min(right, visits // (i + 1)))]).T
    step, found = max(1, 2**22 // max(len(i), left, right)), [np.zeros((0, visits), np.int64)]
    for start in range(0, len(units), step):
        rows, sums, cells = units[start : start + step], 0, 0
        for half, book, place in ((rows[:, :middle], books[0], i), (rows[:, middle:], books[1], j)):
            distance = _distances(half, book)
            codes = np.argsort(distance, axis=1, kind="stable")
            sums = sums + np.take_along_axis(distance, codes, axis=1)[:, place]
            cells = cells * len(book) + codes[:, place]
        found.append(np.take_along_axis(cells, np.argsort(sums, axis=1, kind="stable")[:, :visits], axis=1))
    return np.concatenate(found)


def _ranks(units: np.ndarray, partners: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many cells each vector must visit to come to the cell where its partner lives."""
    step = max(1, 2**23 // max(map(len, books)))
    if len(units) > step:
        return np.concatenate([_ranks(units[at : at + step], partners[at : at + step], books) for at in range(0, len(units), step)])
    middle, sides = units.shape[1] // 2, []
    for half, other, book in ((units[:, :middle], partners[:, :middle], books[0]), (units[:, middle:], partners[:, middle:], books[1])):
        distance = _distances(half, book)
        home = _distances(other, book).argmin(axis=1)
        sides.append((distance, np.take_along_axis(distance, home[:, None], axis=1)[:, 0]))
    (left, to_left), (right, to_right) = sides
    right, limit = np.sort(right, axis=1), (to_left + to_right)[:, None] - left - 1e-12
    return np.array([1 + int(np.searchsorted(row, most).sum()) for row, most in zip(right, limit)], np.int64)


def _partners(vectors: DataFrame, probes: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each probe that has near-duplicates in the whole table: their number, and one drawn at random.

    Every task compares its rows with all probes, block by block, and returns at most one row for each probe.
    """
    marks, units = probes["mark"].to_numpy(), _matrix(probes["unit"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, draws, chosen, rng = np.zeros(len(marks), np.int64), np.full(len(marks), np.inf), np.zeros_like(units), None
        for batch in batches:
            all_marks, all_rows = batch["mark"].to_numpy(), _matrix(batch["unit"].to_pylist())
            rng = rng or np.random.default_rng(int(all_marks[0]))
            mixed = rng.permutation(len(all_rows))
            for start in range(0, len(mixed), BLOCK_ROWS):
                block = mixed[start : start + BLOCK_ROWS]
                linked = (all_rows[block] @ units.T >= cosine) & (all_marks[block][:, None] != marks)
                count = linked.sum(axis=0)
                hit = np.flatnonzero(count)
                # The least of such draws falls on each block in proportion to its number of partners.
                draw = rng.exponential(size=len(hit)) / count[hit]
                links[hit] += count[hit]
                better = draw < draws[hit]
                hit, draw = hit[better], draw[better]
                draws[hit], chosen[hit] = draw, all_rows[block[linked[:, hit].argmax(axis=0)]]
        hit = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hit), pa.array(links[hit]), pa.array(draws[hit]), pa.array([row.tobytes() for row in chosen[hit]], pa.binary())], ["probe", "links", "draw", "unit"]
        )

    found = vectors.select("mark", "unit").mapInArrow(of_task, "probe long, links long, draw double, unit binary")
    rows = found.groupBy("probe").agg(F.sum("links").alias("links"), F.min_by("unit", "draw").alias("unit")).collect()
    return pd.DataFrame(rows, columns=["probe", "links", "unit"])


def _made_up_partners(units: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector another one that has just the wanted cosine with it, in a random direction."""
    aside = np.random.default_rng(0).normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return cosine * units + max(0.0, 1 - cosine**2) ** 0.5 * aside


def _visits_for(vectors: DataFrame, probes: pd.DataFrame, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """The fewest visits that find the wanted share of the probes' near-duplicates from both sides.

    The share is reached among all links and also among the probes, so that a large group does not hide the
    rest.  Where too few probes have near-duplicates to tell, made-up ones that are just near enough join them.
    """
    units, found = _matrix(probes["unit"]), _partners(vectors, probes, cosine)
    links = np.repeat(found["links"].to_numpy(np.float64), 2)
    ranks = np.zeros(0, np.int64)
    if len(found):
        own, other = units[found["probe"].to_numpy()], _matrix(found["unit"])
        ranks = np.column_stack([_ranks(own, other, books), _ranks(other, own, books)]).ravel()
    needed = [2]
    if len(found):
        order = np.argsort(ranks, kind="stable")
        share = np.cumsum(links[order]) / links.sum()
        needed += [ranks[order][min(np.searchsorted(share, recall), len(order) - 1)], np.quantile(ranks, recall, method="higher")]
    if len(found) * (1 - recall) < 1:
        ranks = np.concatenate([ranks, _ranks(units, _made_up_partners(units, cosine), books)])
        needed.append(np.quantile(ranks, recall, method="higher"))
    return int(max(needed))


def _matrix(units: Iterable[bytes]) -> np.ndarray:
    """Vectors of one width, stored as bytes, as the rows of a matrix."""
    units = list(units)
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _compare(cosine: float):
    """A function that links the residents of a part of a cell with the visitors of another part."""

    def of_part(rows: pd.DataFrame) -> pd.DataFrame:
        own, other = rows[rows["resident"]], rows[~rows["resident"]]
        units = [np.frombuffer(b"".join(side["unit"]), np.float64).reshape(len(side), -1) for side in (own, other)]
        counts: dict[int, int] = {}
        edges: list[tuple[int, int]] = []
        if len(own) and len(other):
            linked = units[0] @ units[1].T >= cosine
            marks, their_marks = own["mark"].to_numpy(), other["mark"].to_numpy()
            copies, their_copies = own["copies"].to_numpy(np.float64), other["copies"].to_numpy(np.float64)
            cell, their_home = int(own["cell"].iloc[0]), other["home"].to_numpy()
            # Two vectors of this cell meet twice here, once on either side; others may meet in both their cells.
            linked &= (their_home != cell)[None, :] | (marks[:, None] < their_marks[None, :])
            visited = np.array(own["cells"].tolist(), np.int64)
            for foreign in np.unique(their_home[(their_home < cell) & linked.any(axis=0)]):
                linked[np.ix_((visited == foreign).any(axis=1), their_home == foreign)] = False
            for names, totals in ((marks, linked @ their_copies), (their_marks, copies @ linked)):
                for mark, total in zip(names[totals > 0].tolist(), totals[totals > 0].tolist()):
                    counts[mark] = counts.get(mark, 0) + int(total)
            edges = _spanning(linked, marks, their_marks)
        return pd.DataFrame(
            [(mark, total, None) for mark, total in counts.items()] + [(a, 0, b) for a, b in edges], columns=["mark", "links", "partner"]
        ).astype({"mark": "int64", "links": "int64", "partner": "Int64"})

    return of_part


def _spanning(linked: np.ndarray, marks: np.ndarray, their_marks: np.ndarray) -> list[tuple[int, int]]:
    """A few pairs that connect the same vectors as all links do: at most one for each vector."""
    free, edges = linked.any(axis=1), []
    unseen = linked.any(axis=0)
    while free.any():
        start = int(free.argmax())
        front = np.array([start])
        free[start] = False
        while len(front):
            reached = np.flatnonzero(linked[front].any(axis=0) & unseen)
            unseen[reached] = False
            edges += [(int(marks[start]), int(their_marks[j])) for j in reached]
            front = np.flatnonzero(linked[:, reached].any(axis=1) & free)
            free[front] = False
            edges += [(int(marks[start]), int(marks[i])) for i in front]
    return edges


def _fit_grid(
    vectors: DataFrame, count: int, cosine: float, recall: float, sample_rows: int, cell_rows: int
) -> tuple[tuple[np.ndarray, np.ndarray], int] | None:
    """The two codebooks for ``count`` vectors of one width and the number of cells to visit.

    None stands for a grid of one cell, which needs neither.
    """
    codes = round((count / cell_rows) ** 0.5)
    if codes <= 1:
        return None
    share = min(1.0, max(sample_rows, 8 * codes) / count)
    drawn = vectors.where(F.pmod(F.xxhash64("digest"), F.lit(10**12)) < int(10**12 * share)).select("mark", "unit").orderBy("digest").toPandas()
    if drawn.empty:
        return None
    sample = _matrix(drawn["unit"])
    middle, codes = sample.shape[1] // 2, min(len(sample), codes)
    books = codebook(sample[:, :middle], codes), codebook(sample[:, middle:], codes)
    return books, _visits_for(vectors, drawn[:PROBES], books, cosine, recall)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 20_000,
    cell_rows: int = 64,
) -> DataFrame:
    """Count each vector's near-duplicates and name its group.

    Returns ``id_column``, ``n_links`` (other vectors found with at least this cosine), ``component_id`` (the
    smallest id reachable through links) and ``kept`` (whether that is the vector's own id).  Vectors that are
    null or zero, or hold a null or non-finite component, link with nothing.  Vectors of different widths never
    link; each width has an index of its own.  Rows that repeat an id are vectors of their own.

    Codebooks are fitted on about ``sample_rows`` vectors of each width, chosen by a hash, or on eight for each code
    where that is more; the codes grow with the square root of the vectors.  Some of the sample are compared with all vectors, and every vector visits as many cells as finding ``recall`` of their near-duplicates takes.
    Every vector is indexed, in cells of about ``cell_rows``.  A cell of any size is compared in parts.
    """
    work = Workspace(vectors.sparkSession, "vector-groups")
    given = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch["vector"].to_pylist():
                unit = np.array(vector, np.float64) if vector and None not in vector else np.zeros(1)
                unit = unit / np.abs(unit).max() if np.isfinite(unit).all() and unit.any() else np.zeros(1)
                units.append((unit / np.linalg.norm(unit)).tobytes() if unit.any() else None)
            digests = [unit and hashlib.blake2b(unit, digest_size=16).digest() for unit in units]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.binary()), pa.array(units, pa.binary())], ["id", "digest", "unit"])

    kind = given.schema["id"].dataType.simpleString()
    rows = work.store(given.mapInArrow(normalise, f"id {kind}, digest binary, unit binary"), "units")
    distinct = rows.where("unit is not null").groupBy("digest", "unit").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    usable = work.store(distinct.withColumn("mark", F.monotonically_increasing_id()), "distinct")
    alone = rows.where("unit is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    width = F.octet_length("unit")
    grids = {
        size: (number, _fit_grid(usable.where(width == size), count, cosine, recall, sample_rows, cell_rows))
        for number, (size, count) in enumerate(usable.groupBy(width).count().orderBy(width).collect())
    }
    if not grids:
        return _named(alone, id_column)

    def find_cells(units: pa.Array) -> pa.Array:
        units, found = units.to_pylist(), [[]] * len(units)
        sizes = np.array([len(unit) for unit in units], np.int64)
        for size in np.unique(sizes).tolist():
            places, (number, grid) = np.flatnonzero(sizes == size).tolist(), grids[size]
            cells = nearest_cells(_matrix(units[place] for place in places), *grid) if grid else np.zeros((len(places), 1), np.int64)
            for place, visited in zip(places, (cells + number * _GRID_CELLS).tolist()):
                found[place] = visited
        return pa.array(found, pa.list_(pa.int64()))

    indexed = work.store(
        usable.select("mark", "copies", "unit", F.arrow_udf(find_cells, "array<bigint>")("unit").alias("cells")).withColumn(
            "home", F.element_at("cells", 1)
        ),
        "indexed",
    )
    part = F.pmod(F.xxhash64("mark"), F.col("parts"))
    residents = indexed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / PART_ROWS).alias("own_parts"))
    visiting = indexed.select("mark", "copies", "unit", "home", F.explode("cells").alias("cell"))
    visitors = visiting.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).alias("other_parts"))
    sizes = work.store(residents.join(visitors, "cell"), "sizes")
    # Every part of the residents meets every part of the visitors, each pair of parts in one group.
    own = (
        indexed.select("mark", "copies", "unit", "home", "cells", F.col("home").alias("cell"))
        .join(sizes, "cell")
        .withColumn("parts", F.col("own_parts"))
        .select("cell", part.alias("a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)).alias("b"), "mark", "copies", "unit", "home", "cells", F.lit(True).alias("resident"))
    )
    other = (
        visiting.join(sizes, "cell")
        .withColumn("parts", F.col("other_parts"))
        .select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("own_parts") - 1)).alias("a"), part.alias("b"), "mark", "copies", "unit", "home", F.lit(None).cast("array<bigint>").alias("cells"), F.lit(False).alias("resident"))
    )
    found = work.store(
        own.unionByName(other).groupBy("cell", "a", "b").applyInPandas(_compare(cosine), "mark long, links long, partner long"), "links"
    )
    links = found.where("partner is null").groupBy("mark").agg(F.sum("links").alias("n_links"))
    members = connected_components(found.where("partner is not null").select("mark", "partner"), Workspace(vectors.sparkSession, "vector-links"))
    least = usable.select(F.col("mark").alias("node"), "least_id")
    names = members.join(least, "node").groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = members.join(names, "component").select(F.col("node").alias("mark"), "component_id")
    answers = (
        usable.join(links, "mark", "left")
        .join(groups, "mark", "left")
        .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least_id").alias("component_id"))
    )
    return _named(rows.where("unit is not null").select("id", "digest").join(answers, "digest").drop("digest").unionByName(alone), id_column)


def _named(found: DataFrame, id_column: str) -> DataFrame:
    return found.select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
