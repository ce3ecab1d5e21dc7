"""How much the sources of a language differ in the words they use.

Every source gives each common term of its language a share of its words.  Two sources are compared term by term,
which would take a pass over the vocabulary for each pair.  Instead the vocabulary is put in an order that brings
terms with equal counts together.  The counts of a source then form long runs; where a run of one source overlaps
a run of another, all terms have the same two shares, and one product stands for the whole overlap.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import Workspace

#: Terms of all sources that a task counts before it passes them on.
HELD_TERMS = 400_000
#: Counts (terms times sources) that a task puts into runs at a time.
BLOCK_COUNTS = 4_000_000
#: Counts of a term, those of the largest sources first, by which terms are dealt to tasks.
RANGE_COUNTS = 3
#: A share of 1.
WHOLE = 1_000_000_000

#: Terms are runs of letters and non-ASCII characters, with A-Z in lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class _Language:
    """The sources of a language, those with most documents first, and their words among the kept terms."""

    name: str
    sources: list[str]
    words: np.ndarray
    terms: int = 0


def _count_terms(numbers: dict[tuple[str, str], tuple[int, int]], held_terms: int):
    """A function from ``(lang, source, text)`` rows to the counts of each term and the documents holding it."""

    def counted(counts: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            held = holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.int32()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                    pa.array([source] * len(terms), pa.int32()), pa.array(list(terms.values()), pa.int64()),
                    pa.array([held[term] for term in terms], pa.int64()),
                ],
                ["lang", "term", "source", "count", "docs"],
            )

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = numbers[lang.as_py(), source.as_py()]
                terms = text.as_py().encode("utf-8", "surrogatepass").translate(_FOLD).split()
                counts[group].update(terms)
                holders[group].update(set(terms))
            if sum(map(len, counts.values())) > held_terms:
                yield from counted(counts, holders)
                counts.clear()
                holders.clear()
        yield from counted(counts, holders)

    return of_batches


def shares(counts: np.ndarray, words: int, terms: int) -> np.ndarray:
    """``1 + floor(WHOLE (count + 2) / (words + 2 terms))``, exact for up to 9 * 10**15 words."""
    total = words + 2 * terms
    share, rest = np.divmod(counts + 2, total)
    for _ in range(3):  # three digits at a time stay within 64 bits
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def overlap_sums(runs: list[tuple[np.ndarray, np.ndarray]], end: int) -> Iterator[tuple[int, int, int]]:
    """``(a, b, value)`` for each two columns, given as the starts and shares of their runs over ``end`` terms.

    The value sums ``(p - q)**2 / (p + q)``, rounded down, over all terms.
    """
    for a, (starts, p) in enumerate(runs):
        for b in range(a + 1, len(runs)):
            others, q = runs[b]
            cuts = np.union1d(starts, others)
            own = p[np.searchsorted(starts, cuts, "right") - 1]
            other = q[np.searchsorted(others, cuts, "right") - 1]
            lengths = np.diff(cuts, append=end)
            yield a, b, int(((own - other) ** 2 // (own + other)) @ lengths)


def _compare(languages: list[_Language], block_counts: int):
    """A function from sorted ``(lang, counts, terms)`` rows to the summed differences of all pairs of sources."""

    def compared(language: _Language, rows: list[tuple[list[dict], int]]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(language.sources), len(rows)), np.int64)
        for place, (present, _) in enumerate(rows):
            for cell in present:
                counts[cell["source"], place] = cell["count"]
        ends = np.cumsum([terms for _, terms in rows])
        runs = []
        for own, words in zip(counts, language.words.tolist()):
            first = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
            runs.append((np.where(first, ends[first - 1], 0), shares(own[first], words, language.terms)))
        found = list(overlap_sums(runs, int(ends[-1])))
        names = language.sources
        for at in range(0, len(found), 10_000):
            part = found[at : at + 10_000]
            yield pa.RecordBatch.from_pydict({
                "lang": [language.name] * 2 * len(part),
                "source": [names[a] for a, _, _ in part] + [names[b] for _, b, _ in part],
                "item": [names[b] for _, b, _ in part] + [names[a] for a, _, _ in part],
                "value": [value for _, _, value in part] * 2,
            })

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = -1, []
        for batch in batches:
            for lang, present, terms in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (lang != number or len(rows) * len(languages[number].sources) >= block_counts):
                    yield from compared(languages[number], rows)
                    rows = []
                number = lang
                rows.append((present, terms))
        if rows:
            yield from compared(languages[number], rows)

    return of_batches


def _share(count: Column, words: Column, terms: Column) -> Column:
    """``shares`` as a column."""
    wide = lambda c: c.cast("decimal(28,0)")
    return F.call_function("div", wide(count + 2) * WHOLE, wide(words + 2 * terms)) + 1


def _range_key() -> tuple[Column, ...]:
    """What keeps terms with like counts together between tasks.

    Spark collects a sample of these values, so they must not grow with the number of sources.
    """
    return F.col("lang"), F.slice("counts", 1, RANGE_COUNTS), F.xxhash64("counts")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def compare_sources(
    docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", least_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """How each source differs from the other sources of its language, and by which terms it stands out.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for every
    other source of the language (``item``), with the difference summed over all terms that at least
    ``least_docs`` of its documents hold.  Part ``term`` has the ``top_terms`` terms that set the source apart
    from its whole language by being more frequent.  Each part is ranked from 1 by falling value, then by item.

    A term has the share ``p = 1 + floor(10**9 (count + 2) / (N + 2 V))`` of a source with N words among the V
    kept terms; shares p and q differ by ``floor((p - q)**2 / (p + q))``.  Null counts as an empty text,
    language or source.  Sources without terms take part with equal shares for all terms; without any kept term
    all differences are 0.  Repeated rows count again.  An empty table gives no rows.

    The list of sources is held by the driver and each worker.  It cannot outgrow them where the result, with
    the square of its length in rows, can still be stored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "source-audit")
    texts = docs.select(*(
        F.coalesce(F.col(f"`{column}`"), F.lit("")).alias(name)
        for name, column in (("lang", lang_column), ("source", source_column), ("text", text_column))
    ))
    found = sorted(texts.groupBy("lang", "source").count().collect(), key=lambda r: (r.lang, -r["count"], r.source))
    languages = [_Language(name, [r.source for r in found if r.lang == name], np.zeros(0)) for name in sorted({r.lang for r in found})]
    numbers = {(l.name, source): (i, j) for i, l in enumerate(languages) for j, source in enumerate(l.sources)}

    parts = texts.mapInArrow(_count_terms(numbers, HELD_TERMS), "lang int, term string, source int, count long, docs long")
    # Both groupings use this distribution.  A term has one row for each source and task in it.
    counts = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = work.store(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("counts"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "kept",
    )
    cells = kept.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["count"]).alias("in_lang"), F.inline("counts"))
    words = {(r.lang, r.source): r.words for r in cells.groupBy("lang", "source").agg(F.sum("count").alias("words")).collect()}
    terms = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    for i, language in enumerate(languages):
        language.words = np.array([words.get((i, j), 0) for j in range(len(language.sources))], np.int64)
        language.terms = terms.get(i, 0)

    # Terms with the same counts in all sources are one row from here on.
    alike = kept.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms"))
    in_order = alike.repartitionByRange(*_range_key()).sortWithinPartitions("lang", "counts")
    sums = in_order.mapInArrow(_compare(languages, BLOCK_COUNTS), "lang string, source string, item string, value long")

    groups = spark.createDataFrame(
        [(i, l.name, j, source, int(l.words[j]), int(l.words.sum()), l.terms) for i, l in enumerate(languages) for j, source in enumerate(l.sources)],
        "lang_number int, lang string, source_number int, source string, words long, lang_words long, terms long",
    )
    others = groups.select("lang", F.col("source").alias("item"))
    none = groups.select("lang", "source").join(others, "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = none.unionByName(sums).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    named = cells.withColumnsRenamed({"lang": "lang_number", "source": "source_number"}).join(groups, ["lang_number", "source_number"])
    p, q = _share(F.col("count"), F.col("words"), F.col("terms")), _share(F.col("in_lang"), F.col("lang_words"), F.col("terms"))
    standing_out = (
        named.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        _ranked(pairs).withColumn("part", F.lit("pair")).select(*columns)
        .unionByName(_ranked(standing_out).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    )


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differences between all sources of the documents, language by language."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
