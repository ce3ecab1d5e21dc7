"""Percentile bounds and outlier flags per group.

The bound of a group is the value at a 1-based rank of the group's values
sorted ascending with NULLs first: P01 at rank floor(n / 100) and P99 at
floor(99 n / 100), where n counts NULLs too.  A rank of 0, or a NULL at the
rank, gives a NULL bound.

Exact selection without a window over a whole group
---------------------------------------------------
A window partitioned by group puts each group in one task; with few groups
(sub-categories) that caps parallelism at the number of groups.  Instead:

1. One partial aggregate per (group, metric) gives n, the NULL count and an
   approximate quantile sketch (``percentile_approx``) on a fine grid.
2. For each target rank, the sketch brackets a narrow value band.  A second
   partial aggregate counts the values outside the bands and keeps apart only
   the distinct values inside them, so hardly any value is shuffled.
3. The distinct values of a band are ranked with a window over the band only,
   and the value whose cumulative rank covers the target is the exact bound.

Counting shows whether a band holds its target and has at most ``band_limit``
distinct values.  If one does not, all non-NULL values are collapsed into
(value, count) pairs and the bands are corrected in rounds: a wide band is
narrowed to the bucket of an exact equal-width histogram that holds the target,
and one that misses its target is widened back, so results are always exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_lookup
from ledgerline.sources.tables import materialize

GRID = 1000
ACCURACY = 10_000
MARGIN_STEPS = 2
DEFAULT_BAND_LIMIT = 1_000_000

_BOUNDS = (("p01", 1), ("p99", 99))


def population_long(df: DataFrame, keys: list[str], id_col: str, metrics: dict[str, Column]) -> DataFrame:
    """Unpivot rows into (keys..., id, metric, value) with double values."""
    entries = [
        F.struct(F.lit(m).alias("metric"), expr.cast("double").alias("value"))
        for m, expr in metrics.items()
    ]
    return df.select(*keys, id_col, F.inline(F.array(*entries)))


def _targets(stats: DataFrame) -> DataFrame:
    """One row per (keys, metric, bound) with the rank among non-NULL values."""
    rows = []
    for name, pct in _BOUNDS:
        t = F.expr(f"(n * {pct}) div 100")
        rows.append(
            F.struct(
                F.lit(name).alias("bound"),
                t.alias("target"),
                (t - F.col("nulls")).alias("k"),
            )
        )
    return stats.select("*", F.inline(F.array(*rows)))


def percentile_bounds_window(long: DataFrame, keys: list[str]) -> DataFrame:
    """Plain implementation with one window per (keys, metric).

    Simple and exact, but each group is sorted in a single task; use
    :func:`percentile_bounds` for large groups.
    """
    w = Window.partitionBy(*keys, "metric")
    ranked = long.withColumn("__n", F.count(F.lit(1)).over(w)).withColumn(
        "__r", F.row_number().over(w.orderBy(F.col("value").asc_nulls_first()))
    )
    lo = F.expr("__n div 100")
    hi = F.expr("(__n * 99) div 100")
    return ranked.groupBy(*keys, "metric").agg(
        F.max("__n").cast("bigint").alias("n"),
        F.max(F.when(F.col("__r") == lo, F.col("value"))).alias("p01"),
        F.max(F.when(F.col("__r") == hi, F.col("value"))).alias("p99"),
    )


def _band_from_sketch(qs: Column, local_rank: Column, count: Column) -> tuple[Column, Column]:
    f = F.try_divide(local_rank.cast("double"), count.cast("double"))
    j = F.floor(f * GRID).cast("int")
    lo_i = F.greatest(j - MARGIN_STEPS, F.lit(0))
    hi_i = F.least(j + MARGIN_STEPS + 1, F.lit(GRID))
    return F.element_at(qs, lo_i + 1), F.element_at(qs, hi_i + 1)


def value_counts(long: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., metric, value, c): non-NULL values with their multiplicity.

    A partial aggregate, so a value repeated on a large share of the rows
    is combined map-side; every refinement round reads this table instead
    of the rows.
    """
    return long.filter(F.col("value").isNotNull()).groupBy(*keys, "metric", "value").agg(
        F.count(F.lit(1)).alias("c")
    )


def _with_bands(counts: DataFrame, bands: DataFrame, group: list[str]) -> DataFrame:
    """Pair every value of a group with the group's stored bands; a large group is split by value."""
    return join_lookup(counts, bands, group, "inner", salt_source=F.xxhash64("value"), is_stored=True)


def _in_band() -> Column:
    lo_ok = F.col("lo").isNull() | (F.col("value") >= F.col("lo"))
    hi_ok = F.col("hi").isNull() | (F.col("value") <= F.col("hi"))
    return lo_ok & hi_ok


def _counts_near_bands(long: DataFrame, bands: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., metric, value, under_<bound>..., c): non-NULL values counted, those outside all bands as NULL.

    ``under_<bound>`` says whether the values lie below that bound's band.  A group has one row for each
    distinct value inside a band and a few for all others, so its rows are combined before the shuffle.
    """
    gm = keys + ["metric"]
    edges = bands.groupBy(*gm).agg(*(
        F.max(F.when(F.col("bound") == b, F.col(edge))).alias(f"{edge}_{b}") for b, _ in _BOUNDS for edge in ("lo", "hi")
    ))
    value = F.col("value")
    near = reduce(lambda a, b: a | b, [F.coalesce(value.between(F.col(f"lo_{b}"), F.col(f"hi_{b}")), F.lit(False)) for b, _ in _BOUNDS])
    placed = join_lookup(long.filter(value.isNotNull()), edges, gm, "inner", salt_source=F.xxhash64("value"))
    return placed.groupBy(
        *gm, F.when(near, value).alias("value"),
        *(F.coalesce(value < F.col(f"lo_{b}"), F.lit(False)).alias(f"under_{b}") for b, _ in _BOUNDS),
    ).agg(F.count(F.lit(1)).alias("c"))


def percentile_bounds(
    long: DataFrame,
    keys: list[str],
    band_limit: int = DEFAULT_BAND_LIMIT,
    max_rounds: int = 16,
) -> DataFrame:
    """Exact floor-rank P01 and P99 per (keys, metric), without whole-group windows.

    ``long`` is (keys..., metric, value) as built by :func:`population_long`.
    Returns (keys..., metric, n, p01, p99).

    Each target rank is searched in a value band from a quantile sketch of the
    group.  If the band misses its rank or holds more than ``band_limit``
    distinct values, :func:`_rounds_of_bands` corrects it.
    """
    spark = long.sparkSession
    gm = keys + ["metric"]
    grid = [i / GRID for i in range(GRID + 1)]
    stats = materialize(
        long.groupBy(*gm).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.percentile_approx("value", grid, ACCURACY).alias("qs"),
        ),
        spark,
        "percentile-stats",
    )
    targets = _targets(stats.select(*gm, "n", "nulls")).filter((F.col("target") > 0) & (F.col("k") > 0))
    lo, hi = _band_from_sketch(F.col("qs"), F.col("k"), F.col("n") - F.col("nulls"))
    bands = materialize(
        targets.join(stats.select(*gm, "n", "nulls", "qs"), gm + ["n", "nulls"]).select(
            *gm, "bound", "k", lo.alias("lo"), hi.alias("hi")
        ),
        spark,
        "percentile-bands",
    )
    counts = materialize(_counts_near_bands(long, bands, keys), spark, "percentile-values")
    under = reduce(lambda a, b: a | b, [(F.col("bound") == b) & F.col(f"under_{b}") for b, _ in _BOUNDS])
    inside = F.coalesce(F.col("value").between(F.col("lo"), F.col("hi")), F.lit(False))
    measured = materialize(
        counts.join(bands, gm).groupBy(*gm, "bound", "k", "lo", "hi").agg(
            F.coalesce(F.sum(F.when(under, F.col("c"))), F.lit(0)).alias("below"),
            F.coalesce(F.sum(F.when(inside, F.col("c"))), F.lit(0)).alias("inside"),
            F.count_if(inside).alias("distinct_inside"),
        ),
        spark,
        "percentile-measure",
    )
    found = (F.col("below") < F.col("k")) & (F.col("k") <= F.col("below") + F.col("inside"))
    if measured.filter(~found | (F.col("distinct_inside") > band_limit)).limit(1).count() == 0:
        final_bands = measured.select(*gm, "bound", "k", "lo", "hi", "below")
        counts = counts.filter(F.col("value").isNotNull()).select(*gm, "value", "c")
    else:
        counts = value_counts(long, keys)
        counts, final_bands = _rounds_of_bands(counts, stats, targets, gm, band_limit, max_rounds)
    final_bands = materialize(final_bands, spark, "percentile-final")
    in_band = _with_bands(counts, final_bands, gm).filter(_in_band())
    w = Window.partitionBy(*gm, "bound").orderBy("value")
    ranked = in_band.withColumn(
        "cum", F.col("below") + F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    chosen = (
        ranked.filter(F.col("cum") >= F.col("k"))
        .groupBy(*gm, "bound")
        .agg(F.min(F.struct("cum", "value"))["value"].alias("value"))
    )
    picked = chosen.groupBy(*gm).pivot("bound", [b for b, _ in _BOUNDS]).agg(F.first("value"))
    return stats.select(*gm, F.col("n").cast("bigint").alias("n")).join(picked, gm, "left").select(
        *gm, "n", F.col("p01").cast("double").alias("p01"), F.col("p99").cast("double").alias("p99")
    )


def _rounds_of_bands(counts: DataFrame, stats: DataFrame, targets: DataFrame, gm: list[str],
                     band_limit: int, max_rounds: int) -> tuple[DataFrame, DataFrame]:
    """``(counts, bands)``: the value counts and, for each target rank, a band that holds it.

    Every round counts, exactly, the values below a band and the distinct values
    inside it; a band with more than ``band_limit`` distinct values is narrowed
    to the one bucket of an equal-width histogram that holds the target rank (the
    bucket's own smallest and largest values become the new band, so no value is
    lost to rounding).
    """
    spark = counts.sparkSession
    nonnull = F.col("n") - F.col("nulls")
    lo0, hi0 = _band_from_sketch(F.col("qs"), F.col("k"), nonnull)
    big = nonnull > band_limit
    bands = targets.join(stats.select(*gm, "qs"), gm).select(
        *gm, "bound", "k",
        F.when(big, lo0).alias("lo"),
        F.when(big, hi0).alias("hi"),
        F.lit(None).cast("double").alias("prev_lo"),
        F.lit(None).cast("double").alias("prev_hi"),
    )
    band_cols = [*gm, "bound", "k", "lo", "hi", "prev_lo", "prev_hi"]

    converged = False
    if stats.filter(nonnull > band_limit).limit(1).count() == 0:
        # Every group has at most band_limit values: rank each whole range directly.
        bands = bands.withColumn("below", F.lit(0).cast("bigint"))
        converged = True
        max_rounds = 0
    else:
        # Several rounds read the value counts: store them once.
        counts = materialize(counts, spark, "percentile-values")
    for _ in range(max_rounds):
        bands = materialize(bands.select(*band_cols), spark, "percentile-bands")
        joined = _with_bands(counts, bands, gm)
        below_lo = F.col("lo").isNotNull() & (F.col("value") < F.col("lo"))
        inside = _in_band()
        measured = joined.groupBy(*gm, "bound").agg(
            F.sum(F.when(below_lo, F.col("c"))).alias("below"),
            F.sum(F.when(inside, F.col("c"))).alias("inside"),
            F.count_if(inside).alias("distinct_inside"),
        )
        checked = materialize(
            bands.join(measured, gm + ["bound"], "left").select(
                *band_cols,
                F.coalesce(F.col("below"), F.lit(0)).alias("below"),
                F.coalesce(F.col("inside"), F.lit(0)).alias("inside"),
                F.coalesce(F.col("distinct_inside"), F.lit(0)).alias("distinct_inside"),
            ),
            spark,
            "percentile-measure",
        )
        covered = (F.col("below") < F.col("k")) & (F.col("k") <= F.col("below") + F.col("inside"))
        wide = covered & (F.col("distinct_inside") > band_limit)
        if checked.filter(~covered | wide).limit(1).count() == 0:
            bands = checked
            converged = True
            break
        bands = _next_bands(counts, checked, covered, wide, gm, band_cols)

    if converged:
        final_bands = bands.select(*gm, "bound", "k", "lo", "hi", "below")
    else:
        # Rounds exhausted: rank the whole value range, which is always exact.
        final_bands = bands.select(
            *gm, "bound", "k", F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("below"),
        )
    return counts, final_bands


HISTOGRAM_BUCKETS = 1000


def _next_bands(counts: DataFrame, checked: DataFrame, covered: Column, wide: Column,
                gm: list[str], band_cols: list[str]) -> DataFrame:
    """Narrow each wide band to the histogram bucket holding its target; widen missed ones.

    A band that does not hold its target (only possible for a sketch
    bracket) falls back to the previous band.  Settled bands stay as they are.
    """
    spark = counts.sparkSession
    to_split = materialize(checked.filter(wide), spark, "percentile-split")
    joined = _with_bands(counts, to_split, gm).filter(_in_band())
    edges = joined.groupBy(*gm, "bound").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    measured = materialize(to_split.join(edges, gm + ["bound"]), spark, "percentile-edges")
    located = _with_bands(counts, measured, gm).filter(_in_band())
    share = F.coalesce(F.try_divide(F.col("value") - F.col("vmin"), F.col("vmax") - F.col("vmin")), F.lit(0.0))
    bucket = F.least(F.floor(share * HISTOGRAM_BUCKETS), F.lit(HISTOGRAM_BUCKETS - 1)).cast("int")
    hist = located.groupBy(*gm, "bound", "k", "below", bucket.alias("b")).agg(
        F.sum("c").alias("rows"), F.min("value").alias("b_lo"), F.max("value").alias("b_hi")
    )
    w = Window.partitionBy(*gm, "bound").orderBy("b")
    cum = F.col("below") + F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0))
    chosen = (
        hist.withColumn("cum", cum)
        .filter(F.col("cum") >= F.col("k"))
        .groupBy(*gm, "bound")
        .agg(F.min(F.struct("b", "b_lo", "b_hi")).alias("pick"))
        .select(*gm, "bound", F.col("pick.b_lo").alias("new_lo"), F.col("pick.b_hi").alias("new_hi"))
    )
    merged = checked.join(chosen, gm + ["bound"], "left")
    return merged.select(
        *gm, "bound", "k",
        F.when(~covered, F.col("prev_lo")).when(wide, F.col("new_lo")).otherwise(F.col("lo")).alias("lo"),
        F.when(~covered, F.col("prev_hi")).when(wide, F.col("new_hi")).otherwise(F.col("hi")).alias("hi"),
        F.when(~covered, F.lit(None).cast("double")).otherwise(F.col("lo")).alias("prev_lo"),
        F.when(~covered, F.lit(None).cast("double")).otherwise(F.col("hi")).alias("prev_hi"),
    )


def approx_percentile_bounds(long: DataFrame, keys: list[str], rank_error: float = 0.001) -> DataFrame:
    """P01 and P99 per (keys, metric) within ``rank_error * n`` ranks, one pass.

    The target rank counts NULLs first, so the percentage asked of the
    sketch differs per group; the sketch is evaluated on a grid finer than
    the allowed error and the grid point nearest the group's own target is
    taken.
    """
    steps = int(round(4 / rank_error))
    accuracy = int(round(4 / rank_error))
    grid = [i / steps for i in range(steps + 1)]
    stats = long.groupBy(*keys, "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.percentile_approx("value", grid, accuracy).alias("qs"),
    )
    nonnull = F.col("n") - F.col("nulls")
    out = []
    for name, pct in _BOUNDS:
        t = F.expr(f"(n * {pct}) div 100")
        k = t - F.col("nulls")
        idx = F.round(F.try_divide(k.cast("double") - 0.5, nonnull.cast("double")) * steps).cast("int")
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(steps))
        out.append(F.when((t > 0) & (k > 0), F.element_at("qs", idx + 1)).alias(name))
    return stats.select(*keys, "metric", F.col("n").cast("bigint").alias("n"), *out)


def flag_outliers(long: DataFrame, bounds: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One (id, metric, flag) row per population row and metric.

    ``bounds`` should be stored (see ``materialize``): its size is checked
    before it is broadcast, and without a broadcast large groups are split by id.

    'LOW_OUTLIER <metric>' strictly below p01, 'HIGH_OUTLIER <metric>'
    strictly above p99, else 'OK' (NULL value or bound included).
    """
    joined = join_lookup(long, bounds.select(*keys, "metric", "p01", "p99"), keys + ["metric"], "left",
                         salt_source=F.xxhash64(id_col), is_stored=True)
    return joined.select(id_col, "metric", _flag(F.col("value"), F.col("p01"), F.col("p99"), F.col("metric")).alias("flag"))


def _flag(v: Column, p01: Column, p99: Column, metric: Column) -> Column:
    return (
        F.when(v < p01, F.concat(F.lit("LOW_OUTLIER "), metric))
        .when(v > p99, F.concat(F.lit("HIGH_OUTLIER "), metric))
        .otherwise(F.lit("OK"))
    )


def wide_bounds(bounds: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """One row per group with p01_<metric> and p99_<metric> columns."""
    aggs = []
    for m in metrics:
        aggs += [
            F.max(F.when(F.col("metric") == m, F.col("p01"))).alias(f"p01_{m}"),
            F.max(F.when(F.col("metric") == m, F.col("p99"))).alias(f"p99_{m}"),
        ]
    return bounds.groupBy(*keys).agg(*aggs)


def outlier_label(
    df: DataFrame,
    bounds: DataFrame,
    keys: list[str],
    metrics: dict[str, Column],
    in_population: Column,
    salt_source: Column | None = None,
    label_col: str = "flag_percentiles",
) -> DataFrame:
    """Fold the per-metric flags of each row into one label, row-locally.

    The label is 'OK' when every flag is OK (rows outside the population
    included), otherwise the flags in metric order joined by ',' with '-'
    for a passing metric.  The small per-group bounds are broadcast, so the rows
    stay where they are.  In a session without broadcasts, ``salt_source``
    spreads the rows of a large group over several tasks.
    """
    names = list(metrics)
    wide = wide_bounds(bounds, keys, names)
    joined = join_lookup(df, wide, keys, "left", salt_source=salt_source)
    slots, outside = [], []
    for m, expr in metrics.items():
        v, p01, p99 = expr.cast("double"), F.col(f"p01_{m}"), F.col(f"p99_{m}")
        flag = _flag(v, p01, p99, F.lit(m))
        slots.append(F.when(flag == "OK", F.lit("-")).otherwise(flag))
        outside.append(F.coalesce((v < p01) | (v > p99), F.lit(False)))
    # Numbers decide; texts are built for the few outliers only.
    is_outlier = F.coalesce(in_population, F.lit(False)) & reduce(lambda a, b: a | b, outside)
    label = F.when(is_outlier, F.concat_ws(",", *slots)).otherwise(F.lit("OK"))
    return joined.withColumn(label_col, label).select(*df.columns, label_col)
