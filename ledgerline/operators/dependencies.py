"""Rules by which some columns of a table determine others: finding them, and repairing what breaks them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_lookup
from ledgerline.sources.tables import materialize

_RULES = "determinant array<int>, dependent int, repeated_rows long, violating_rows long"
#: Bits of a value's hash by which rows are told apart before values are counted.
_BITS = 3
#: Determinants with at most so many values are counted where the rows are, before anything moves.
_FEW_VALUES = 20_000


def _homes(values: DataFrame, determinants: list[tuple[int, ...]]) -> dict[int | None, list[tuple[int, ...]]]:
    """The determinants by the column whose values bring their rows together; None for those with few values."""
    columns = sorted({i for determinant in determinants for i in determinant})
    sizes = values.agg(*(F.approx_count_distinct(F.col("first")[i]).alias(str(i)) for i in columns)).first()
    homes: dict[int | None, list[tuple[int, ...]]] = {}
    for determinant in determinants:
        most = max(determinant, key=lambda i: sizes[str(i)])
        few = prod(sizes[str(i)] for i in determinant) <= _FEW_VALUES
        homes.setdefault(None if few else most, []).append(determinant)
    return homes


def _grouped(values: DataFrame, homes: dict, cases: list[tuple[tuple[int, ...], int | None]], by: list[str], sums: list[Column]) -> DataFrame:
    """``sums`` for each case and value of its determinant, and for each value of its dependent if ``by`` has that.

    Rows move once for each home column and not for each determinant: all determinants with that column are
    grouped where its values lie together.  A key has 128 bits or more, so that no two determinants are taken for one.
    """
    parts = []
    for home, determinants in homes.items():
        own = [(number, d, k) for number, (d, k) in enumerate(cases) if d in determinants]
        if not own:
            continue
        of = lambda name, d: F.xxhash64(*(F.col(name)[i] for i in d))
        rows = values.withColumns({"home": F.lit(0).cast("long"), "home_too": F.lit(0).cast("long")})
        if home is not None:
            rows = values.withColumns({"home": F.col("first")[home], "home_too": F.col("second")[home]}).drop("second").repartition("home")
        listed = F.array(*(
            F.struct(
                F.lit(number).alias("case"), of("first", d).alias("a"),
                (of("second", d) if home is None else F.lit(0).cast("long")).alias("b"),
                (F.lit(None).cast("long") if k is None else F.col("first")[k]).alias("value"),
            )
            for number, d, k in own
        ))
        parts.append(rows.select("home", "home_too", "rows", "first", F.inline(listed)).groupBy("home", "home_too", "case", "a", "b", *by).agg(*sums))
    return reduce(DataFrame.unionByName, parts)


def _possible(values: DataFrame, rules: list[tuple[tuple[int, ...], int]], most_violating: float) -> list[tuple[tuple[int, ...], int]]:
    """The rules that a quick bound on their violations does not rule out.

    Split the rows of a determinant by one bit of the dependent's hash.  The most frequent value lies on one side,
    so all rows of the other side violate the rule, and at least as many as the smaller side has.  These sums
    need one row for each determinant, however many dependents there are.
    """
    if not rules:
        return []
    determinants = sorted({determinant for determinant, _ in rules})
    dependents = sorted({dependent for _, dependent in rules})
    bits = [(k, bit) for k in dependents for bit in range(_BITS)]
    side = lambda k, bit: F.sum(F.when(F.shiftright(F.col("first")[k], bit).bitwiseAND(1) == 1, F.col("rows")).otherwise(0))
    sums = [F.sum("rows").alias("n"), *(side(k, bit).alias(f"s{k}_{bit}") for k, bit in bits)]
    groups = _grouped(values, _homes(values, determinants), [(d, None) for d in determinants], [], sums)
    smaller = lambda k: F.greatest(*(F.least(f"s{k}_{bit}", F.col("n") - F.col(f"s{k}_{bit}")) for bit in range(_BITS)))
    bounds = groups.where("n > 1").groupBy("case").agg(F.sum("n").alias("n"), *(F.sum(smaller(k)).alias(f"v{k}") for k in dependents))
    found = {determinants[r["case"]]: r for r in bounds.collect()}  # one for each determinant
    return [(d, k) for d, k in rules if d in found and found[d][f"v{k}"] <= most_violating * found[d]["n"]]


def _measured(values: DataFrame, rules: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """How many rows repeat a determinant, and how many to leave out for the rule to hold, for each rule."""
    spark = values.sparkSession
    if not rules:
        return spark.createDataFrame([], _RULES)
    homes = _homes(values, sorted({determinant for determinant, _ in rules}))
    counts = _grouped(values, homes, rules, ["value"], [F.sum("rows").alias("rows")])
    groups = counts.groupBy("home", "home_too", "case", "a", "b").agg(F.sum("rows").alias("rows"), F.max("rows").alias("agreeing"))
    totals = groups.where("rows > 1").groupBy("case").agg(
        F.sum("rows").alias("repeated_rows"), F.sum(F.col("rows") - F.col("agreeing")).alias("violating_rows")
    )
    found = [(list(rules[r.case][0]), rules[r.case][1], r.repeated_rows, r.violating_rows) for r in totals.collect()]  # one for each rule
    return spark.createDataFrame(found, _RULES)


def discover_dependencies(df: DataFrame, columns: list[str], most_violating: float = 0.05) -> DataFrame:
    """``(determinant, dependent, repeated_rows, violating_rows)`` for the rules that hold, at least nearly.

    A determinant is one column or two, its names joined by a comma in alphabetical order.  ``repeated_rows``
    counts the rows whose determinant occurs more than once, ``violating_rows`` the fewest rows to leave out so
    that it always comes with one dependent value.  A rule holds if some rows repeat and at most the share
    ``most_violating`` of them violate it.  Two columns are only tried where neither alone determines the
    dependent.  NULL is a value like any other.

    The search goes level by level: rules of one column first, which rule out many pairs.  Only rules that a
    quick bound leaves possible are counted exactly.
    """
    names, spark = sorted(columns), df.sparkSession
    hashes = lambda seed: F.array(*(F.xxhash64(F.lit(seed), F.col(c).isNull(), F.col(c)) for c in names))
    values = df.groupBy(hashes(1).alias("first"), hashes(2).alias("second")).agg(F.count(F.lit(1)).alias("rows"))
    values = materialize(values, spark, "values")
    numbers = range(len(names))
    holds = (F.col("repeated_rows") > 0) & (F.col("violating_rows") <= F.col("repeated_rows") * most_violating)
    measured = lambda rules: _measured(values, _possible(values, rules, most_violating)).where(holds)
    single = measured([((i,), k) for i in numbers for k in numbers if i != k])
    found = {(r.determinant[0], r.dependent) for r in single.collect()}
    pairs = [
        ((i, j), k) for i, j in combinations(numbers, 2) for k in numbers
        if k not in (i, j) and (i, k) not in found and (j, k) not in found
    ]
    named = F.array(*map(F.lit, names))
    return single.unionByName(measured(pairs)).select(
        F.array_join(F.transform("determinant", lambda i: named[i]), ",").alias("determinant"),
        named[F.col("dependent")].alias("dependent"), "repeated_rows", "violating_rows",
    )


@dataclass(frozen=True)
class Dependency:
    """``determinant`` fixes ``dependent``.

    Rows whose determinant is ``missing`` follow no rule, and the dependent value ``unknown`` is right only
    where no other occurs.
    """

    determinant: str
    dependent: str
    missing: str | None = None
    unknown: str | None = None


def _prevailing(df: DataFrame, rule: Dependency) -> DataFrame:
    """The right value of each determinant that occurs with several, with the rows it has and that agree."""
    key, value = F.col(rule.determinant), F.col(rule.dependent)
    usable = key.isNotNull() & value.isNotNull()
    if rule.missing is not None:
        usable = usable & (key != rule.missing)
    known = F.lit(True) if rule.unknown is None else value != rule.unknown
    counts = df.where(usable).groupBy(key, value).agg(F.count(F.lit(1)).alias("__agreeing"))
    # The most rows first, then the smallest value; max_by would leave ties open.
    order = F.struct((~known).alias("is_unknown"), (-F.col("__agreeing")).alias("fewer"), value.alias("value"))
    return (
        counts.groupBy(key)
        .agg(F.min(order).alias("__best"), F.sum("__agreeing").alias("__group"), F.count(F.lit(1)).alias("__values"))
        .where("__values > 1")
        .select(key, F.col("__best.value").alias("__right"), (-F.col("__best.fewer")).alias("__agreeing"), "__group")
    )


def suggest_repairs(df: DataFrame, id_column: str, rules: list[Dependency]) -> tuple[DataFrame, DataFrame]:
    """The value changes that make all ``rules`` hold, and the rows with these changes made.

    Rules apply in order, each to the values that the earlier ones left, and each to a dependent column of its
    own that no earlier rule reads.  Of the rows with one determinant, the value on most rows is right; ties go
    to the smallest.  NULL determines nothing and is not replaced.

    The suggestions hold the id, ``column_name``, ``old_value``, ``new_value``, ``group_rows`` (rows with the
    determinant) and ``agreeing_rows`` (those that had the new value).
    """
    columns = df.columns
    for number, rule in enumerate(rules):
        if rule.dependent in {r.dependent for r in rules[:number]} | {r.determinant for r in rules[:number]}:
            raise ValueError(f"{rule.dependent} would change after an earlier rule used it")
    changes: list[Column] = []
    for rule in rules:
        right = _prevailing(df, rule)
        df = join_lookup(df, right, [rule.determinant], "left", salt_source=F.xxhash64(id_column))
        old, new = F.col(rule.dependent), F.col("__right")
        change = F.when(old != new, F.struct(
            F.lit(rule.dependent).alias("column_name"), old.alias("old_value"), new.alias("new_value"),
            F.col("__group").alias("group_rows"), F.col("__agreeing").alias("agreeing_rows"),
        ))
        kept = f"__change{len(changes)}"
        df = df.withColumn(kept, change).withColumn(rule.dependent, F.when(old != new, new).otherwise(old))
        df = df.drop("__right", "__group", "__agreeing")
        changes.append(F.col(kept))
    made = F.filter(F.array(*changes), lambda c: c.isNotNull())
    return df.select(id_column, F.inline(made)), df.select(*columns)


def broken_rules(df: DataFrame, rules: list[Dependency]) -> list[Dependency]:
    """The rules that some rows still break."""
    return [rule for rule in rules if not _prevailing(df, rule).isEmpty()]
