"""Value repairs: row-local projections that fuse into one codegen stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import contains_ignore_case, halve_space_runs


def mark_missing(df: DataFrame, markers: dict[str, tuple[Column, str]]) -> DataFrame:
    """Replace values matching a predicate by a marker, per column.

    ``markers`` maps a column to ``(predicate, marker)``; other values are
    kept unchanged.
    """
    return df.withColumns(
        {
            c: F.when(F.coalesce(pred, F.lit(False)), F.lit(marker)).otherwise(F.col(c))
            for c, (pred, marker) in markers.items()
        }
    )


def collapse_spaces(df: DataFrame, cols: list[str], passes: int | None = None,
                    trim_between: bool = True) -> DataFrame:
    """Shrink runs of spaces.

    With ``passes=None`` every run collapses to one space.  With a number of
    passes, each pass halves every run (rounding up) and, when
    ``trim_between`` is set, outer spaces are stripped after the first pass,
    reproducing a repair done as repeated single replaces.
    """
    out = {}
    for c in cols:
        v = F.col(c)
        if passes is None:
            v = F.regexp_replace(v, " {2,}", " ")
        else:
            for i in range(passes):
                v = halve_space_runs(v)
                if trim_between and i == 0 and passes > 1:
                    v = F.trim(v)
        out[c] = v
    return df.withColumns(out)


def trim_all(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip leading and trailing ASCII spaces from every (or the given) string column."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    targets = [c for c in (cols or df.columns) if c in string_cols]
    return df.withColumns({c: F.trim(F.col(c)) for c in targets})


def recode_values(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Exact, case-sensitive whole-value mapping; other values stay unchanged.

    The mapping is a literal map expression, so no join or shuffle is needed.
    """
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    v = F.col(col)
    return df.withColumn(col, F.coalesce(F.try_element_at(lookup, v), v))


def impute_with_flag(
    df: DataFrame,
    col: str,
    missing: Column,
    fill: Column,
    parsed: Column,
    flag_col: str,
    imputed_flag: str = "NO",
    original_flag: str = "YES",
) -> DataFrame:
    """Fill missing values and record which values were imputed.

    ``missing`` selects the rows to fill with ``fill``; other rows take
    ``parsed`` (the value converted to its final type).  ``flag_col`` is
    ``imputed_flag`` for filled rows and ``original_flag`` otherwise.
    """
    is_missing = F.coalesce(missing, F.lit(False))
    return df.withColumns(
        {
            col: F.when(is_missing, fill).otherwise(parsed),
            flag_col: F.when(is_missing, F.lit(imputed_flag)).otherwise(F.lit(original_flag)),
        }
    )


def conditional_patch(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Overwrite columns with new values on rows where ``predicate`` holds."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()}
    )


@dataclass(frozen=True)
class TextRewrite:
    """One rewrite rule.

    ``pattern`` is matched as a substring ignoring case.  The action either
    replaces every (case-sensitive) ``find`` by ``replace_with``, or, with
    ``constant`` set, replaces the whole value.
    """

    pattern: str
    find: str | None = None
    replace_with: str | None = None
    constant: str | None = None

    def matches(self, c: Column) -> Column:
        return contains_ignore_case(c, self.pattern)

    def apply(self, c: Column) -> Column:
        if self.constant is not None:
            return F.lit(self.constant)
        return F.replace(c, F.lit(self.find), F.lit(self.replace_with))


def rewrite_text(df: DataFrame, col: str, rules: list[TextRewrite], trim_result: bool = True) -> DataFrame:
    """Apply only the first matching rewrite to each value.

    A value matching no rule is unchanged.  The rewritten value has its outer
    spaces removed when ``trim_result`` is set.
    """
    v = F.col(col)
    expr = None
    for rule in rules:
        out = rule.apply(v)
        if trim_result:
            out = F.trim(out)
        expr = F.when(rule.matches(v), out) if expr is None else expr.when(rule.matches(v), out)
    return df.withColumn(col, expr.otherwise(v) if expr is not None else v)


@dataclass(frozen=True)
class TextPattern:
    """A suspicious-text pattern: substring ignoring case, optional exact exception."""

    pattern: str
    label: str
    except_value: str | None = None

    def matches(self, c: Column) -> Column:
        hit = contains_ignore_case(c, self.pattern)
        if self.except_value is not None:
            hit = hit & (c != F.lit(self.except_value))
        return hit


def label_first_match(c: Column, patterns: list[TextPattern]) -> Column:
    """The label of the first matching pattern, NULL if none matches."""
    expr = None
    for p in patterns:
        expr = F.when(p.matches(c), F.lit(p.label)) if expr is None else expr.when(
            p.matches(c), F.lit(p.label)
        )
    return expr


def classify_text(df: DataFrame, col: str, patterns: list[TextPattern],
                  label_col: str = "status") -> DataFrame:
    """Distinct values with the label of the first pattern they match; others dropped."""
    distinct = df.select(col).distinct()
    labelled = distinct.withColumn(label_col, label_first_match(F.col(col), patterns))
    return labelled.filter(F.col(label_col).isNotNull())


def split_packed_column(df: DataFrame, col: str, sep: str, names: tuple[str, str]) -> DataFrame:
    """Split ``col`` at the first ``sep`` into two columns.

    Text before the first separator goes to ``names[0]`` and everything after
    it to ``names[1]`` (later separators stay there).  Without a separator,
    the first part is ``''`` and the second the whole value.  Nothing is
    trimmed.
    """
    v = F.col(col)
    pos = F.instr(v, sep)
    found = F.coalesce(pos > 0, F.lit(False))
    first = F.when(found, v.substr(F.lit(1), pos - 1)).otherwise(F.lit(""))
    second = F.when(found, v.substr(pos + len(sep), F.length(v))).otherwise(v)
    return df.select(first.alias(names[0]), second.alias(names[1]))
