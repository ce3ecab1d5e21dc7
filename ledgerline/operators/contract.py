"""Declarative table contracts: admit a load or quarantine its violations.

Plain Parquet tables have no CHECK or UNIQUE constraints, so a contract is
checked as an operator: each row gets the sorted list of rules it breaks.
Uniqueness is an aggregate over the key, attached back with a size-checked
broadcast or salted join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_lookup
from ledgerline.sources.tables import materialize


class ContractViolation(ValueError):
    """Raised when a load breaks its contract and quarantining was not asked for."""


@dataclass(frozen=True)
class Contract:
    """Constraints of a stage table.

    ``unique`` names the key columns (rule ``<first key>_unique``);
    ``required`` columns must be non-NULL (rule ``required_missing``);
    ``lengths`` fixes text lengths (rule ``<col>_length``);
    ``non_negative`` columns must be >= 0 (rule ``<col>_negative``);
    ``checks`` adds named predicates that flag a violation when true.
    A NULL never breaks a length, sign or extra check.
    """

    unique: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    lengths: dict[str, int] = field(default_factory=dict)
    non_negative: list[str] = field(default_factory=list)
    checks: dict[str, Column] = field(default_factory=dict)

    def row_rules(self) -> dict[str, Column]:
        rules: dict[str, Column] = {}
        for c, n in self.lengths.items():
            rules[f"{c}_length"] = F.length(F.col(c)) != n
        if self.required:
            missing = F.lit(False)
            for c in self.required:
                missing = missing | F.col(c).isNull()
            rules["required_missing"] = missing
        for c in self.non_negative:
            rules[f"{c}_negative"] = F.col(c) < 0
        rules.update(self.checks)
        return rules


def breaks_row_rules(contract: Contract) -> Column:
    """Whether a row breaks any row rule of ``contract``; never NULL."""
    return reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in contract.row_rules().values()], F.lit(False))


def _names_of(rules: dict[str, Column]) -> Column:
    hits = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules.items()])
    return F.array_sort(F.filter(hits, lambda x: x.isNotNull()))


def failed_row_rules(contract: Contract) -> Column:
    """The sorted names of the row rules that a row breaks, NULL if it breaks none."""
    return F.when(breaks_row_rules(contract), _names_of(contract.row_rules()))


def flag_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """``df`` plus ``failed_rules``: the sorted names of the rules each row breaks."""
    rules = contract.row_rules()
    frame = df
    if contract.unique:
        name = f"{contract.unique[0]}_unique"
        repeated = (
            df.groupBy(*contract.unique)
            .agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1)
            .select(*contract.unique, F.lit(True).alias("__repeated"))
        )
        # Copies of a line may agree in every column, so a key with many rows is split by their position.
        frame = join_lookup(df, repeated, contract.unique, "left", salt_source=F.monotonically_increasing_id())
        rules[name] = F.coalesce(F.col("__repeated"), F.lit(False))
    return frame.select(*df.columns, _names_of(rules).alias("failed_rules"))


def contract_violations(df: DataFrame, contract: Contract, id_col: str) -> DataFrame:
    """Every row breaking a rule, with ``failed_rules`` sorted in binary order."""
    flagged = flag_violations(df, contract)
    return flagged.filter(F.size("failed_rules") > 0).select(id_col, "failed_rules")


def enforce_contract(df: DataFrame, contract: Contract, id_col: str,
                     on_fail: str = "raise") -> tuple[DataFrame, DataFrame]:
    """Check ``df`` against ``contract``; return ``(accepted, violations)``.

    With ``on_fail='raise'`` any violation raises :class:`ContractViolation`
    and nothing is admitted.  With ``on_fail='quarantine'`` the violating
    rows are returned separately and the rest is admitted.
    """
    if on_fail not in ("raise", "quarantine"):
        raise ValueError("on_fail must be 'raise' or 'quarantine'")
    flagged = materialize(flag_violations(df, contract), df.sparkSession, "contract-check")
    broken = F.size("failed_rules") > 0
    violations = flagged.filter(broken).select(id_col, "failed_rules")
    if on_fail == "raise" and violations.limit(1).count() > 0:
        raise ContractViolation("load breaks its contract; inspect contract_violations()")
    return flagged.filter(~broken).drop("failed_rules"), violations
