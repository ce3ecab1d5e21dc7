"""Dependencies and repairs against plain versions, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import dependencies
from ledgerline.plans.consistency import ORDER_RULES


def plain_rules(rows: list[dict], columns: list[str]) -> set[tuple]:
    def measure(determinant, dependent):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[c] for c in determinant)][row[dependent]] += 1
        repeated = [c for c in groups.values() if c.total() > 1]
        return sum(c.total() for c in repeated), sum(c.total() - max(c.values()) for c in repeated)

    found = {}
    for size in (1, 2):
        for determinant in combinations(sorted(columns), size):
            for dependent in set(columns) - set(determinant):
                if size == 2 and any(((c,), dependent) in found for c in determinant):
                    continue
                repeated, violating = measure(determinant, dependent)
                if repeated and 20 * violating <= repeated:
                    found[determinant, dependent] = repeated, violating
    return {(",".join(d), k, *v) for (d, k), v in found.items()}


def test_rows_move_once_for_all_determinants_of_a_column(spark):
    values = spark.range(50).selectExpr("array(id, id % 7, id % 5, id % 3) AS first", "array(-id, id % 7, id % 5, id % 3) AS second", "1L AS rows")
    cases = [((0,), None), ((0, 1), None), ((0, 2), None), ((0, 3), None)]
    grouped = dependencies._grouped(values, {0: [d for d, _ in cases]}, cases, [], [F.sum("rows").alias("n")])
    assert grouped._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["case"], r["count"]) for r in grouped.groupBy("case").count().collect()) == [(n, 50) for n in range(4)]


@pytest.mark.parametrize("few", [0, 10, 20_000])
def test_discovered_rules_match_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(dependencies, "_FEW_VALUES", few)
    draw = random.Random(2)
    rows = []
    for i in range(400):
        a, b = draw.randrange(8), draw.choice([None, "x", "y", ""])
        rows.append({"both": f"{a}{b}", "a": a, "b": b, "near": a % 3 if draw.random() > 0.02 else 9, "sum": f"{a % 2}{b}", "id": i, "free": draw.randrange(3)})
    rows += rows[:30]
    columns = ["sum", "near", "free", "both", "b", "a"]
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "both string, a int, b string, near int, sum string, id int, free int")
    found = dependencies.discover_dependencies(table, columns)
    expected = plain_rules(rows, columns)
    assert {tuple(r) for r in found.collect()} == expected
    assert {(r[0], r[1]) for r in expected} >= {("both", "a"), ("a", "near"), ("a,b", "both"), ("a,b", "sum")}
    assert dependencies.discover_dependencies(table.limit(0), columns).collect() == []


USUAL = {"order_id": "o", "customer_id": "c", "postal_code": "00000", "state": "Ohio", "city": "Bath", "region": "East", "product_name": "pen", "sub_category": "Pens", "category": "Office"}


@pytest.fixture
def lines(spark):
    def made(given: list[dict]):
        rows = [(i, *(USUAL | row).values()) for i, row in enumerate(given)]
        return spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} string" for c in USUAL))

    return made


def test_repairs_worked_by_hand(lines):
    given = lines([
        {}, {}, {"customer_id": "d"},
        {"order_id": "p", "customer_id": "z", "postal_code": "1", "state": "Iowa", "region": "Unknown"},
        {"order_id": "p", "customer_id": "y", "postal_code": "1", "state": "Ohio", "region": "Unknown"},
        {"order_id": "q", "postal_code": "1", "state": "Iowa", "region": "Unknown", "city": "Ames"},
        {"order_id": "r", "region": "Unknown"}, {"order_id": "s", "region": "Unknown"}, {"order_id": "t", "state": None, "region": None},
        {"order_id": "u", "product_name": "ink", "sub_category": "Ink", "category": "Art"},
    ])
    suggestions, repaired = dependencies.suggest_repairs(given, "row_id", ORDER_RULES)
    assert {tuple(r) for r in suggestions.collect()} == {
        (2, "customer_id", "d", "c", 3, 2), (3, "customer_id", "z", "y", 2, 1),
        (4, "state", "Ohio", "Iowa", 3, 2), (5, "city", "Ames", "Bath", 3, 2),
        (6, "region", "Unknown", "East", 6, 4), (7, "region", "Unknown", "East", 6, 4),
    }
    assert dependencies.broken_rules(given, ORDER_RULES) == ORDER_RULES[:4] and dependencies.broken_rules(repaired, ORDER_RULES) == []
    assert dependencies.suggest_repairs(repaired, "row_id", ORDER_RULES)[0].collect() == []


def test_random_lines_end_consistent(lines):
    draw = random.Random(8)
    given = lines([{c: draw.choice(["Unknown", "a", "b", "c", "00000"]) for c in USUAL} for _ in range(120)])
    _, repaired = dependencies.suggest_repairs(given, "row_id", ORDER_RULES)
    assert dependencies.broken_rules(repaired, ORDER_RULES) == [] and repaired.count() == 120


def test_rules_that_undo_each_other_are_refused(lines):
    with pytest.raises(ValueError):
        dependencies.suggest_repairs(lines([{}]), "row_id", [ORDER_RULES[3], ORDER_RULES[1]])
