"""Business rules, name rewrites and BI views on a few made-up order lines with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerline.operators import checks, gaps, relations, repair
from ledgerline.operators.audit import AUDIT_COLUMNS
from ledgerline.operators.contract import Contract, flag_violations
from ledgerline.plans import clean_reports, landing_reports, retail
from ledgerline.plans.jobs import CLEAN_COLUMNS, VALIDATED_COLUMNS, new_run, pipeline_removals, validate_stage
from ledgerline.sources.audit_store import AUDIT_SCHEMA, append_audit, read_audit_log
from ledgerline.sources.tables import new_run_dir


def _lines(spark, rows):
    """Validated order lines: ordinary values, overridden by ``rows``."""
    usual = {
        "order_id": "CA-2016-100001", "order_date": date(2016, 2, 3), "ship_date": date(2016, 2, 5), "ship_mode": "First Class",
        "customer_id": "AB-10001", "country": "United States", "state": "Texas", "city": "Austin", "postal_code": "73301",
        "region": "Central", "product_id": "OFF-PA-10000001", "category": "Office Supplies", "sub_category": "Paper",
        "product_name": "Plain paper", "sales": Decimal("10.00"), "quantity": 2, "discount": Decimal("0.00"),
        "profit": Decimal("2.50"), "discount_flag": "YES", "canonical_id": "P", "product_id_std": "P", "flag_percentiles": "OK",
    }
    types = {"row_id": "long", "order_date": "date", "ship_date": "date", "sales": "decimal(10,2)", "quantity": "int", "discount": "decimal(4,2)", "profit": "decimal(10,2)"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in VALIDATED_COLUMNS)
    return spark.createDataFrame([tuple((usual | {"row_id": i} | row)[c] for c in VALIDATED_COLUMNS) for i, row in enumerate(rows)], schema)


def test_invalid_lines_are_dropped(spark):
    lines = _lines(spark, [{}, {"quantity": 0}, {"sales": Decimal("0.00")}, {"profit": Decimal("10.01")}, {"profit": Decimal("-10.01")}, {"discount": Decimal("1.50")}])
    kept, removed = checks.drop_invalid(lines, retail.business_rules())
    assert sorted(r.row_id for r in kept.collect()) == [0, 5]
    assert sorted(r.row_id for r in removed.collect()) == [1, 2, 3, 4]


def test_first_matching_rewrite_wins(spark):
    rules = retail.NAME_REWRITES
    names = [f"x {rule.pattern.upper()} y" for rule in rules] + ["nothing to change here", None]
    table = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "row_id long, product_name string")
    found = {r.row_id: r.product_name for r in repair.rewrite_text(table, "product_name", rules).collect()}
    for i, name in enumerate(names[:-2]):
        rule = next(r for r in rules if r.pattern.lower() in name.lower())
        assert found[i] == (rule.constant if rule.constant is not None else name.replace(rule.find, rule.replace_with).strip(" "))
    assert (found[len(names) - 2], found[len(names) - 1]) == (names[-2], None)


def test_identity_repairs_resolve_conflicts(spark):
    pairs = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "1"), ("c", "3"), (None, "3"), ("d", None)]
    lines = _lines(spark, [{"product_name": name, "product_id": number} for name, number in pairs])
    found = {(r.stage, r.rule): (r.violating_values, r.violating_rows) for r in clean_reports.identity_conflicts(lines).collect()}
    assert found == {
        ("original", "name_ids"): (1, 3), ("original", "id_names"): (1, 3), ("canonical", "name_ids"): (0, 0),
        ("canonical", "id_names"): (1, 4), ("standard", "name_ids"): (0, 0), ("standard", "id_names"): (0, 0),
    }
    assert clean_reports.identity_conflicts(lines.limit(0)).count() == 6


def test_profile_before_and_after_repairs(spark):
    usual = dict.fromkeys(retail.ORDER_COLUMNS, "1") | {"order_date": "02/30/2015", "ship_date": "01/02/2015"}
    rows = [usual | {"region": "--", "discount": "", "product_name": "a   b  c "}, usual | {"city": " ", "product_name": "a  b"}]
    landing = spark.createDataFrame([tuple(row[c] for c in retail.ORDER_COLUMNS) for row in rows], ", ".join(f"{c} string" for c in retail.ORDER_COLUMNS))
    found = {r[0]: tuple(r)[1:] for r in landing_reports.profile_repairs(landing).collect()}
    assert len(found) == 19
    assert found["order_date"] == (0, 2, 0, 0, 0, 0, 0, 0)
    assert found["region"] == (0, 0, 0, 0, 0, 0, 1, 0)
    assert found["discount"] == (0, 0, 1, 0, 0, 0, 0, 0)
    assert found["city"] == (0, 0, 1, 1, 0, 0, 0, 0)
    assert found["product_name"] == (0, 0, 0, 0, 2, 1, 0, 0)


def test_audit_log_keeps_empty_table_names(spark):
    """Made-up records of a table with an empty name, and of none, come back as they were and only once."""
    rows = [(i, None, i, "a", "r", "s", table, size, None) for i, (table, size) in enumerate([("", 5), (None, 5), ("orders", None), ("orders", 7)])]
    records = spark.createDataFrame(rows, AUDIT_SCHEMA)
    path = new_run_dir(spark, "log")
    for _ in range(2):
        append_audit(spark, records, path)
    assert {tuple(r) for r in read_audit_log(spark, path).select(*AUDIT_COLUMNS).collect()} == set(rows)
    assert read_audit_log(spark, path).count() == len(rows)


def test_numbers_too_large_are_held_back(spark):
    usual = dict.fromkeys(retail.ORDER_COLUMNS, "1") | {"order_id": "CA-2016-100001", "customer_id": "AB-10001", "product_id": "OFF-PA-10000001"}
    rows = [usual, usual | {"sales": "123456789.50"}, usual | {"quantity": "3000000000"}, usual | {"sales": "n/a"}]
    landing = spark.createDataFrame([tuple(row[c] for c in retail.ORDER_COLUMNS) for row in rows], ", ".join(f"{c} string" for c in retail.ORDER_COLUMNS))
    typed = retail.conform(landing)
    assert [(r.sales, r.quantity) for r in typed.collect()] == [(1, 1), (None, 1), (1, None), (0, 1)]
    contract = Contract(required=retail.clean_contract().required)
    assert [len(r.failed_rules) for r in flag_violations(typed, contract).collect()] == [0, 1, 1, 0]


def test_unmatched_values_treat_empty_text_as_a_value(spark):
    orders = spark.createDataFrame([("", "Bath"), ("Ohio", ""), (None, None), ("ohio", "Bath")], "state string, city string")
    places = spark.createDataFrame([("", "Bath "), ("Ohio", None)], "state string, city string")
    found = relations.unmatched_values(orders, places, [("state", "state", "state"), ("city", "city", "city")])
    assert sorted(map(tuple, found.collect())) == [("city", ""), ("city", "Bath"), ("state", "ohio")]


def test_malformed_ids_are_no_ids(spark):
    ids = spark.createDataFrame([("3",), ("x7",), ("",), (None,), ("3",)], "row_id string")
    assert [r.id for r in gaps.distinct_ids(ids, "row_id").collect()] == [3]


def test_invalid_lines_by_label(spark):
    lines = _lines(spark, [{}, {"quantity": 0}, {"quantity": -1, "discount": Decimal("-0.10")}, {"discount": Decimal("1.50")}, {"profit": Decimal("-10.01")}])
    found = checks.invalid_summary(lines, retail.business_rules(), retail.OK_LABEL).collect()
    assert {tuple(r) for r in found} == {("Data OK", 1), ("INVALID quantity <= 0", 2), ("INVALID discount < 0", 1), ("INVALID profit < -sales", 1)}


def test_date_and_postal_segments(spark, tmp_path):
    lines = _lines(spark, [{}, {"order_date": date(2017, 2, 3), "ship_date": None, "postal_code": "73302"}])
    lines.write.parquet(f"{tmp_path}/orders_clean_snapshot.parquet")
    found = {tuple(r) for r in clean_reports.date_postal_segments(spark, str(tmp_path)).collect()}
    assert {r for r in found if r[0] == "order_date" and r[-1] in ("2016", "2017")} and len([r for r in found if r[0] == "postal_code"]) == 6


def test_validation_identifies_products_and_drops_invalid_lines(spark):
    """Two names share the id A, so each gets its own; the id counts include the line that is dropped."""
    given = [("pen", "A", {}), ("pen", "A", {"quantity": 0}), ("pen", "B", {}), ("ink", "A", {"city": "San Diego", "postal_code": "92024"}), ("pad", "C", {})]
    lines = _lines(spark, [{"product_name": name, "product_id": number} | other for name, number, other in given]).select(*CLEAN_COLUMNS)
    run = new_run(spark, "validation")
    validated, removed = validate_stage(spark, lines, run)
    found = {r.row_id: (r.canonical_id, r.product_id_std, r.city) for r in validated.collect()}
    assert found == {0: ("A", "A_2", "Austin"), 2: ("A", "A_2", "Austin"), 3: ("A", "A_1", "Encinitas"), 4: ("C", "C", "Austin")}
    assert [r.row_id for r in removed.collect()] == [1]
    logged = {(r.attribute, r.row_id) for r in read_audit_log(spark, run.audit_log).collect()}
    assert {("sales, profit", 1), ("postal_code", 3), ("canonical_id, product_name", 3)} <= logged


def test_every_removed_line_has_its_reason(spark, small_dir):
    removals = {(r.stage, r.reason) for r in pipeline_removals(spark, small_dir).collect()}
    assert {stage for stage, _ in removals} <= {"quarantined", "duplicate", "invalid"} and all(reason for _, reason in removals)
    assert {reason for stage, reason in removals if stage == "duplicate"} <= {"duplicate row"}
