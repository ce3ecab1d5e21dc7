"""The cleaning and validation stages keep their books: rows in equal rows kept plus rows
removed, and every removed line has an audit record."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators import dedup
from ledgerline.plans import audit_reports, jobs, retail
from ledgerline.sources.audit_store import read_audit_log
from ledgerline.sources.tables import materialize
from tests.conftest import data_root


def test_every_removed_line_is_logged_and_counts_add_up(spark):
    data = os.path.join(data_root(), "odd")
    run = jobs.new_run(spark, "test-run")
    landing = retail.landing(spark, data)
    clean = jobs.clean_stage(spark, landing, run)
    validated, removed = jobs.validate_stage(spark, clean, run)
    sizes = {r["stage"]: r["row_count"] for r in jobs.stage_sizes(run).collect()}

    assert sizes["raw"] == landing.count()
    held = run.stages[[n for n, _ in run.stages].index("quarantined")][1].select("row_id")
    assert sizes["raw"] == sizes["quarantined"] + sizes["duplicates_removed"] + sizes["deduplicated"]
    assert sizes["clean"] == sizes["deduplicated"]
    assert sizes["clean"] == sizes["invalid_removed"] + sizes["validated"]

    log = spark.read.parquet(run.audit_log)
    logged = log.select("row_id", "attribute", "reason")
    dup_ids = run.stages[[n for n, _ in run.stages].index("duplicates_removed")][1].select("row_id")
    assert dup_ids.join(logged.filter(F.col("attribute") == "ALL"), "row_id", "left_anti").count() == 0
    assert removed.select("row_id").join(
        logged.filter(F.col("attribute") == "sales, profit"), "row_id", "left_anti"
    ).count() == 0
    held_logged = logged.filter(F.col("reason").startswith("breaks "))
    assert held_logged.count() == sizes["quarantined"]
    assert held.filter("row_id IS NOT NULL").join(held_logged, "row_id", "left_anti").count() == 0
    assert validated.select("product_name", "product_id_std").distinct().groupBy("product_id_std").count().filter(
        "count > 1"
    ).count() == 0


def test_repairs_after_deduplication_are_logged_in_one_pass(spark, monkeypatch):
    line = {c: "x" for c in retail.ORDER_COLUMNS} | {
        "row_id": "1", "order_id": "US-2017-000001", "customer_id": "AB-12345", "product_id": "OFF-BI-10000001",
        "order_date": "01/05/2017", "ship_date": "01/06/2017", "postal_code": "10001", "sales": "10", "quantity": "1",
        "profit": "1", "category": "Tech", "region": "", "discount": "", "product_name": "Chair w/o Arms",
    }
    passes = []
    capture = jobs.audit_capture
    monkeypatch.setattr(jobs, "audit_capture", lambda df, rules, *rest: passes.append({r.step for r in rules}) or capture(df, rules, *rest))
    run = jobs.new_run(spark, "one-pass")
    jobs.clean_stage(spark, spark.createDataFrame([tuple(line.values())], list(line)), run)
    assert [p for p in passes if p & set(range(7, 16))] == [set(range(7, 16))]
    logged = {r["reason"] for r in read_audit_log(spark, run.audit_log).collect()}
    assert logged == {"BLANK", "region is blank", "category synonym", "category Tech", "discount imputed",
                      "region unknown", "spelling variant"}


def test_cleaning_keeps_no_second_copy_of_the_order_lines(spark, monkeypatch):
    """Besides the snapshots, only the few lines that may be duplicates are stored with all their columns."""
    wide = []

    def noted(df, spark, name):
        stored = materialize(df, spark, name)
        if set(retail.ORDER_COLUMNS) <= set(df.columns):
            wide.append(stored.count())
        return stored

    for module in (jobs, dedup):
        monkeypatch.setattr(module, "materialize", noted)
    line = {c: "x" for c in retail.ORDER_COLUMNS} | {
        "order_id": "US-2017-000001", "customer_id": "AB-12345", "product_id": "OFF-BI-10000001",
        "order_date": "01/05/2017", "ship_date": "01/06/2017", "postal_code": "10001", "quantity": "1", "profit": "1",
    }
    # Made-up lines: 100 differ in their sales, one comes again as it is, and one under another id.
    rows = [line | {"row_id": str(i), "sales": str(i)} for i in range(1, 101)]
    rows += [rows[6], rows[7] | {"row_id": "900"}]
    run = jobs.new_run(spark, "narrow")
    clean = jobs.clean_stage(spark, spark.createDataFrame([tuple(r.values()) for r in rows], list(rows[0])), run)
    assert sorted(r["row_id"] for r in clean.select("row_id").collect()) == list(range(1, 101))
    removed = dict(run.stages)["duplicates_removed"]
    assert sorted(r["row_id"] for r in removed.select("row_id").collect()) == [7, 900]
    assert wide and max(wide) <= 4


def test_runs_on_csv_extracts_share_one_audit_log(spark, tmp_path):
    from ledgerline.__main__ import main

    headers = {column: header for header, column in retail.CSV_HEADERS.items()}
    lines = retail.landing(spark, os.path.join(data_root(), "odd"))
    # Made up for the test: a line break inside a quoted name.
    lines = lines.withColumn("product_name", F.concat(F.col("product_name"), F.lit("\nrefill")))
    named = lines.select(*(F.col(c).alias(headers[c]) for c in retail.ORDER_COLUMNS))
    log = str(tmp_path / "log")
    for number, part in enumerate(named.randomSplit([0.5, 0.5], seed=1)):
        path = str(tmp_path / f"extract-{number}")
        part.write.option("header", True).option("escape", '"').option("emptyValue", "").csv(path)
        assert main(["--csv", path, "--audit-log", log]) == 0
        stored = read_audit_log(spark, log)
        assert stored.select("logged_at").distinct().count() >= number + 1
    card = audit_reports.scorecard(stored).collect()
    assert sum(r.record_count for r in card) == stored.select("log_id").distinct().count()
    assert stored.where("source_table = 'clean_orders'").select("total_rows").distinct().count() >= 2


def test_a_run_keeps_three_snapshots_and_no_temporary_tables(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    jobs.end_to_end_kpi(spark, os.path.join(data_root(), "sf0.001"))
    (made,) = set(os.listdir(root)) - before
    assert sorted(os.listdir(f"{root}/{made}/snapshots")) == ["clean_orders", "raw_orders", "validated_orders"]


def test_results_do_not_depend_on_ansi_mode(spark):
    from ledgerline.plans import clean_reports, landing_reports
    from tests.oracle import assert_same, duck

    data = os.path.join(data_root(), "odd")
    con = duck(data)
    cases = [
        (landing_reports.ingest_extracts, landing_reports.INGEST_EXTRACTS_SQL),
        (landing_reports.impute_with_flag, landing_reports.IMPUTE_WITH_FLAG_SQL),
        (landing_reports.check_calendar, landing_reports.CHECK_CALENDAR_SQL),
        (clean_reports.group_stats, clean_reports.GROUP_STATS_SQL),
        (clean_reports.percentile_bounds, clean_reports.PERCENTILE_BOUNDS_SQL),
    ]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for fn, sql in cases:
            assert_same(fn(spark, data), con, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_coverage_counts_ids_once_and_matches_null_ids(spark):
    removed = spark.createDataFrame(
        [("duplicate", 1), ("duplicate", 1), ("duplicate", None), ("invalid", 7), ("invalid", 8)],
        "stage string, row_id bigint",
    )
    # Made-up audit records: id 1 twice, the NULL id, id 7 and id 9 (a line that was kept).
    log = spark.createDataFrame(
        [(1, "delete surplus copy"), (1, "delete surplus copy"), (None, "delete surplus copy"),
         (7, "delete row"), (9, "delete row"), (8, "set to 0 and flag NO")],
        "row_id bigint, solution string",
    )
    got = {r["stage"]: r.asDict() for r in jobs.coverage_of(removed, log).collect()}
    assert got["duplicate"] == {"stage": "duplicate", "removed_lines": 3, "removed_ids": 2, "logged_ids": 2,
                                "unlogged_ids": 0, "logged_not_removed": 0}
    assert got["invalid"] == {"stage": "invalid", "removed_lines": 2, "removed_ids": 2, "logged_ids": 1,
                              "unlogged_ids": 1, "logged_not_removed": 1}
    assert set(got) == {"duplicate", "invalid"}
