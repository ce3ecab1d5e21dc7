"""Write-once snapshots, idempotent audit appends, star rerun, CSV round trip, and
file streams that survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.audit import AUDIT_COLUMNS
from ledgerline.plans import retail
from ledgerline.sources.audit_store import append_audit
from ledgerline.sources.csv_io import read_csv_typed, write_csv
from ledgerline.sources.snapshot import snapshot_table
from ledgerline.streaming.audit_mirror import mirror_audit_log
from ledgerline.streaming.file_ingest import ingest_files
from tests.conftest import data_root
from tests.oracle import rows_of


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerline-test-")


def _odd():
    return os.path.join(data_root(), "odd")


def test_snapshot_is_write_once(spark, scratch):
    df = retail.clean_snapshot(spark, _odd())
    path = os.path.join(scratch, "snap")
    copy = snapshot_table(df, path)
    assert rows_of(copy.collect()) == rows_of(df.collect())
    with pytest.raises(Exception):
        snapshot_table(df.limit(1), path)
    assert copy.count() == df.count()


def test_audit_append_is_idempotent(spark, scratch):
    log = spark.read.parquet(os.path.join(_odd(), "audit_log_landing.parquet"))
    path = os.path.join(scratch, "log")
    append_audit(spark, log, path)
    first = spark.read.parquet(path).count()
    append_audit(spark, log, path)
    assert spark.read.parquet(path).count() == first
    assert first <= log.count()


def test_csv_round_trip_keeps_rows(spark, scratch):
    # Made-up values chosen to stress quoting, padding and NULL versus empty text.
    df = spark.createDataFrame(
        [(1, ' a, "b" ', None, 1.5), (2, "", "x", None), (3, "  lead", "trail  ", 0.1 + 0.2), (4, "two\nlines", "x", 1.0)],
        "id long, s string, t string, d double",
    )
    path = write_csv(df, os.path.join(scratch, "csv"))
    back = read_csv_typed(spark, path, df)
    assert rows_of(back.collect()) == rows_of(df.collect())


def _split_into_files(spark, df, folder, prefix, parts):
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}-{i}.parquet")
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_audit_mirror_survives_restart(spark, scratch):
    log = spark.read.parquet(os.path.join(_odd(), "audit_log_landing.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _split_into_files(spark, log, landing, "audit_a", 2)
    pattern = os.path.join(landing, "audit_*")
    mirror, checkpoint = os.path.join(scratch, "mirror"), os.path.join(scratch, "cp")
    mirror_audit_log(spark, pattern, mirror, checkpoint, max_files_per_trigger=1)
    # A later delivery repeats some records and adds the rest.
    _split_into_files(spark, log, landing, "audit_b", 3)
    mirror_audit_log(spark, pattern, mirror, checkpoint, max_files_per_trigger=1)
    mirror_audit_log(spark, pattern, mirror, checkpoint)
    got = spark.read.parquet(mirror).select(*AUDIT_COLUMNS)
    assert rows_of(got.collect()) == rows_of(log.distinct().collect())


def test_stream_ingest_is_exactly_once_across_restarts(spark, scratch):
    landing = retail.landing(spark, _odd())
    folder = os.path.join(scratch, "extracts")
    os.makedirs(folder)
    _split_into_files(spark, landing, folder, "extract_a", 2)
    table, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "cp")
    pattern = os.path.join(folder, "extract_*")
    ingest_files(spark, [pattern], retail.ORDER_COLUMNS, retail.conform, table, checkpoint, 1)
    ingest_files(spark, [pattern], retail.ORDER_COLUMNS, retail.conform, table, checkpoint, 1)
    got = spark.read.parquet(table)
    assert rows_of(got.collect()) == rows_of(retail.conform(landing).collect())


def test_csv_extracts_bind_by_header_and_keep_blanks(spark, scratch):
    # Made-up extract lines: the second file lists its columns in another order.
    first = os.path.join(scratch, "a.csv")
    second = os.path.join(scratch, "b.csv")
    with open(first, "w") as f:
        f.write('Row ID,City,Product Name\n1,,"x ""y"", z"\n')
    with open(second, "w") as f:
        f.write('Product Name,Row ID,City\n plain ,2, Town \n')
    from ledgerline.sources.landing import read_landing_csv

    df = read_landing_csv(spark, [first, second], {"Row ID": "row_id", "City": "city", "Product Name": "product_name"})
    assert sorted(tuple(r) for r in df.collect()) == [("1", "", 'x "y", z'), ("2", " Town ", " plain ")]


def test_merging_a_delivery_again_writes_nothing(spark, scratch):
    from ledgerline.sources.ranged import MergeReport, RangedTable

    path = os.path.join(scratch, "ranged")
    table = RangedTable(spark, path, "id", width=10)
    rows = lambda *given: spark.createDataFrame(list(given), "id long, text string, id_text string")
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    first = rows((1, "a", None), (1, "a", None), (12, "b", "x"), (25, None, None), (-3, "n", None), (None, "p", None), (None, "q", None))
    assert table.merge(first) == MergeReport(7, 4, 0, 6)
    written = files()
    assert table.merge(first) == MergeReport(7, 0, 4, 0) and files() == written
    assert table.merge(rows((12, "B", "x"), (13, "c", None), (25, None, None))) == MergeReport(3, 1, 2, 2)
    kept = {name for name in written if "id_range=1/" not in name}
    assert kept < set(files()) and all(files()[name] == written[name] for name in kept)
    assert {tuple(r) for r in table.read().collect()} == {
        (1, "a", None), (12, "B", "x"), (13, "c", None), (25, None, None), (-3, "n", None), (None, "p", None), (None, "q", None),
    }
    assert table.read().count() == 7


def test_a_merge_moves_its_rows_once(spark, scratch, monkeypatch):
    from ledgerline.sources import ranged

    plans = {}

    def noted(df, session, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, session, name)

    materialize = ranged.materialize
    monkeypatch.setattr(ranged, "materialize", noted)
    table = ranged.RangedTable(spark, os.path.join(scratch, "moved-once"), "id", width=10)
    rows = spark.createDataFrame([(1, "a"), (12, "b")], "id long, text string")
    table.merge(rows)
    table.merge(rows.withColumn("text", F.lit("c")))
    assert plans["compared"].count("Exchange ") == 1
    assert {tuple(r) for r in table.read().collect()} == {(1, "c"), (12, "c")}


def test_landing_round_trips_through_headered_csv(spark, scratch):
    from ledgerline.sources.csv_io import write_csv

    odd = _odd()
    headers = {v: k for k, v in retail.CSV_HEADERS.items()}
    paths = []
    for name in retail.EXTRACTS:
        extract = retail.landing_extract(spark, odd, name).fillna("")
        if name == retail.EXTRACTS[1]:
            extract = extract.select(*reversed(extract.columns))
        renamed = extract.select(*[F.col(c).alias(headers[c]) for c in extract.columns])
        paths.append(write_csv(renamed, os.path.join(scratch, name)))
    back = retail.landing_csv(spark, paths)
    want = retail.landing(spark, odd).fillna("")
    assert rows_of(back.collect()) == rows_of(want.collect())


def test_late_dated_files_arrive_once(spark, scratch):
    log = spark.read.parquet(os.path.join(_odd(), "audit_log_landing.parquet"))
    landing = os.path.join(scratch, "late")
    os.makedirs(landing)
    mirror, checkpoint = os.path.join(scratch, "mirror"), os.path.join(scratch, "cp")
    first, late = _split_into_files(spark, log, landing, "audit", 2)
    os.rename(late, late + ".waiting")
    mirror_audit_log(spark, os.path.join(landing, "*.parquet"), mirror, checkpoint)
    os.rename(late + ".waiting", late)
    month_ago = time.time() - 30 * 86400
    for name in os.listdir(late):
        os.utime(os.path.join(late, name), (month_ago, month_ago))
    for _ in range(2):
        mirror_audit_log(spark, os.path.join(landing, "*.parquet"), mirror, checkpoint)
    got = spark.read.parquet(mirror).select(*AUDIT_COLUMNS)
    assert rows_of(got.collect()) == rows_of(log.distinct().collect())


def test_csv_extracts_stream_exactly_once(spark, scratch):
    from ledgerline.sources.csv_io import write_csv

    odd = _odd()
    headers = {v: k for k, v in retail.CSV_HEADERS.items()}
    landing = retail.landing_extract(spark, odd, retail.EXTRACTS[0]).fillna("")
    renamed = landing.select(*[F.col(c).alias(headers[c]) for c in landing.columns])
    folder = os.path.join(scratch, "csv_landing")
    first = renamed.filter(F.pmod(F.xxhash64(*renamed.columns), F.lit(2)) == 0)
    second = renamed.filter(F.pmod(F.xxhash64(*renamed.columns), F.lit(2)) == 1)
    write_csv(first.coalesce(1), os.path.join(folder, "part_a"))
    table, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "cp")
    pattern = os.path.join(folder, "part_*", "*.csv")
    ingest_files(spark, [pattern], retail.ORDER_COLUMNS, retail.conform, table, checkpoint,
                 csv_headers=retail.CSV_HEADERS)
    write_csv(second.coalesce(1), os.path.join(folder, "part_b"))
    ingest_files(spark, [pattern], retail.ORDER_COLUMNS, retail.conform, table, checkpoint,
                 csv_headers=retail.CSV_HEADERS)
    ingest_files(spark, [pattern], retail.ORDER_COLUMNS, retail.conform, table, checkpoint,
                 csv_headers=retail.CSV_HEADERS)
    got = spark.read.parquet(table)
    assert rows_of(got.collect()) == rows_of(retail.conform(landing).collect())


def test_csv_stream_refuses_a_reordered_file(spark, scratch):
    from ledgerline.sources.csv_io import write_csv

    headers = {v: k for k, v in retail.CSV_HEADERS.items()}
    landing = retail.landing_extract(spark, _odd(), retail.EXTRACTS[0]).fillna("").limit(20)
    renamed = landing.select(*[F.col(c).alias(headers[c]) for c in landing.columns])
    folder = os.path.join(scratch, "csv_landing")
    write_csv(renamed.coalesce(1), os.path.join(folder, "part_a"))
    write_csv(renamed.select(*reversed(renamed.columns)).coalesce(1), os.path.join(folder, "part_b"))
    with pytest.raises(Exception):
        ingest_files(spark, [os.path.join(folder, "part_*", "*.csv")], retail.ORDER_COLUMNS, retail.conform,
                     os.path.join(scratch, "raw"), os.path.join(scratch, "cp"), csv_headers=retail.CSV_HEADERS)


def test_rates_count_late_and_repeated_records_across_restarts(spark, scratch):
    """Made-up audit records: one arrives twice, one a day late, one hour has two rules."""
    from ledgerline.sources.audit_store import AUDIT_SCHEMA
    from ledgerline.streaming.audit_rates import read_late_records, read_rates, watch_audit_rates

    def record(log_id, time, reason="blank", total=10):
        return (log_id, dt.datetime.fromisoformat(f"{time}+00:00"), 1, "region", reason, "s", "raw_orders", total, None)

    def arrive(name, records):
        made = os.path.join(scratch, "made", name)
        spark.createDataFrame(records, AUDIT_SCHEMA).coalesce(1).write.parquet(made)
        os.makedirs(os.path.join(scratch, "log"), exist_ok=True)
        part = next(f for f in os.listdir(made) if f.endswith(".parquet"))
        shutil.copy(os.path.join(made, part), os.path.join(scratch, "log", f"{name}.parquet"))

    def rates():
        watch_audit_rates(spark, os.path.join(scratch, "log", "*.parquet"), os.path.join(scratch, "rates"), max_files_per_trigger=1)
        found = read_rates(spark, os.path.join(scratch, "rates")).selectExpr("date_format(hour_start, 'dd HH:mm')", "reason", "record_count", "table_rows", "hit_share")
        return {tuple(r) for r in found.collect()}

    first = [record(1, "2018-01-02 10:00:00"), record(2, "2018-01-02 10:59:59", total=20), record(3, "2018-01-02 10:30:00", None, None)]
    arrive("a", first)
    expected = {("02 10:00", "blank", 2, 20, 0.1), ("02 10:00", None, 1, None, None)}
    assert rates() == expected and rates() == expected
    arrive("b", [first[0], record(4, "2018-01-01 23:00:00", total=0), record(5, "2018-01-02 11:00:00")])
    assert rates() == expected | {("01 23:00", "blank", 1, 0, None), ("02 11:00", "blank", 1, 10, 0.1)}
    assert [r.log_id for r in read_late_records(spark, os.path.join(scratch, "rates")).collect()] == [4]


def test_records_of_a_run_are_stored_once(spark, scratch):
    """Made-up records: equal ones count once, and a run logged again adds nothing."""
    from ledgerline.operators.audit import AuditRule
    from ledgerline.plans.jobs import Run

    rule = AuditRule(1, "any", "a", F.lit(True), "r", "s")
    twice, once = spark.createDataFrame([(1,), (1,), (2,)], "row_id long"), spark.createDataFrame([(1,), (3,)], "row_id long")
    for _ in range(2):
        run = Run(f"{scratch}/run", F.current_timestamp(), f"{scratch}/run-log")
        run.log(twice, [rule], "lines", 3)
        run.log(once, [rule], "clean lines", 2, unique_ids=True)
        run.flush(spark)
    stored = spark.read.parquet(f"{scratch}/run-log").select("source_table", "row_id").collect()
    assert sorted(tuple(r) for r in stored) == [("clean lines", 1), ("clean lines", 3), ("lines", 1), ("lines", 2)]
