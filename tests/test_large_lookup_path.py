"""Queries give the same rows when every lookup join takes the large-table path
(no broadcast, hot keys split), as it would on a big cluster."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators import joins
from ledgerline.plans import clean_reports, landing_reports
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (clean_reports.canonical_id, clean_reports.CANONICAL_ID_SQL),
    (clean_reports.disambiguate_id, clean_reports.DISAMBIGUATE_ID_SQL),
    (clean_reports.impute_from_peers, clean_reports.IMPUTE_FROM_PEERS_SQL),
    (clean_reports.dependency_violation_rows, clean_reports.DEPENDENCY_VIOLATION_ROWS_SQL),
    (landing_reports.enforce_contract, landing_reports.ENFORCE_CONTRACT_SQL),
    (landing_reports.drop_duplicates, landing_reports.DROP_DUPLICATES_SQL),
    (landing_reports.duplicate_groups, landing_reports.DUPLICATE_GROUPS_SQL),
    (landing_reports.duplicate_count, landing_reports.DUPLICATE_COUNT_SQL),
]


@pytest.fixture()
def large_path(monkeypatch):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "DEFAULT_ROWS_PER_TASK", 50)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_large_lookup_path_gives_same_rows(spark, large_path, fn, sql):
    path = os.path.join(data_root(), "sf0.01")
    assert_same(fn(spark, path), duck(path), sql)


def test_queries_hold_with_broadcasts_switched_off(spark):
    path = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn, sql in CASES[:4]:
            assert_same(fn(spark, path), duck(path), sql)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
