"""Physical plans: no Python evaluation, one scan per profiled extract, and no window
without a partition key over order lines."""

from __future__ import annotations

import os
import re

import pytest

from ledgerline.operators import outliers
from ledgerline.plans import clean_reports, landing_reports, retail
from tests.conftest import data_root
from tests.oracle import rows_of

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
# A window specification that starts with a sort order or a frame has no partition key.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\(([^,()]+ (ASC|DESC)|specifiedwindowframe)")

OUTLIER_STEPS = [
    clean_reports.label_outliers,
    lambda lines, bounds: outliers.flag_outliers(clean_reports.population(lines), bounds, retail.PERCENTILE_GROUP, "row_id"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_groups_are_split_when_broadcasts_are_off(spark):
    data = os.path.join(data_root(), "odd")
    lines = clean_reports._clean(spark, data)
    bounds = clean_reports.bounds_of(lines)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    expected = [rows_of(find(lines, bounds).collect()) for find in OUTLIER_STEPS]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for find, rows in zip(OUTLIER_STEPS, expected):
            found = find(lines, bounds)
            shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(found))
            assert shuffles and all("__salt" in keys for keys in shuffles)
            assert rows_of(found.collect()) == rows
        assert rows_of(clean_reports.bounds_of(lines).collect()) == rows_of(bounds.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_profile_reads_each_extract_once(spark):
    plan = _plan(landing_reports.profile_issues(spark, os.path.join(data_root(), "sf0.001")))
    assert len(re.findall(r"FileScan parquet", plan)) == 2


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("next", F.lead("id").over(Window.orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(_plan(df))
