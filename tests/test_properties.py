"""Property tests: Spark expressions agree with plain-Python models on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_ratio_half_away
from ledgerline.functions.parse import digits_padded, strict_date
from ledgerline.functions.text import normalize_spaces
from ledgerline.operators import repair

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.lists(st.text(alphabet=" ab\t ", max_size=14), min_size=1, max_size=40)


def _collect(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r[1] for r in sorted(df.select("i", expr.alias("o")).collect())]


@SETTINGS
@given(values=texts)
def test_two_pass_collapse_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    got = [r[1] for r in sorted(repair.collapse_spaces(df, ["v"], passes=2).collect())]
    assert got == [v.replace("  ", " ").strip(" ").replace("  ", " ") for v in values]


@SETTINGS
@given(values=texts)
def test_normalize_matches_model(spark, values):
    got = _collect(spark, values, normalize_spaces(F.col("v")))
    assert got == [re.sub(" {2,}", " ", v.strip(" ")) for v in values]


@SETTINGS
@given(values=st.lists(st.text(alphabet="0123456789a-", max_size=8), min_size=1, max_size=40))
def test_padding_matches_model(spark, values):
    got = _collect(spark, values, digits_padded(F.col("v"), 5))
    want = [str(int(v)).zfill(5) if re.fullmatch("[0-9]+", v) else "00000" for v in values]
    assert got == want


def _model_date(v):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", v):
        return None
    try:
        return dt.date(int(v[6:]), int(v[:2]), int(v[3:5]))
    except ValueError:
        return None


dates = st.builds(
    lambda m, d, y, pad: (f"{m:02d}/{d:02d}/{y:04d}" if pad else f"{m}/{d}/{y}"),
    st.integers(0, 13), st.integers(0, 32), st.integers(1, 2100), st.booleans(),
)


@SETTINGS
@given(values=st.lists(dates, min_size=1, max_size=40))
def test_strict_dates_match_model(spark, values):
    assert _collect(spark, values, strict_date(F.col("v"))) == [_model_date(v) for v in values]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_ratio_rounding_matches_decimal(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a long, b long")
    got = [r[1] for r in sorted(df.select("i", round_ratio_half_away(F.col("a"), F.col("b"), 2)).collect())]
    want = [(Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for a, b in pairs]
    assert got == want
