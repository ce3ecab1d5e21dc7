"""Comparing a Spark result with the same result stated in SQL (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "order_extract_q1", "order_extract_q2", "orders_clean_snapshot",
    "orders_validated_snapshot", "audit_log_landing", "state_city_raw", "allowed_values",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in the SQL result (multisets)."""
    got = rows_of(tuple(r) for r in spark_df.collect())
    cur = con.execute(sql)
    want = rows_of(cur.fetchall())
    return got - want, want - got


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    extra, missing = compare(spark_df, con, sql)
    if columns is not None:
        assert spark_df.columns == columns
    assert not extra and not missing, (
        f"only in Spark ({sum(extra.values())}): {list(extra)[:5]}\n"
        f"only in SQL ({sum(missing.values())}): {list(missing)[:5]}"
    )
