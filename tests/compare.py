"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "text_lines kv_lines year_temps weather_lines customer_lines txn_lines area_codes area_counts "
    "timed_lines sensor_lines patient_lines image_files image_lists network_lines "
    "page_reviews pages"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return ("",)
    if isinstance(value, float):
        return ("f", None) if math.isnan(value) else ("f", round(value, 6))
    if isinstance(value, Decimal):
        return ("d", value.normalize())
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, dict):
        return ("s", tuple(_norm(v) for v in value.values()))
    if isinstance(value, tuple):
        return ("s", tuple(_norm(v) for v in value))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("i", value)
    return ("o", value)


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list:
    return [tuple(row) for row in df.collect()]


def assert_same(df, folder: str, sql: str) -> None:
    expected = duck(folder).sql(sql).fetchall()
    actual = spark_rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    got, want = normalized(actual), normalized(expected)
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
