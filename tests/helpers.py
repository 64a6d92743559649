"""Helpers to compare DataFrames with DuckDB results as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
from pathlib import Path

import duckdb

import webperf

TABLES = ["site_registry", "country_lists", "metric_thresholds", "field_histograms", "audit_responses", "occurrence_log"]
SQL_DIR = Path(webperf.__file__).parent / "sql"


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con.sql(sql).fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_same_rows(actual_rows, expected_rows):
    actual, expected = bag(actual_rows), bag(expected_rows)
    missing = list((expected - actual).items())[:5]
    extra = list((actual - expected).items())[:5]
    assert actual == expected, f"missing {missing}; extra {extra}"
