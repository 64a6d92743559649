"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.helpers import SQL_DIR, assert_same_rows, duckdb_rows, reference_sql
from webperf import catalogue

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    actual = getattr(catalogue, name)(spark, sf001).collect()
    assert_same_rows(actual, duckdb_rows(sf001, reference_sql(name)))
