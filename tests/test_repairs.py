"""Replies with white space or trailing text, failed replacements, day bounds, late registrations."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from webperf import catalogue, schemas
from webperf.operators import occurrences
from webperf.sinks import tables
from webperf.sources.audit_json import parse_responses


def test_a_body_is_one_complete_object(spark):
    # Bodies made up for the test.
    bodies = {'\n{"a": 1}\r\n': True, '{"a": 1, "a": 2}': True, '{"a": 1} {"b": 2}': False, '{"a": 1}}': False, '{"a": 1} x}': False, "[1]": False, '{"a"': False, "7": False, '{"a":1},{"b":2}': False, "": False}
    now = dt.datetime(2023, 6, 15, 10)
    rows = [(i, "u", "mobile", now, now, body) for i, body in enumerate(bodies)]
    parsed = parse_responses(spark.createDataFrame(rows, schemas.AUDIT_RESPONSES)).select("response_id", "parsed").collect()
    assert {r["response_id"]: r["parsed"] for r in parsed} == dict(enumerate(bodies.values()))


def test_a_failed_replacement_keeps_the_old_rows_and_an_empty_one_clears_them(spark, scratch):
    schema = "n long, day date"
    frame = spark.createDataFrame([(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 2))], schema)
    path = f"{scratch}/table"
    tables.append(frame, path, "day")
    kept = lambda: sorted(r["n"] for r in spark.read.parquet(path).collect())
    broken = frame.withColumn("n", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace_partition(spark, broken, path, frame.schema, "day", dt.date(2023, 1, 1))
    assert kept() == [1, 2]
    tables.replace_partition(spark, frame.where("n = 2").withColumn("n", F.lit(5).cast("long")), path, frame.schema, "day", dt.date(2023, 1, 1))
    assert kept() == [2, 5]
    tables.replace_partition(spark, frame.where("false"), path, frame.schema, "day", dt.date(2023, 1, 1))
    assert kept() == [2]


def test_day_bounds_do_not_depend_on_the_machine_zone(spark):
    log = spark.sql("SELECT TIMESTAMP_NTZ'2023-06-14 00:00:00' + make_dt_interval(0, h) AS data, 'a' AS name FROM (SELECT explode(sequence(0, 47)) AS h)")
    old = os.environ.get("TZ")
    try:
        for zone in ("America/Sao_Paulo", "UTC"):
            os.environ["TZ"] = zone
            time.tzset()
            assert occurrences.daily_occurrences(log, dt.date(2023, 6, 14)).first()["ocorrencias"] == 24
    finally:
        os.environ.pop("TZ") if old is None else os.environ.update(TZ=old)
        time.tzset()


@pytest.mark.parametrize("name", ["suggestion_rows", "top_opportunities", "attach_responses", "unanswered_requests"])
def test_the_day_reaches_the_scan(spark, sf0001, name):
    plan = getattr(catalogue, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan


def test_no_bodies_move_before_their_digest(spark, sf0001):
    plan = catalogue.dedup_responses(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan
