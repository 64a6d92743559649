"""Appending loosely shaped rows, asking for loaded months, and totals of stored suggestions."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from webperf import catalogue, schemas
from webperf.plans import field_load as FL
from webperf.sinks import tables
from webperf.sinks.tolerant import tolerant_append
from webperf.sources import tables as S
from webperf.streaming import jobs as ST

from .helpers import assert_same_rows


def test_rows_that_do_not_fit_are_returned_with_the_reason(spark, scratch):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame(
        [(day, "a", 2.0, "x"), (day, "b", 2.5, "x"), (day, None, None, "x")], "DATA date, Name string, ocorrencias double, extra string"
    )
    result = tolerant_append(rows, schemas.OCCURRENCES_TABLE, f"{scratch}/t", "data")
    assert result.accepted == 2
    assert_same_rows(result.rejected.collect(), [(day, "b", None, "ocorrencias")])
    assert_same_rows(tables.read_or_none(spark, f"{scratch}/t", schemas.OCCURRENCES_TABLE).collect(), [(day, "a", 2), (day, None, None)])


def test_months_loaded(spark, sf0001, scratch):
    assert_same_rows(FL.month_loaded(spark, f"{scratch}/none", ["202312", "202312"]).collect(), [("202312", False)])
    tables.append(FL.rated_histograms(catalogue.field_inputs(spark, sf0001), "202312", 3).limit(1), f"{scratch}/t", "data")
    assert_same_rows(FL.month_loaded(spark, f"{scratch}/t", ["202312", "202311"]).collect(), [("202312", True), ("202311", False)])


def test_scan_shows_the_parts_of_each_body(spark, sf0001):
    bodies = {r.response_id: r.body for r in S.read_table(spark, sf0001, "audit_responses").collect()}
    found = catalogue.audit_response_scan(spark, sf0001).collect()
    assert {r.response_id for r in found} == set(bodies)
    for r in found:
        try:
            body = json.loads(bodies[r.response_id] or "")
        except ValueError:
            body = None
        assert r.parsed == isinstance(body, dict)
        lighthouse = (body or {}).get("lighthouseResult")
        assert r.has_lighthouse == (None if body is None else lighthouse is not None)
        assert r.final_url == (lighthouse or {}).get("finalUrl")
        assert r.audits == (len(lighthouse["audits"]) if lighthouse and "audits" in lighthouse else None)


def test_savings_add_up_per_brand(spark, sf0001):
    rows = catalogue._suggestions_all_days(spark, sf0001).collect()
    expected = defaultdict(list)
    for r in rows:
        expected[r.brand, f"{r.data:%Y%m}", r.opportunity].append(r)
    found = catalogue.suggestion_savings_by_brand(spark, sf0001).collect()
    assert len(found) == len(expected)
    for r in found:
        own = expected[r.brand, r.year_month, r.opportunity]
        impact = [o.data_impact for o in own if o.data_impact is not None]
        assert r.asDict()["rows"] == len(own) and r.data_impact == (sum(impact) if impact else None)


def test_stream_source_takes_a_path_with_a_slash_at_its_end(spark, scratch):
    for path in (f"{scratch}/plain/", f"{scratch}/with a space"):
        spark.range(3).select(F.lit(None).cast("timestamp_ntz").alias("data"), F.lit("a").alias("name")).write.parquet(path)
        source = ST.stream_source(spark, path, schemas.OCCURRENCE_LOG)
        name = f"found_{abs(hash(path))}"
        source.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == 3
