"""Load jobs: month gating, replacement and daily audit loads keep their laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import bag
from webperf import catalogue, schemas
from webperf.plans import audit_load as AL
from webperf.plans import field_load as FL
from webperf.sinks import tables
from webperf.sources import tables as S


def test_monthly_load_loads_two_months_then_skips(spark, sf001, scratch):
    inputs = catalogue.field_inputs(spark, sf001)
    dest = f"{scratch}/crux"
    as_of = dt.date(2024, 1, 15)
    first = FL.monthly_load(spark, inputs, dest, as_of, 3).first()
    second = FL.monthly_load(spark, inputs, dest, as_of, 3).first()
    third = FL.monthly_load(spark, inputs, dest, as_of, 3).first()
    assert (first.year_month, first.status) == ("202311", "loaded") and first.rows_added > 0
    assert (second.year_month, second.status) == ("202312", "loaded")
    assert (third.year_month, third.status, third.rows_added) == ("202312", "already_loaded", 0)
    table = tables.read_or_none(spark, dest, schemas.RATED_TABLE)
    assert table.where("year_month = '202312'").count() == second.rows_added
    expected = FL.rated_histograms(inputs, "202312", 3).collect()
    assert bag(table.where("year_month = '202312'").collect()) == bag(expected)


def test_monthly_load_reports_unpublished_and_empty_months(spark, sf001, scratch):
    inputs = catalogue.field_inputs(spark, sf001)
    assert FL.monthly_load(spark, inputs, f"{scratch}/a", dt.date(2025, 3, 1), 3).first().status == "unavailable"
    # List 8 names countries with no registered home origin data in the month.
    empty = FL.FieldInputs(inputs.histograms, inputs.registry.where(F.lit(False)), inputs.country_lists, inputs.thresholds)
    assert FL.monthly_load(spark, empty, f"{scratch}/b", dt.date(2024, 1, 15), 3).first().status == "no_rows"


def test_month_reload_replaces_only_its_month(spark, sf001, scratch):
    inputs = catalogue.field_inputs(spark, sf001)
    dest = f"{scratch}/crux"
    FL.field_month_reload(spark, inputs, dest, "202311", 3)
    once = FL.field_month_reload(spark, inputs, dest, "202312", 3).collect()
    twice = FL.field_month_reload(spark, inputs, dest, "202312", 3).collect()
    assert bag(once) == bag(twice) and len(once) > 0
    table = tables.read_or_none(spark, dest, schemas.RATED_TABLE)
    assert table.where("year_month = '202311'").count() > 0
    # A month without selected rows leaves nothing behind.
    empty = FL.FieldInputs(inputs.histograms, inputs.registry.where(F.lit(False)), inputs.country_lists, inputs.thresholds)
    assert FL.field_month_reload(spark, empty, dest, "202312", 3).count() == 0
    assert tables.read_or_none(spark, dest, schemas.RATED_TABLE).where("year_month = '202311'").count() > 0


def test_backfill_loads_each_missing_month_once(spark, sf001, scratch):
    inputs = catalogue.field_inputs(spark, sf001)
    dest = f"{scratch}/crux"
    FL.field_month_reload(spark, inputs, dest, "202310", 3)
    first = {r.year_month: r.status for r in FL.field_backfill_months(spark, inputs, dest, "202309", dt.date(2024, 1, 1), 3).collect()}
    assert first == {"202309": "loaded", "202310": "already_loaded", "202311": "loaded", "202312": "loaded"}
    again = FL.field_backfill_months(spark, inputs, dest, "202309", dt.date(2024, 1, 1), 3).collect()
    assert all(r.status == "already_loaded" and r.rows_added == 0 for r in again)


def test_audit_load_appends_and_day_replace_is_idempotent(spark, sf001, scratch):
    responses, registry = S.audit_responses(spark, sf001), S.site_registry(spark, sf001)
    day = dt.date(2023, 2, 22)
    out = AL.AuditTables(f"{scratch}/m", f"{scratch}/s", f"{scratch}/r")
    first = AL.audit_load(spark, responses, registry, day, "house", out)
    AL.audit_load(spark, responses, registry, day, "house", out)
    metrics = AL.read_day(spark, out.metrics, schemas.METRICS_TABLE, "Data", day)
    assert metrics.count() == 2 * first.metrics_rows > 0
    replaced = AL.audit_day_replace(spark, responses, registry, day, "house", out)
    again = AL.audit_day_replace(spark, responses, registry, day, "house", out)
    assert replaced.metrics_rows == again.metrics_rows == first.metrics_rows
    assert again.suggestion_rows == first.suggestion_rows


def test_accepted_plus_rejected_equals_responses_of_the_day(spark, sf001):
    from webperf.sources.audit_json import parse_responses

    parsed = parse_responses(S.audit_responses(spark, sf001))
    total = parsed.count()
    usable = parsed.where("usable").count()
    rejected_both = parsed.where("not usable").count()
    assert usable + rejected_both == total
