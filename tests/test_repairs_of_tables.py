"""Jobs that bring tables up to date, and the configuration file, by what they promise."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from webperf import catalogue, schemas
from webperf.operators.registry import device_requests, home_origins
from webperf.plans import audit_load as AL
from webperf.plans import field_load as FL
from webperf.sinks import tables
from webperf.sources import config as C
from webperf.sources import tables as S
from webperf.sources.audit_json import parse_responses

from .helpers import assert_same_rows

SINCE = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)
FIRST = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def contents(spark, out: AL.AuditTables) -> list[list]:
    kept = [(out.metrics, schemas.METRICS_TABLE), (out.suggestions, schemas.SUGGESTIONS_TABLE), (out.rejects, schemas.REJECTS_TABLE)]
    return [tables.read_or_none(spark, path, schema).collect() for path, schema in kept]


def test_catch_up_reloads_the_days_that_got_responses(spark, sf0001, scratch):
    responses, registry = S.audit_responses(spark, sf0001), S.site_registry(spark, sf0001)
    out = AL.AuditTables(f"{scratch}/m", f"{scratch}/s", f"{scratch}/r")
    AL.audit_catch_up(spark, responses.where(F.col("landed_at") <= F.lit(SINCE)), registry, FIRST, "house", out)
    before = contents(spark, out)
    rows = AL.audit_catch_up(spark, responses, registry, SINCE, "house", out).collect()
    late = responses.where(F.col("landed_at") > F.lit(SINCE)).collect()
    days = {r.fetched_at.date() for r in late}
    assert {r.run_date for r in rows} == days and sum(r.new_responses for r in rows) == len(late)

    # Every day now holds what a load of all responses gives.
    complete = [list(x.collect()) for x in AL.outputs(parse_responses(responses), registry, "house")]
    after = contents(spark, out)
    for found, expected in zip(after, complete):
        assert_same_rows(found, expected)
    for r in rows:
        assert r.metrics_before == sum(x.Data == r.run_date for x in before[0])
        assert r.suggestions_after == sum(x.data == r.run_date for x in after[1])

    # The same run again changes nothing, and neither does one without late responses.
    AL.audit_catch_up(spark, responses, registry, SINCE, "house", out)
    assert AL.audit_catch_up(spark, responses, registry, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), "house", out).count() == 0
    for found, expected in zip(contents(spark, out), complete):
        assert_same_rows(found, expected)


def test_a_failed_replace_keeps_the_old_rows(spark, scratch):
    schema = schemas.OCCURRENCES_TABLE
    day = lambda n: dt.date(2024, 1, n)
    old = spark.createDataFrame([(day(1), "a", 1), (day(2), "b", 2), (day(3), "c", 3)], schema)
    tables.append(old, f"{scratch}/t", "data")
    broken = spark.createDataFrame([(day(1), "x", 9)], schema).withColumn("name", F.when(F.rand() >= 0, F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        tables.replace_partitions(spark, broken, f"{scratch}/t", schema, "data", [day(1)])
    assert_same_rows(tables.read_or_none(spark, f"{scratch}/t", schema).collect(), old.collect())
    new = spark.createDataFrame([(day(1), "x", 9), (day(1), "y", 9)], schema)
    counts = tables.replace_partitions(spark, new, f"{scratch}/t", schema, "data", [day(1), day(2), day(4)])
    assert counts == {day(1): (1, 2), day(2): (1, 0), day(4): (0, 0)}
    assert_same_rows(tables.read_or_none(spark, f"{scratch}/t", schema).collect(), [(day(1), "x", 9), (day(1), "y", 9), (day(3), "c", 3)])


def test_backfill_adds_the_origins_a_month_lacks(spark, sf001, scratch):
    inputs = catalogue.field_inputs(spark, sf001)
    months, path = ["202303", "202304"], f"{scratch}/field"
    earlier = FL.FieldInputs(inputs.histograms, inputs.registry.where("entry_id % 2 = 0"), inputs.country_lists, inputs.thresholds)
    tables.append(FL.rated_histograms(earlier, months, 2), path, "data")
    before = tables.read_or_none(spark, path, schemas.RATED_TABLE).collect()
    added = FL.field_origin_backfill(spark, inputs, path, 2).collect()
    held = tables.read_or_none(spark, path, schemas.RATED_TABLE)
    after = held.collect()
    expected = [r for month in months for r in FL.rated_histograms(inputs, month, 2).collect()]
    assert_same_rows(after, expected)
    assert added and len(after) == len(before) + sum(r.rows_added for r in added)
    assert FL.field_origin_backfill(spark, inputs, path, 2).count() == 0
    assert FL.field_origin_backfill(spark, inputs, f"{scratch}/new", 2).count() == 0


@pytest.fixture()
def written(scratch):
    def write(text: str) -> str:
        with open(f"{scratch}/config.json", "w", encoding="utf-8") as file:
            file.write(text)
        return f"{scratch}/config.json"

    return write


def test_config_feeds_the_loads(spark, sf001, written):
    registry, lists = S.site_registry(spark, sf001), S.country_lists(spark, sf001)
    entries = [r.asDict(recursive=True) for r in registry.orderBy("entry_id").collect()]
    codes = FL.list_codes(lists, 2)
    pages = [{"URL": e["url"], "brand": e["brand"], "page": e["page"], "strategy": e["strategy"]} for e in entries]
    config = C.read_config(spark, written(json.dumps({"OTHER": [1, {}], "URLS": pages, "COUNTRIES": codes}, indent=4)))
    found, country_list = C.config_registry(config), C.config_country_list(config, 9)
    assert found.schema.simpleString() == registry.schema.simpleString() and FL.list_codes(country_list, 9) == codes
    assert_same_rows(device_requests(found).drop("entry_id").collect(), device_requests(registry).drop("entry_id").collect())
    assert_same_rows(home_origins(found).collect(), home_origins(registry).collect())
    rows = C.config_pages(config).orderBy("position").collect()
    assert [(r.position, r.url, r.countries) for r in rows] == [(i + 1, e["url"], ",".join(codes)) for i, e in enumerate(entries)]


def test_config_with_missing_parts(spark, written):
    # Made-up pages: absent and null fields are alike, and text stays as typed.
    text = '{"URLS": [{"URL": " É/ "}, {"URL": null, "brand": null, "strategy": null}, {"strategy": {"mobile": true}}]}'
    rows = C.config_pages(C.read_config(spark, written(text))).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(1, " É/ ", None, None, None, None, ""), (2, None, None, None, None, None, ""), (3, None, None, None, None, True, "")]
    assert C.config_pages(C.read_config(spark, written("{}"))).count() == 0


@pytest.mark.parametrize("text", ["", "{", '{"URLS": []} x', "[]", '{"URLS": [}', "{},{}"])
def test_config_that_is_not_one_object_fails(spark, written, text):
    with pytest.raises(Exception):
        C.config_pages(C.read_config(spark, written(text))).collect()


def test_history_fills_the_days_before_a_table_begins(spark, sf0001, scratch):
    first = dt.date(2023, 7, 1)
    parsed = catalogue.parsed_responses(spark, sf0001).checkpoint()
    metrics, suggestions, _ = AL.outputs(parsed, S.site_registry(spark, sf0001), "house")
    for rows, schema, day in ((metrics, schemas.METRICS_TABLE, "Data"), (suggestions, schemas.SUGGESTIONS_TABLE, "data")):
        export, path = f"{scratch}/{day}.json", f"{scratch}/{day}"
        text = [F.col(f.name).cast("string") if f.dataType.typeName() == "long" else F.col(f.name) for f in schema.fields]
        rows.where(F.col(day) <= dt.date(2023, 7, 31)).select(*text).write.json(export)
        tables.append(rows.where(F.col(day) >= first), path, day)
        imported = AL.import_history(spark, export, path, schema, day).collect()
        assert all(r.imported == (r.exported if r.data < first else 0) for r in imported) and any(r.imported for r in imported)
        assert_same_rows(tables.read_or_none(spark, path, schema).collect(), rows.collect())
        assert not any(r.imported for r in AL.import_history(spark, export, path, schema, day).collect())


def test_a_broken_export_imports_nothing(spark, scratch):
    with open(f"{scratch}/export.json", "w") as file:
        file.write('{"data":"2024-01-01","name":"a","ocorrencias":"3"}\n{"data":"2024-01-\n')
    with pytest.raises(Exception):
        AL.import_history(spark, f"{scratch}/export.json", f"{scratch}/t", schemas.OCCURRENCES_TABLE, "data")
    assert tables.read_or_none(spark, f"{scratch}/t", schemas.OCCURRENCES_TABLE).count() == 0


def test_new_bounds_rate_as_a_new_load_would(spark, sf001, scratch):
    inputs = catalogue.field_inputs(spark, sf001)
    months, path = ["202303", "202304"], f"{scratch}/field"
    wider = inputs.thresholds.withColumn("max_value", (F.col("max_value") * 2).cast(schemas.EDGE))
    old = [r for r in FL.rated_histograms(inputs, months, 2).collect()]
    tables.append(FL.rated_histograms(inputs, months, 2), path, "data")
    shifts = FL.field_rerate(spark, path, wider).collect()
    stored = lambda: tables.read_or_none(spark, path, schemas.RATED_TABLE).collect()
    new = FL.rated_histograms(FL.FieldInputs(inputs.histograms, inputs.registry, inputs.country_lists, wider), months, 2).collect()
    assert_same_rows(stored(), new)
    assert len(shifts) == 2 * len(schemas.METRIC_STEMS) and any(s.changed_rows for s in shifts)
    for s in shifts:
        before, after = (s.good_before, s.average_before, s.poor_before), (s.good_after, s.average_after, s.poor_after)
        assert sum(before) == pytest.approx(sum(after))
        assert before[2] == pytest.approx(sum(r[f"poor_{s.metric}"] for r in old if r.year_month == s.year_month))
    assert not any(s.changed_rows for s in FL.field_rerate(spark, path, wider).collect())
    FL.field_rerate(spark, path, inputs.thresholds)
    assert_same_rows(stored(), old)
