"""Audit parsing and formatting on made-up response bodies.

Every body below is invented for the test; none is a real audit response.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from webperf import schemas
from webperf.operators import audits as A
from webperf.plans import audit_load as AL
from webperf.sources.audit_json import parse_responses

DAY = dt.datetime(2024, 3, 5, 10, 0, tzinfo=dt.timezone.utc)


def audit(value, kind=None, **extra):
    entry = {"title": extra.pop("title", "t"), "description": "d", "score": 0.5, "numericValue": value, "displayValue": "x"}
    if kind:
        entry["details"] = {"type": kind, **extra}
    return entry


def body(**changes):
    """A complete made-up body; keyword changes edit it (None removes a key)."""
    doc = {
        "lighthouseResult": {
            "finalUrl": "https://a.example/",
            "configSettings": {"emulatedFormFactor": "desktop", "formFactor": "desktop"},
            "categories": {"performance": {"score": 0.9, "auditRefs": [{"id": i} for i in ["a", "b", "c", "d", "x", "first-cpu-idle"]]}},
            "audits": {
                "first-contentful-paint": audit(1000.0),
                "first-cpu-idle": audit(3000.0),
                "total-blocking-time": audit(0),
                "max-potential-fid": audit(120.0),
                "a": audit(100, "opportunity", overallSavingsMs=100, overallSavingsBytes=1234.9, title="A"),
                "b": audit(300, "opportunity", overallSavingsMs=0, overallSavingsBytes=0.9, title="B"),
                "c": audit(100, "opportunity", overallSavingsMs=50, title="C"),
                "d": audit(0, "opportunity", title="D"),
            },
        },
        "loadingExperience": {
            "overall_category": "FAST",
            "metrics": {"LARGEST_CONTENTFUL_PAINT_MS": {"category": "FAST", "percentile": 1200}},
        },
    }
    for path, value in changes.items():
        node = doc
        keys = path.split("__")
        for key in keys[:-1]:
            node = node[key.replace("_DASH_", "-")]
        last = keys[-1].replace("_DASH_", "-")
        if value is None:
            node.pop(last, None)
        else:
            node[last] = value
    return json.dumps(doc)


def responses(spark, bodies):
    rows = [(i + 1, "https://a.example/", "desktop", DAY, DAY, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.AUDIT_RESPONSES)


def reasons(spark, bodies):
    return [r.reason for r in parse_responses(responses(spark, bodies)).orderBy("response_id").collect()]


def test_reasons_in_order(spark):
    bad_value = json.loads(body())
    bad_value["lighthouseResult"]["audits"]["a"]["numericValue"] = "100"
    bad_title = json.loads(body())
    bad_title["lighthouseResult"]["audits"]["c"]["title"] = 7
    null_ref = json.loads(body())
    null_ref["lighthouseResult"]["categories"]["performance"]["auditRefs"].append(None)
    got = reasons(spark, [
        body(),
        None,
        body()[:-10],
        body(lighthouseResult=None),
        body(lighthouseResult__audits=None),
        body(lighthouseResult__audits__max_DASH_potential_DASH_fid=None),
        body(lighthouseResult__configSettings=None),
        body(lighthouseResult__categories=None),
        body(lighthouseResult__categories__performance__auditRefs=None),
        json.dumps(null_ref),
        json.dumps(bad_value),
        json.dumps(bad_title),
        body(lighthouseResult="not an object"),
        body(lighthouseResult__audits__max_DASH_potential_DASH_fid={}),
    ])
    assert got == [
        None, "null_body", "bad_json", "no_lighthouse", "no_audits", "no_max_potential_fid", "no_config",
        "no_performance", "no_refs", "null_ref", "bad_type", "bad_type", "no_lighthouse", None,
    ]


def test_opportunities_ranked_by_saving_with_ties_in_ref_order(spark):
    parsed = parse_responses(responses(spark, [body()]))
    got = [(r.rank, r.audit_id) for r in A.order_opportunities(parsed).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "a"), (3, "c")]
    refs = {r.ref_id: r for r in A.resolve_audit_refs(parsed).collect()}
    assert refs["x"].found is False and refs["x"].value is None


def test_zero_becomes_null_but_score_zero_stays(spark):
    parsed = parse_responses(responses(spark, [body(lighthouseResult__categories__performance__score=0)]))
    row = A.lab_metrics(parsed).first()
    assert row.Lab_TBT is None and row.Score == 0.0 and row.Lab_FCP == 1000.0


def test_loading_experience_gates_lab_fid(spark):
    parsed = parse_responses(responses(spark, [body(loadingExperience=None), body(loadingExperience={})]))
    registry = spark.createDataFrame([(1, "https://a.example/", "b", None, {"desktop": True, "mobile": False})], schemas.SITE_REGISTRY)
    pairs = AL.day_pairs(parsed, registry, DAY.date())
    rows = sorted(A.metrics_rows(pairs.orderBy("response_id"), F.lit(DAY.date())).collect(), key=lambda r: r.Lab_FID is not None)
    assert rows[0].Lab_FID is None and rows[1].Lab_FID == 120.0
    assert all(r.Loading_LCP is None for r in rows)
    assert all(r.Page is None for r in rows)


def test_percentile_is_integer_text(spark):
    parsed = parse_responses(responses(spark, [body()]))
    row = A.field_metrics(parsed).first()
    assert row.Loading_LCP == "1200" and row.Loading_LCP_Category == "FAST" and row.Loading_CLS is None


def test_fractional_first_cpu_idle_rejects_metrics_only(spark):
    frac = json.loads(body())
    frac["lighthouseResult"]["audits"]["first-cpu-idle"]["numericValue"] = 12.5
    parsed = parse_responses(responses(spark, [json.dumps(frac)]))
    assert A.lab_metrics(parsed).first().fcp_idle_whole is False
    rejected = A.rejected_rows(parsed).collect()
    assert [(r.target, r.reason) for r in rejected] == [("metrics", "fractional_first_cpu_idle")]
    registry = spark.createDataFrame([(1, "https://a.example/", None, None, {"desktop": True, "mobile": True})], schemas.SITE_REGISTRY)
    metrics, suggestions, _ = AL.day_outputs(parsed, registry, DAY.date(), "house")
    assert metrics.count() == 0
    got = suggestions.orderBy("opportunity").collect()
    assert [r.opportunity for r in got] == ["A", "B", "C"]
    a, b, _ = got
    assert (a.page, a.brand, a.data_impact, a.loading_impact) == ("Home", "house", 1234, 100.0)
    assert (b.data_impact, b.loading_impact) == (None, None)


def test_redirect_keeps_requested_site_and_final_url(spark):
    redirected = body(lighthouseResult__finalUrl="https://a.example/home", lighthouseResult__configSettings={"formFactor": "mobile"})
    parsed = parse_responses(responses(spark, [redirected]))
    registry = spark.createDataFrame([(1, "https://a.example/", "b", "Home", {"desktop": True, "mobile": True})], schemas.SITE_REGISTRY)
    metrics, suggestions, _ = AL.day_outputs(parsed, registry, DAY.date(), "house")
    m = metrics.first()
    assert m.Site == "https://a.example/" and m.Device is None
    s = suggestions.first()
    assert s.url == "https://a.example/home" and s.device == "mobile"


def test_registered_twice_pairs_twice(spark):
    parsed = parse_responses(responses(spark, [body()]))
    registry = spark.createDataFrame(
        [(1, "https://a.example/", "b1", "Home", {"desktop": True, "mobile": True}),
         (2, "https://a.example/", "b2", "Home", {"desktop": True, "mobile": False})],
        schemas.SITE_REGISTRY,
    )
    metrics, _, _ = AL.day_outputs(parsed, registry, DAY.date(), "house")
    assert sorted(r.Brand for r in metrics.collect()) == ["b1", "b2"]


def test_parse_happens_once_in_the_plan(spark):
    parsed = parse_responses(responses(spark, [body()]))
    plan = A.lab_metrics(parsed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_dedup_keeps_first_landed_copy(spark):
    later = DAY + dt.timedelta(hours=5)
    rows = [
        (3, "u", "desktop", DAY, later, "{}"),
        (1, "u", "desktop", DAY, later, "{}"),
        (2, "u", "desktop", DAY, DAY, "{}"),
        (4, "u", "desktop", DAY, DAY, None),
        (5, "u", "desktop", DAY, later, None),
    ]
    got = sorted((r.response_id, r.copies) for r in A.dedup_responses(spark.createDataFrame(rows, schemas.AUDIT_RESPONSES)).collect())
    assert got == [(2, 3), (4, 2)]
