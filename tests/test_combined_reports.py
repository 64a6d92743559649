"""Reports that join audits and field data, against their parts put together in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from webperf import catalogue, schemas
from webperf.operators.registry import home_entries
from webperf.sources import tables as S


@pytest.fixture(scope="module")
def responses(spark, sf001):
    return catalogue.parsed_responses(spark, sf001).select("url", "strategy", "run_date", "usable", "performance_score").collect()


@pytest.fixture(scope="module")
def shares(spark, sf001):
    return catalogue.origin_rating_shares(spark, sf001).collect()


def test_brand_benchmark_counts_pairs_and_shared_origins_once(spark, sf001, responses, shares):
    requests = [r for r in catalogue.device_requests(spark, sf001).collect() if r.brand is not None]
    lab = defaultdict(lambda: defaultdict(list))
    for r in responses:
        for q in requests if r.usable else []:
            if (q.url, q.strategy) == (r.url, r.strategy):
                lab[f"{r.run_date:%Y%m}", q.brand][r.strategy].append(r.performance_score)
    homes = {(h.brand, h.origin) for h in home_entries(S.site_registry(spark, sf001)).collect() if h.brand is not None}
    field = defaultdict(list)
    for s in shares:
        if s.country == "all" and s.metric in ("lcp", "fid", "cls"):
            for brand, origin in homes:
                if origin == s.origin:
                    field[s.year_month, brand].append(s)
    found = catalogue.brand_benchmark(spark, sf001).collect()
    assert {(r.year_month, r.brand) for r in found} == set(lab) | set(field) and len(found) == len(set(lab) | set(field))
    for r in found:
        pairs, rows = lab[r.year_month, r.brand], field[r.year_month, r.brand]
        for device in ("desktop", "mobile"):
            scores = [s for s in pairs[device] if s is not None]
            assert r[f"{device}_audits"] == len(pairs[device])
            assert r[f"{device}_score"] == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert r.origins == len({s.origin for s in rows})
        for metric in ("lcp", "fid", "cls"):
            total = sum(s.total for s in rows if s.metric == metric)
            good = sum(s.good for s in rows if s.metric == metric)
            assert r[f"good_{metric}"] == (pytest.approx(good / total) if total else None)


def test_origin_month_report_puts_three_sources_in_a_row(spark, sf001, responses, shares):
    found = catalogue.origin_month_report(spark, sf001).collect()
    rows = {(r.country, r.year_month, r.origin): r for r in found}
    by_metric = {(s.country, s.year_month, s.origin, s.metric): s for s in shares}
    vitals = {(v.country, v.year_month, v.origin): v for v in catalogue.vitals_assessment(spark, sf001).collect()}
    audits = defaultdict(lambda: [0, 0])
    for r in responses:
        count = audits[f"{r.run_date:%Y%m}", "/".join(r.url.split("/")[:3])]
        count[0] += 1
        count[1] += r.usable
    hist = {tuple(r) for r in S.field_histograms(spark, sf001).select("country", "year_month", "origin").distinct().collect()}
    assert len(found) == len(rows) and set(rows) == hist | {("all", *k) for k in audits}
    assert sum(r.audits for r in found if r.country == "all") == len(responses)
    for key, r in rows.items():
        assert [r.audits, r.usable_audits] == audits.get(key[1:], [0, 0])
        for metric in schemas.METRIC_STEMS:
            s = by_metric.get((*key, metric))
            for rating in ("good", "average", "poor"):
                assert r[f"{rating}_{metric}"] == (pytest.approx(s[rating] / s.total) if s and s.total else None)
        v = vitals.get(key)
        for column in ("lcp_rating", "fid_rating", "cls_rating", "assessment"):
            assert r[column] == (v[column] if v else None)


def test_only_the_histograms_of_the_metrics_are_read(spark, sf001):
    for query, unread in ((catalogue.top_origins_by_good_share, "first_contentful_paint"), (catalogue.vitals_assessment, "onload")):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert f"{unread}:" not in plan and "largest_contentful_paint:" in plan
