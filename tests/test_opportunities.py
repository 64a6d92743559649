"""Opportunity reports against plain Python over the same bodies."""

from __future__ import annotations

import json
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from webperf import catalogue, schemas
from webperf.operators import opportunities as OP
from webperf.sources import tables as S
from webperf.sources.audit_json import parse_responses

from .helpers import assert_same_rows
from .test_audits import DAY, audit, body


@pytest.fixture(scope="module")
def usable(spark, sf001):
    """The usable responses with their bodies as Python objects, delivered twice where they were."""
    ids = {r.response_id for r in catalogue.usable_responses(spark, sf001).where("usable").collect()}
    rows = [r for r in S.read_table(spark, sf001, "audit_responses").collect() if r.response_id in ids]
    return [SimpleNamespace(**{**r.asDict(), "body": json.loads(r.body), "month": f"{r.fetched_at:%Y%m}"}) for r in rows]


def opportunities(response) -> dict[str, dict]:
    """Audits a response refers to that are opportunities with a saving, by id."""
    lighthouse = response.body["lighthouseResult"]
    found = {}
    for ref in lighthouse["categories"]["performance"]["auditRefs"]:
        entry = lighthouse["audits"].get(ref.get("id")) or {}
        if (entry.get("details") or {}).get("type") == "opportunity" and float(entry.get("numericValue") or 0) > 0:
            found[ref["id"]] = entry
    return found


def test_episodes_are_runs_of_flagging_audits(spark, sf001, usable):
    audits = defaultdict(lambda: defaultdict(dict))
    for r in usable:
        flags = audits[r.url, r.strategy][r.fetched_at]
        for audit_id, entry in opportunities(r).items():
            flags[audit_id] = max(flags.get(audit_id, 0), float(entry["numericValue"]))
    expected = []
    for page, by_time in audits.items():
        times, running = sorted(by_time), {}
        for at in [*times, None]:
            flags = by_time[at] if at else {}
            for audit_id in [a for a in running if a not in flags]:
                opened, last, n, top = running.pop(audit_id)
                expected.append((*page, audit_id, opened, last, at, n, top))
            for audit_id, value in flags.items():
                opened, _, n, top = running.get(audit_id, (at, at, 0, 0))
                running[audit_id] = (opened, at, n + 1, max(top, value))
    found = catalogue.opportunity_episodes(spark, sf001).collect()
    assert_same_rows(found, expected)
    assert len({r[:3] for r in expected}) < len(expected)


def test_episodes_ignore_repeats_and_landing_order(spark, sf0001):
    responses = S.audit_responses(spark, sf0001)
    again = responses.withColumn("response_id", F.col("response_id") + 10_000_000).withColumn("landed_at", F.col("fetched_at"))
    once = OP.opportunity_episodes(parse_responses(responses)).collect()
    assert_same_rows(OP.opportunity_episodes(parse_responses(again.unionByName(responses))).collect(), once)


def test_wasteful_hosts_equal_plain_python(spark, sf001, usable):
    def host(url: str) -> str:
        rest = url.split("://", 1)[1] if "://" in url else ""
        return min((rest.split(c)[0] for c in "/?#"), key=len).strip().lower()

    rows = defaultdict(lambda: [set(), set(), set(), 0, [], []])
    for r in usable:
        for audit_id, entry in opportunities(r).items():
            items = entry["details"].get("items")
            for item in items if isinstance(items, list) else []:
                url = item.get("url") if isinstance(item, dict) else None
                if not isinstance(url, str) or "://" not in url:
                    continue
                row = rows[r.month, r.strategy, audit_id, host(url)]
                row[0].add(r.response_id)
                row[1].add(r.url)
                if host(r.url) != host(url):
                    row[2].add(r.url)
                row[3] += 1
                for sums, key in ((row[4], "wastedBytes"), (row[5], "wastedMs")):
                    if isinstance(item.get(key), (int, float)):
                        sums.append(item[key])
    expected = [(*k, len(a), len(b), len(c), n, sum(x) if x else None, sum(y) if y else None) for k, (a, b, c, n, x, y) in rows.items()]
    found = catalogue.wasteful_hosts(spark, sf001)
    rounded = [(*r[:8], *(None if v is None else round(v, 3) for v in r[8:])) for r in found.collect()]
    assert_same_rows(rounded, [(*r[:8], *(None if v is None else round(v, 3) for v in r[8:])) for r in expected])


def test_odd_item_lists_count_for_nothing(spark):
    # Made-up item lists: an object, other kinds of elements, numbers sent as text, a repeated reference.
    doc = json.loads(body())
    audits = doc["lighthouseResult"]["audits"]
    audits["a"]["details"]["items"] = {"url": "https://x.example/"}
    audits["b"]["details"]["items"] = [
        7, None, {"url": 5}, {"url": "no host"}, {"url": "data://  CDN.example ?q"}, {"url": "https://cdn.example", "wastedMs": "9", "wastedBytes": 3},
    ]
    doc["lighthouseResult"]["categories"]["performance"]["auditRefs"] += [{"id": "b"}]
    rows = [(1, "https://a.example/", "desktop", DAY, DAY, json.dumps(doc))]
    parsed = parse_responses(spark.createDataFrame(rows, schemas.AUDIT_RESPONSES), items=True)
    assert_same_rows(OP.wasteful_hosts(parsed).collect(), [("202403", "desktop", "b", "cdn.example", 1, 1, 1, 2, 3.0, None)])


def test_zero_value_bias_equals_plain_python(spark, sf001, usable):
    values = defaultdict(list)
    for r in usable:
        audits = r.body["lighthouseResult"]["audits"]
        metrics = (r.body.get("loadingExperience") or {}).get("metrics") or {}
        found = [(name, (audits.get(key) or {}).get("numericValue")) for name, key in [*schemas.LAB_AUDITS, ("max_potential_fid", schemas.MAX_POTENTIAL_FID)]]
        found += [(f"Loading_{stem}", (metrics.get(key) or {}).get("percentile")) for stem, key in schemas.LOADING_METRICS]
        for name, value in found:
            if value is not None:
                values[r.month, r.strategy, name].append(float(value))
    mean = lambda v: sum(v) / len(v) if v else None
    found = catalogue.zero_value_bias(spark, sf001).collect()
    assert {tuple(r[:3]) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        v = values[r.year_month, r.strategy, r.metric]
        assert (r.present, r.zeros) == (len(v), v.count(0))
        assert r.mean_with_zeros == pytest.approx(mean(v)) and r.mean_without_zeros == pytest.approx(mean([x for x in v if x]))
    assert any(r.zeros for r in found) and all(r.mean_with_zeros == r.mean_without_zeros for r in found if not r.zeros)


def test_frequency_and_anomalies_parse_once(spark, sf0001):
    parsed = catalogue.parsed_responses(spark, sf0001)
    from webperf.operators import audit_reports as AR

    for report in (AR.opportunity_frequency, AR.score_anomalies):
        assert report(parsed)._jdf.queryExecution().executedPlan().toString().count("parseJson") <= 1


def test_frequency_counts_responses_and_flags(spark, sf001, usable):
    pages, flags = defaultdict(int), defaultdict(list)
    for r in usable:
        pages[r.url, r.strategy] += 1
        for audit_id, entry in opportunities(r).items():
            flags[r.url, r.strategy, audit_id].append(float(entry["numericValue"]))
    expected = [(*k, pages[k[:2]], len(v), len(v) / pages[k[:2]], round(sum(v) / len(v), 6)) for k, v in flags.items()]
    found = [(*r[:6], round(r.mean_value, 6)) for r in catalogue.opportunity_frequency(spark, sf001).collect()]
    assert_same_rows(found, expected)


def test_zeros_stay_where_asked(spark):
    from webperf.operators import audits as A
    from webperf.plans import audit_load as AL

    # Made-up real-user values with a perfect score.
    doc = json.loads(body())
    doc["loadingExperience"]["metrics"]["CUMULATIVE_LAYOUT_SHIFT_SCORE"] = {"category": "FAST", "percentile": 0}
    doc["lighthouseResult"]["audits"]["first-cpu-idle"] = audit(0)
    parsed = parse_responses(spark.createDataFrame([(1, "https://a.example/", "desktop", DAY, DAY, json.dumps(doc))], schemas.AUDIT_RESPONSES))
    registry = spark.createDataFrame([(1, "https://a.example/", "b", None, {"desktop": True, "mobile": False})], schemas.SITE_REGISTRY)
    for keep, zero, text in ((False, None, None), (True, 0, "0")):
        lab, field = A.lab_metrics(parsed, keep_zeros=keep).first(), A.field_metrics(parsed, keep_zeros=keep).first()
        row = AL.day_outputs(parsed, registry, DAY.date(), "house", keep_zeros=keep)[0].first()
        assert (lab.Lab_TBT, lab.Lab_FCPUIdle, field.Loading_CLS) == (zero, zero, text) == (row.Lab_TBT, row.Lab_FCPUIdle, row.Loading_CLS)


def test_body_may_start_with_much_white_space(spark):
    rows = [(1, "https://a.example/", "desktop", DAY, DAY, " " * 1200 + body())]
    assert parse_responses(spark.createDataFrame(rows, schemas.AUDIT_RESPONSES)).first().usable


def test_fix_outcomes_compare_the_audits_around_a_fix(spark, sf001, usable):
    values, promises = defaultdict(lambda: [[], []]), defaultdict(float)
    for r in usable:
        at = (r.url, r.strategy, r.fetched_at)
        lighthouse = r.body["lighthouseResult"]
        found = lighthouse["categories"]["performance"].get("score"), (lighthouse["audits"].get("largest-contentful-paint") or {}).get("numericValue") or None
        for kept, value in zip(values[at], found):
            kept += [] if value is None else [float(value)]
        for audit_id, entry in opportunities(r).items():
            promises[(*at, audit_id)] = max(promises[(*at, audit_id)], float(entry["numericValue"]))
    episodes = catalogue.opportunity_episodes(spark, sf001).collect()
    expected = defaultdict(list)
    for e in episodes:
        if e.fixed_at is not None:
            again = any(o[:3] == e[:3] and o.opened_at > e.opened_at for o in episodes)
            before, after = values[e.url, e.strategy, e.last_flagged_at], values[e.url, e.strategy, e.fixed_at]
            pairs = [(max(b), max(a)) if b and a else None for b, a in zip(before, after)]
            expected[e.strategy, e.audit_id].append((e.url, again, promises[e.url, e.strategy, e.last_flagged_at, e.audit_id], *pairs))
    found = catalogue.fix_outcomes(spark, sf001).collect()
    assert {(r.strategy, r.audit_id) for r in found} == set(expected) and len(found) == len(expected)
    mean = lambda v: pytest.approx(sum(v) / len(v)) if v else None
    for r in found:
        fixes = expected[r.strategy, r.audit_id]
        assert (r.fixes, r.pages, r.returned) == (len(fixes), len({f[0] for f in fixes}), sum(f[1] for f in fixes))
        assert r.promised_ms == mean([f[2] for f in fixes])
        for name, at in (("score", 3), ("lcp", 4)):
            pairs = [f[at] for f in fixes if f[at]]
            assert (r[f"{name}_before"], r[f"{name}_after"]) == (mean([p[0] for p in pairs]), mean([p[1] for p in pairs]))
