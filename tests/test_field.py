"""Field histogram semantics on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from webperf import schemas
from webperf.operators import countries as C
from webperf.operators import histograms as H
from webperf.operators import registry as R
from webperf.plans import field_load as FL

PATHS = {stem: path for stem, _, path in schemas.METRICS}


def hist(country="br", ym="202401", origin="https://a.example", form="phone", conn="4G", **metrics):
    """One field_histograms row; a metric is a list of (start, end, density), [] or None."""
    def h(bins):
        if bins is None:
            return None
        return {"histogram": {"bin": [
            {"start": None if s is None else D(str(s)), "end": None if e is None else D(str(e)), "density": d}
            for s, e, d in bins
        ]}}

    row = {
        "country": country, "year_month": ym, "origin": origin,
        "form_factor": {"name": form}, "effective_connection_type": None if conn is False else {"name": conn},
        "largest_contentful_paint": h(metrics.get("lcp")), "first_contentful_paint": h(metrics.get("fcp")),
        "dom_content_loaded": h(metrics.get("dcl")), "onload": h(metrics.get("onload")),
        "first_paint": h(metrics.get("fp")),
        "first_input": {"delay": h(metrics.get("fid"))},
        "experimental": {"time_to_first_byte": h(metrics.get("ttfb"))},
        "layout_instability": {"cumulative_layout_shift": h(metrics.get("cls"))},
    }
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FIELD_HISTOGRAMS)


THRESHOLDS = [(key, D(str(lo)), D(str(hi))) for key, lo, hi in [
    ("LCP", 2500, 4000), ("FID", 100, 300), ("CLS", "0.1", "0.25"), ("FCP", 1500, 2500),
    ("TTFB", 500, 1500), ("FP", 1000, 3000), ("DCL", 1500, 3500), ("OL", 2500, 6500),
]]


@pytest.fixture()
def thresholds(spark):
    return spark.createDataFrame(THRESHOLDS, schemas.METRIC_THRESHOLDS)


def aligned(spark, rows):
    bins = H.unnest_bins(frame(spark, rows), keep=["year_month", "origin", "form", "connection"])
    return H.align_metrics(bins).collect()


def test_metrics_with_equal_keys_share_a_row(spark):
    rows = aligned(spark, [hist(lcp=[(0, 500, 0.5)], fcp=[(0, 500, 0.25)])])
    full = [r for r in rows if r.start is not None]
    assert len(full) == 1 and full[0].lcp_density == 0.5 and full[0].fcp_density == 0.25


def test_null_connection_keeps_metrics_apart(spark):
    rows = aligned(spark, [hist(conn=None, lcp=[(0, 500, 0.5)], fcp=[(0, 500, 0.25)])])
    full = [r for r in rows if r.start is not None]
    assert len(full) == 2
    assert sorted((r.lcp_density, r.fcp_density) for r in full) == [(0.0, 0.25), (0.5, 0.0)]


def test_open_bins_stay_apart(spark):
    rows = aligned(spark, [hist(lcp=[(8000, None, 0.1)], fcp=[(8000, None, 0.2)])])
    open_rows = [r for r in rows if r.start == D("8000")]
    assert len(open_rows) == 2


def test_missing_and_empty_histograms_give_null_bins(spark):
    rows = H.unnest_bins(frame(spark, [hist(lcp=[(0, 500, 0.5)], fid=None, ttfb=[])])).collect()
    by_metric = {}
    for r in rows:
        by_metric.setdefault(r.metric, []).append(r)
    assert set(by_metric) == set(schemas.METRIC_STEMS)
    for stem in ("fid", "ttfb", "cls"):
        assert len(by_metric[stem]) == 1
        assert by_metric[stem][0].start is None and by_metric[stem][0].density is None


def test_two_null_binned_rows_align_to_two_zero_rows(spark):
    rows = aligned(spark, [hist(lcp=[(0, 500, 1.0)], fid=None, ttfb=[])])
    null_rows = [r for r in rows if r.start is None]
    # One per metric without bins: fcp, dcl, onload, fp, fid, ttfb, cls.
    assert len(null_rows) == 7
    assert all(sum(r[6:]) == 0 for r in null_rows)


def test_repeated_codes_count_again(spark):
    rows = [hist(country="br", lcp=[(0, 500, 0.25)]), hist(country="fr", lcp=[(0, 500, 0.5)])]
    df = frame(spark, rows)
    for codes, expected in ((["br", "fr"], 0.75), (["br", "br"], 0.5)):
        selected = H.select_month_countries(df, "202401", codes)
        bins = H.unnest_bins(selected, keep=["year_month", "origin", "form", "connection"])
        total = bins.where("metric = 'lcp'").agg(F.sum("density")).first()[0]
        assert total == pytest.approx(expected)


def test_ratings_use_start_only(spark, thresholds):
    rows = [hist(lcp=[(2400, 2600, 0.1), (2500, 2600, 0.2), (4000, 4100, 0.3)], onload=[(6500, 6600, 0.4)],
                 cls=[("0.05", "0.10", 0.1), ("0.10", "0.15", 0.2), ("0.25", "0.30", 0.3)])]
    rated = {(r.metric, r.start): r.rating for r in H.rate_bins(H.unnest_bins(frame(spark, rows)), thresholds).collect()}
    assert rated[("lcp", D("2400"))] == "good"
    assert rated[("lcp", D("2500"))] == "average"
    assert rated[("lcp", D("4000"))] == "poor"
    assert rated[("onload", D("6500"))] == "poor"
    assert rated[("cls", D("0.05"))] == "good"
    assert rated[("cls", D("0.10"))] == "average"
    assert rated[("cls", D("0.25"))] == "poor"


def test_rated_rows_split_density_exactly(spark, thresholds):
    rows = [hist(lcp=[(0, 2500, 0.3), (2500, 4000, 0.3), (4000, None, 0.4)], fcp=[(0, 2500, 1.0)])]
    bins = H.unnest_bins(frame(spark, rows), keep=["year_month", "origin", "form", "connection"])
    out = H.rated_rows(bins, thresholds).collect()
    for r in out:
        for stem in schemas.METRIC_STEMS:
            parts = r[f"good_{stem}"] + r[f"average_{stem}"] + r[f"poor_{stem}"]
            assert parts == pytest.approx(r[f"{stem}_density"])
    assert list(out[0].asDict()) == schemas.RATED_COLUMNS


def test_country_scope_parses_dirty_lists(spark):
    lists = spark.createDataFrame(
        [(1, " br , fr ,us"), (2, "BR,\tpt"), (3, ",es,,de"), (4, ""), (5, None), (6, "fr,fr")], schemas.COUNTRY_LISTS
    )
    got = sorted(tuple(r) for r in C.country_scope(lists).collect())
    assert got == [
        (1, 1, "br"), (1, 2, "fr"), (1, 3, "us"), (2, 1, "BR"), (2, 2, "pt"),
        (3, 1, "es"), (3, 2, "de"), (6, 1, "fr"), (6, 2, "fr"),
    ]


def test_home_origins_strip_one_slash_only(spark):
    registry = spark.createDataFrame(
        [
            (1, "https://a.example//", "b", "Home", None),
            (2, "https://b.example/ ", "b", "Home", None),
            (3, "https://c.example/", "b", "home", None),
            (4, "https://d.example", "b", "Home", None),
            (5, "https://d.example/", "b", "Home", None),
            (6, None, "b", "Home", None),
        ],
        schemas.SITE_REGISTRY,
    )
    got = {r.origin: r.entries for r in R.home_origins(registry).collect()}
    assert got == {"https://a.example/": 1, "https://b.example/ ": 1, "https://d.example": 2}


def test_device_requests_need_a_true_flag(spark):
    registry = spark.createDataFrame(
        [
            (1, "u1", "b", "Home", {"desktop": True, "mobile": None}),
            (2, "u2", "b", "Home", None),
            (3, "u3", "b", "Home", {"desktop": False, "mobile": True}),
        ],
        schemas.SITE_REGISTRY,
    )
    got = sorted((r.entry_id, r.strategy) for r in R.device_requests(registry).collect())
    assert got == [(1, "desktop"), (3, "mobile")]


def test_rated_histograms_plan_is_one_scan_and_one_aggregate_shuffle(spark, sf001):
    from webperf import catalogue

    inputs = catalogue.field_inputs(spark, sf001)
    plan = FL.rated_histograms(inputs, "202312", 3)._jdf.queryExecution().executedPlan().toString()
    # The histogram scan carries the month and country filters.
    assert "EqualTo(year_month,202312)" in plan and "In(country" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Exchanges: the registry's distinct origins and the single alignment aggregate.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_invalid_bins_report_the_first_rule_broken(spark):
    from webperf.operators import field_reports as FR

    rows = [
        hist(origin="ok", lcp=[(0, 100, 0.5), (100, None, 0.5)]),
        hist(origin="density", lcp=[(0, 100, 1.5)], fcp=[(0, 100, None)]),
        hist(origin="start", lcp=[(None, 100, 0.5), (100, 50, 0.1)]),
        hist(origin="range", lcp=[(100, 100, 0.5)]),
        hist(origin="overlap", lcp=[(0, 200, 0.5), (100, 300, 0.5)]),
        hist(origin="open", lcp=[(0, None, 0.5), (100, 200, 0.5)]),
        hist(origin="empty", lcp=[], fcp=None),
    ]
    got = sorted((r.origin, r.metric, r.reason) for r in FR.invalid_histogram_rows(frame(spark, rows)).collect())
    assert got == [
        ("density", "fcp", "bad_density"),
        ("density", "lcp", "bad_density"),
        ("open", "lcp", "open_not_last"),
        ("overlap", "lcp", "overlap"),
        ("range", "lcp", "empty_range"),
        ("start", "lcp", "null_start"),
    ]


def test_p75_bin_is_first_bin_reaching_three_quarters(spark):
    from webperf.operators import field_reports as FR

    rows = [hist(lcp=[(0, 100, 0.5), (100, 200, 0.25), (200, None, 0.25)]), hist(form="desktop", lcp=[(0, 100, 0.1)])]
    got = {r.metric: r for r in FR.histogram_p75_bin(frame(spark, rows)).collect()}
    # Totals over forms: 0.6, 0.25, 0.25 of 1.1; 0.75 x 1.1 = 0.825 is first reached by [100, 200).
    assert got["lcp"].p75_start == D("100") and got["lcp"].p75_end == D("200")
    assert got["lcp"].total == pytest.approx(1.1)


def test_month_scan_repeats_rows_for_repeated_codes(spark):
    lists = spark.createDataFrame([(7, "fr, fr"), (8, "all,br")], schemas.COUNTRY_LISTS)
    rows = [hist(country="fr"), hist(country="fr", ym="202312"), hist(country="all"), hist(country="BR")]
    df = frame(spark, rows)
    assert FL.histogram_month_scan(df, lists, "202401", 7).count() == 2
    assert FL.histogram_month_scan(df, lists, "202401", 8).count() == 1
