"""Field reports against sums over the raw histograms in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from webperf import catalogue, schemas
from webperf.sources import tables as S


@pytest.fixture(scope="module")
def bins(spark, sf0001):
    """Every rated bin: (country, month, origin, metric, form, connection, rating, density)."""
    bounds = {r.metric: r for r in S.metric_thresholds(spark, sf0001).collect()}
    found = []
    for row in S.field_histograms(spark, sf0001).collect():
        form, connection = (s and s.name for s in (row.form_factor, row.effective_connection_type))
        for stem, key, path in schemas.METRICS:
            value = row
            for part in [*path.split("."), "histogram", "bin"]:
                value = value and value[part]
            for b in value or []:
                if b.start is not None and b.density is not None:
                    limit = bounds[key]
                    rating = "good" if b.start < limit.min_value else "average" if b.start < limit.max_value else "poor"
                    found.append((row.country, row.year_month, row.origin, stem, form, connection, rating, b.density))
    return found


def shares(bins, key) -> dict:
    """Good share by key, where there is any density."""
    sums = defaultdict(lambda: [0.0, 0.0])
    for b in bins:
        sums[key(b)][0] += b[7] * (b[6] == "good")
        sums[key(b)][1] += b[7]
    return {k: good / total for k, (good, total) in sums.items() if total}


def test_form_factor_gap(spark, sf0001, bins):
    by_form = shares(bins, lambda b: b[:5])
    found = catalogue.form_factor_gap(spark, sf0001).collect()
    assert {tuple(r[:4]) for r in found} == {k[:4] for k in by_form if k[4] in ("phone", "desktop")}
    for r in found:
        phone, desktop = (by_form.get((*r[:4], form)) for form in ("phone", "desktop"))
        gap = None if None in (phone, desktop) else pytest.approx(desktop - phone)
        assert (r.phone_good_share, r.desktop_good_share, r.gap) == (phone and pytest.approx(phone), desktop and pytest.approx(desktop), gap)


def test_connection_rating_mix(spark, sf0001, bins):
    expected = shares(bins, lambda b: (b[0], b[1], b[5], b[3]))
    origins = defaultdict(set)
    for b in bins:
        origins[b[0], b[1], b[5], b[3]].add(b[2])
    found = catalogue.connection_rating_mix(spark, sf0001).collect()
    assert {tuple(r[:4]) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert r.good_share == pytest.approx(expected[tuple(r[:4])]) and r.origins == len(origins[tuple(r[:4])])


def test_trend_and_ranking(spark, sf0001, bins):
    share = shares(bins, lambda b: (b[0], b[2], b[3], b[1]))
    found = catalogue.rating_trend(spark, sf0001).collect()
    assert set(share) <= {tuple(r[:4]) for r in found}
    for r in found:
        before = share.get((*r[:3], str(int(r.year_month) - 1)))
        assert r.prev_good_share == (None if before is None else pytest.approx(before))
    ranked = sorted((-v, k[1]) for k, v in share.items() if (k[0], k[2], k[3]) == (catalogue.RANK_COUNTRY, catalogue.RANK_METRIC, catalogue.MONTH))
    top = catalogue.top_origins_by_good_share(spark, sf0001).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) == min(len(ranked), catalogue.TOP_K)
    assert [r.good_share for r in top] == [pytest.approx(-v) for v, _ in ranked[: len(top)]]


def test_lab_paint_beside_field_share(spark, sf0001, bins):
    share = shares([b for b in bins if b[0] == "all" and b[3] == "lcp"], lambda b: (b[2], b[1]))
    lab = defaultdict(list)
    for r in catalogue.parsed_responses(spark, sf0001).where("usable").select("url", "run_date", "lab.Lab_LCP").collect():
        if r.Lab_LCP:
            lab["/".join(r.url.split("/")[:3]), f"{r.run_date:%Y%m}"].append(r.Lab_LCP)
    found = catalogue.field_vs_lab_by_origin(spark, sf0001).collect()
    assert {tuple(r[:2]) for r in found} == set(share) & set(lab) and found
    for r in found:
        values = lab[r.origin, r.year_month]
        assert (r.field_good_share, r.lab_mean_lcp, r.lab_audits) == (pytest.approx(share[tuple(r[:2])]), pytest.approx(sum(values) / len(values)), len(values))


def test_chart_of_one_origin_is_in_order(spark, sf0001):
    rows = catalogue.order_bins(spark, sf0001).orderBy("row_number").collect()
    last = lambda v: (v is None, v or 0)
    order = [(r.form is None, r.form or "", r.connection is None, r.connection or "", last(r.start), last(r.ended)) for r in rows]
    assert rows and order == sorted(order) and len({r.origin for r in rows}) == 1
    assert [r.row_number for r in rows] == list(range(1, len(rows) + 1))
    whole = catalogue.rated_histograms(spark, sf0001).where(f"origin = '{rows[0].origin}'").count()
    assert len(rows) == whole
    assert catalogue.order_bins(spark, sf0001, "https://nobody.example").count() == 0
