"""Reports without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from webperf import catalogue
from webperf.operators import audit_reports as AR
from webperf.sources import tables as S
from webperf.sources.audit_json import parse_responses


@pytest.fixture(scope="module")
def usable(spark, sf001):
    parsed = parse_responses(S.audit_responses(spark, sf001)).where("usable")
    return parsed.select(
        "response_id", "url", "strategy", "run_date", "fetched_at", "final_url",
        F.col("performance_score").alias("score"),
        *[F.col("lab").getField(c).alias(c) for c in ("Lab_FCP", "Lab_SpeedIndex", "Lab_LCP", "Lab_TBT", "Lab_CLS")],
    ).toPandas()


def test_rolling_score_matches_brute_force(spark, sf001, usable):
    got = catalogue.rolling_score_7d(spark, sf001).toPandas()
    for _, row in got.sample(n=min(60, len(got)), random_state=1).iterrows():
        window = usable[
            (usable.url == row.url) & (usable.strategy == row.strategy)
            & (usable.run_date <= row.run_date) & (usable.run_date >= row.run_date - dt.timedelta(days=6))
        ]
        assert row.responses_7d == len(window)
        expected = window.score.dropna().mean()
        assert (np.isnan(expected) and pd.isna(row.rolling_mean_score)) or row.rolling_mean_score == pytest.approx(expected)


def test_score_model_matches_least_squares(spark, sf001, usable):
    got = catalogue.lab_score_model(spark, sf001).toPandas()
    for strategy, group in usable.groupby("strategy"):
        cols = ["Lab_FCP", "Lab_SpeedIndex", "Lab_LCP", "Lab_TBT", "Lab_CLS"]
        data = group.dropna(subset=["score", *cols])
        x = np.column_stack([np.ones(len(data)), data[cols].to_numpy()])
        beta, *_ = np.linalg.lstsq(x, data.score.to_numpy(), rcond=None)
        fit = got[got.strategy == strategy].set_index("term")
        terms = ["intercept", *AR.MODEL_AUDITS]
        assert np.allclose(fit.loc[terms, "coefficient"].to_numpy(), beta, rtol=1e-6, atol=1e-9)
        residual = data.score.to_numpy() - x @ beta
        r2 = 1 - (residual ** 2).sum() / ((data.score - data.score.mean()) ** 2).sum()
        assert fit.r2.iloc[0] == pytest.approx(r2, rel=1e-6)
        assert (fit.rows == len(data)).all()


def test_approximate_quantiles_within_rank_error(spark, sf001, usable):
    got = catalogue.approx_score_quantiles(spark, sf001).toPandas()
    scored = usable.dropna(subset=["score"]).assign(year_month=lambda d: d.run_date.map(lambda x: x.strftime("%Y%m")))
    for _, row in got.iterrows():
        values = np.sort(scored[(scored.strategy == row.strategy) & (scored.year_month == row.year_month)].score.to_numpy())
        assert row.responses == len(values)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack


def test_approximate_distinct_within_five_percent(spark, sf001, usable):
    got = catalogue.approx_distinct_final_urls(spark, sf001).toPandas()
    data = usable.dropna(subset=["final_url"]).assign(year_month=lambda d: d.run_date.map(lambda x: x.strftime("%Y%m")))
    exact = data.groupby(["strategy", "year_month"]).final_url.nunique()
    for _, row in got.iterrows():
        assert abs(row.final_urls - exact[(row.strategy, row.year_month)]) <= 0.05 * exact[(row.strategy, row.year_month)]


def test_score_regressions_compare_with_previous_scored_day(spark, sf001, usable):
    got = catalogue.score_regressions(spark, sf001).toPandas()
    daily = usable.groupby(["url", "strategy", "run_date"]).score.mean().dropna().reset_index()
    expected = []
    for (url, strategy), group in daily.groupby(["url", "strategy"]):
        group = group.sort_values("run_date")
        for prev, cur in zip(group.itertuples(), list(group.itertuples())[1:]):
            if prev.score - cur.score >= 0.1 - 1e-9:
                expected.append((url, strategy, cur.run_date))
    assert sorted(expected) == sorted(zip(got.url, got.strategy, got.run_date))


def test_top_opportunities_rank_by_total_saving(spark, sf001):
    got = catalogue.top_opportunities(spark, sf001).toPandas()
    for _, group in got.groupby("brand"):
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, len(group) + 1))
        keys = list(zip(-group.total_loading_impact, group.opportunity))
        assert keys == sorted(keys)
        assert len(group) <= catalogue.TOP_K


def test_anomalies_are_three_deviations_out(spark, sf001, usable):
    got = catalogue.score_anomalies(spark, sf001).toPandas()
    scored = usable.dropna(subset=["score"])
    stats = scored.groupby(["url", "strategy"]).score.agg(["count", "mean", "std"])
    expected = set()
    for row in scored.itertuples():
        n, mean, sd = stats.loc[(row.url, row.strategy)]
        if n >= 10 and sd > 0 and abs(row.score - mean) >= 3 * sd:
            expected.add(row.response_id)
    assert set(got.response_id) == expected
