"""Reports over parsed audit responses: daily summaries, trends, failures,
opportunities and score models.

Aggregations group by (url, strategy[, day]) and are pre-aggregated
map-side, so a page audited far more often than others (a hot url) never
lands whole in one task. Windows run only over already-aggregated daily rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webperf.functions.columns import falsy_to_null, url_origin, utc_date, year_month_of
from webperf.operators.audits import with_opportunities
from webperf.schemas import LAB_AUDITS, LOADING_METRICS
from webperf.session import ensure_checkpoint_dir

# Lab timings used by the score model: audit ids, in term order.
MODEL_AUDITS = [
    "first-contentful-paint",
    "speed-index",
    "largest-contentful-paint",
    "total-blocking-time",
    "cumulative-layout-shift",
]
MODEL_COLUMNS = {
    "first-contentful-paint": "Lab_FCP",
    "speed-index": "Lab_SpeedIndex",
    "largest-contentful-paint": "Lab_LCP",
    "total-blocking-time": "Lab_TBT",
    "cumulative-layout-shift": "Lab_CLS",
}


def _usable(parsed: DataFrame) -> DataFrame:
    return parsed.where("usable")


def _score() -> Column:
    return F.col("performance_score")


def daily_lab_summary(parsed: DataFrame) -> DataFrame:
    """Per url, strategy and UTC day: audits, score range and mean LCP and TBT."""
    lab = F.col("lab")
    return _usable(parsed).groupBy("url", "strategy", "run_date").agg(
        F.count(F.lit(1)).alias("audits"),
        F.avg(_score()).alias("mean_score"),
        F.min(_score()).alias("min_score"),
        F.max(_score()).alias("max_score"),
        F.avg(falsy_to_null(lab.getField("Lab_LCP"))).alias("mean_lcp"),
        F.avg(falsy_to_null(lab.getField("Lab_TBT"))).alias("mean_tbt"),
    )


def rolling_score_7d(parsed: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day response count and mean score per page and device.

    Responses are first reduced to one row per day, so the window runs over
    at most one row per calendar day of each page.
    """
    daily = _usable(parsed).groupBy("url", "strategy", "run_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_score()).alias("score_sum"),
        F.count(_score()).alias("score_n"),
    )
    day_number = F.unix_date(F.col("run_date"))
    window = Window.partitionBy("url", "strategy").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "url", "strategy", "run_date",
        F.sum("n").over(window).alias("responses_7d"),
        (F.sum("score_sum").over(window) / F.sum("score_n").over(window)).alias("rolling_mean_score"),
    )


def score_regressions(parsed: DataFrame, drop_min: float = 0.1) -> DataFrame:
    """Days whose mean score fell by at least ``drop_min`` against the previous audited day."""
    daily = daily_lab_summary(parsed).where(F.col("mean_score").isNotNull())
    window = Window.partitionBy("url", "strategy").orderBy("run_date")
    with_prev = daily.select(
        "url", "strategy", "run_date",
        F.lag("run_date").over(window).alias("prev_date"),
        F.lag("mean_score").over(window).alias("prev_score"),
        F.col("mean_score").alias("score"),
    )
    return with_prev.where(
        F.col("prev_score").isNotNull() & (F.col("prev_score") - F.col("score") >= F.lit(drop_min - 1e-9))
    ).withColumn("drop", F.col("prev_score") - F.col("score"))


def top_opportunities(suggestions: DataFrame, k: int) -> DataFrame:
    """Per brand, the k opportunities with the largest total time saving."""
    totals = suggestions.groupBy("brand", "opportunity").agg(
        F.sum(F.coalesce(F.col("loading_impact"), F.lit(0.0))).alias("total_loading_impact"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    window = Window.partitionBy("brand").orderBy(F.desc("total_loading_impact"), F.asc("opportunity"))
    return (
        totals.withColumn("rank", F.row_number().over(window).cast("int"))
        .where(F.col("rank") <= k)
        .select("brand", "rank", "opportunity", "total_loading_impact", "occurrences")
    )


def opportunity_frequency(parsed: DataFrame) -> DataFrame:
    """How often each opportunity is flagged for a page and device, and its mean saving.

    Repeated references of one audit within a response count once, with the
    value of the first. Each response adds an entry without an audit, so one
    pass counts the responses too.
    """
    entry = "array<struct<audit_id:string, value:double>>"
    found = F.transform("opportunities", lambda r: F.struct(r.getField("ref_id").alias("audit_id"), r.getField("value").alias("value")))
    response = F.array(F.struct(F.lit(None), F.lit(None))).cast(entry)
    counted = (
        with_opportunities(parsed)
        .select("url", "strategy", F.inline(F.concat(response, found.cast(entry))))
        .groupBy("url", "strategy", "audit_id")
        .agg(F.count(F.lit(1)).alias("flagged"), F.avg("value").alias("mean_value"))
    )
    responses = F.max(F.when(F.col("audit_id").isNull(), F.col("flagged"))).over(Window.partitionBy("url", "strategy"))
    return counted.withColumn("responses", responses).where(F.col("audit_id").isNotNull()).select(
        "url", "strategy", "audit_id", "responses", "flagged",
        (F.col("flagged") / F.col("responses")).alias("share"), "mean_value",
    )


def suggestion_savings_by_brand(suggestions: DataFrame) -> DataFrame:
    """Estimated time and byte savings per brand, month and opportunity."""
    return suggestions.groupBy("brand", year_month_of(F.col("data")).alias("year_month"), "opportunity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("loading_impact").alias("loading_impact"),
        F.sum("data_impact").alias("data_impact"),
    )


def lab_lcp_category(lcp: Column) -> Column:
    """Lab LCP in the real-user categories: FAST below 2.5 s, AVERAGE below 4 s, else SLOW."""
    return F.when(lcp < 2500, "FAST").when(lcp < 4000, "AVERAGE").otherwise("SLOW")


def zero_value_bias(parsed: DataFrame) -> DataFrame:
    """How far the mean of each measured value shifts, per month and device, when zeros are left out.

    Covers the lab timings and the real-user percentiles, as they were sent.
    """
    lab, loading = F.col("lab"), F.col("loading")
    values = [(name, lab.getField(name)) for name in [*[c for c, _ in LAB_AUDITS], "max_potential_fid"]]
    values += [(f"Loading_{stem}", loading.getField(f"{stem}_percentile")) for stem, _ in LOADING_METRICS]
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values])
    value = F.col("value")
    return (
        _usable(parsed)
        .select(year_month_of(F.col("run_date")).alias("year_month"), "strategy", F.inline(entries))
        .where(value.isNotNull())
        .groupBy("year_month", "strategy", "metric")
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count(F.when(value == 0, True)).alias("zeros"),
            F.avg(value).alias("mean_with_zeros"),
            F.avg(falsy_to_null(value)).alias("mean_without_zeros"),
        )
    )


def lab_field_agreement(parsed: DataFrame) -> DataFrame:
    """Cross-tabulation of lab LCP category against the real-user LCP category."""
    lcp = falsy_to_null(F.col("lab").getField("Lab_LCP"))
    field = F.col("loading").getField("LCP_category")
    field = F.when(field != "", field)
    return (
        _usable(parsed)
        .where(lcp.isNotNull() & field.isNotNull())
        .groupBy("strategy", field.alias("field_category"), lab_lcp_category(lcp).alias("lab_category"))
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def failure_rates(parsed: DataFrame) -> DataFrame:
    """Per page, device and day: responses, unusable ones, rate and most common reason."""
    by_reason = parsed.groupBy("url", "strategy", "run_date", "reason").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent reason first, ties by reason: the smallest (-n, reason).
    top = F.min(F.when(F.col("reason").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("reason"))))
    return by_reason.groupBy("url", "strategy", "run_date").agg(
        F.sum("n").alias("responses"),
        F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("unusable"),
        top.getField("reason").alias("top_reason"),
    ).select(
        "url", "strategy", "run_date", "responses", "unusable",
        (F.col("unusable") / F.col("responses")).alias("rate"), "top_reason",
    )


def late_arrivals(responses: DataFrame) -> DataFrame:
    """Per UTC fetch day: responses, those landing over 24 hours late, and the worst delay."""
    delay_micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))
    return responses.groupBy(utc_date(F.col("fetched_at")).alias("run_date")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(delay_micros > 24 * 3_600_000_000, True)).alias("late"),
        (F.max(delay_micros) / 3_600_000_000.0).alias("max_delay_hours"),
    )


def device_score_gap(parsed: DataFrame) -> DataFrame:
    """Desktop against mobile mean score per page and day when both were scored."""
    score = _score()
    return (
        _usable(parsed)
        .groupBy("url", "run_date")
        .agg(
            F.avg(F.when(F.col("strategy") == "desktop", score)).alias("desktop_score"),
            F.avg(F.when(F.col("strategy") == "mobile", score)).alias("mobile_score"),
        )
        .where(F.col("desktop_score").isNotNull() & F.col("mobile_score").isNotNull())
        .withColumn("gap", F.col("desktop_score") - F.col("mobile_score"))
    )


def latest_audit_per_site(parsed: DataFrame) -> DataFrame:
    """The most recent usable audit of each url and device (ties by largest id)."""
    latest = F.max(F.struct("fetched_at", "response_id", _score().alias("score")))
    return _usable(parsed).groupBy("url", "strategy").agg(latest.alias("l")).select(
        "url", "strategy", F.col("l.response_id").alias("response_id"),
        F.col("l.fetched_at").alias("fetched_at"), F.col("l.score").alias("score"),
    )


def redirected_audits(parsed: DataFrame) -> DataFrame:
    """Usable audits whose final URL differs from the requested one."""
    same_origin = F.lower(url_origin(F.col("url"))) == F.lower(url_origin(F.col("final_url")))
    return (
        _usable(parsed)
        .where(F.col("final_url").isNotNull() & (F.col("final_url") != F.col("url")))
        .select("response_id", "url", "final_url", "strategy", "run_date", same_origin.alias("same_origin"))
    )


def approx_score_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the score per device and month."""
    quantiles = F.percentile_approx(_score(), [0.5, 0.9], accuracy)
    return (
        _usable(parsed)
        .where(_score().isNotNull())
        .groupBy("strategy", year_month_of(F.col("run_date")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("responses"), quantiles.alias("q"))
        .select("strategy", "year_month", "responses", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_final_urls(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct final URLs per device and month."""
    return (
        _usable(parsed)
        .where(F.col("final_url").isNotNull())
        .groupBy("strategy", year_month_of(F.col("run_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.approx_count_distinct("final_url", rsd).alias("final_urls"),
        )
    )


def score_anomalies(parsed: DataFrame, min_responses: int = 10, z_min: float = 3.0) -> DataFrame:
    """Audits whose score is at least ``z_min`` sample deviations from their page's mean.

    The scores are stored once, since they are read for the means and again to be compared.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    scored = _usable(parsed).where(_score().isNotNull()).select(
        "response_id", "url", "strategy", _score().alias("score")
    ).checkpoint()
    stats = scored.groupBy("url", "strategy").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("sd")
    ).where((F.col("n") >= min_responses) & (F.col("sd") > 0))
    return (
        scored.join(stats, ["url", "strategy"])
        .where(F.abs(F.col("score") - F.col("mean_score")) >= z_min * F.col("sd"))
        .select(
            "response_id", "url", "strategy", "score", "mean_score",
            ((F.col("score") - F.col("mean_score")) / F.col("sd")).alias("z"),
        )
    )


def _solve_ols(summary: pd.DataFrame) -> pd.DataFrame:
    """Least squares from the sufficient statistics of one strategy.

    The input is one row of sums (n, sum x, sum y, sum x x', sum x y, sum y y);
    the fit uses centred moments for numerical stability.
    """
    rows = []
    p = len(MODEL_AUDITS)
    for _, r in summary.iterrows():
        n = float(r["n"])
        sx = np.array([r[f"sx{i}"] for i in range(p)])
        sy = float(r["sy"])
        sxx = np.array([[r[f"sxx{i}_{j}" if i <= j else f"sxx{j}_{i}"] for j in range(p)] for i in range(p)])
        sxy = np.array([r[f"sxy{i}"] for i in range(p)])
        syy = float(r["syy"])
        mx, my = sx / n, sy / n
        cxx = sxx - n * np.outer(mx, mx)
        cxy = sxy - n * mx * my
        cyy = syy - n * my * my
        beta = np.linalg.lstsq(cxx, cxy, rcond=None)[0]
        intercept = my - float(mx @ beta)
        ssr = cyy - float(beta @ cxy)
        r2 = 1.0 - ssr / cyy if cyy > 0 else float("nan")
        terms = [("intercept", intercept)] + list(zip(MODEL_AUDITS, beta))
        for term, coef in terms:
            rows.append((r["strategy"], term, float(coef), float(r2), int(n)))
    return pd.DataFrame(rows, columns=["strategy", "term", "coefficient", "r2", "rows"])


def lab_score_model(parsed: DataFrame) -> DataFrame:
    """Per device, the least-squares fit of score on five lab timings.

    Spark reduces the responses to sufficient statistics (sums of products)
    in one distributed aggregate; only that one-row-per-device summary is
    solved, with numpy inside ``applyInPandas``.
    """
    lab = F.col("lab")
    xs = [lab.getField(MODEL_COLUMNS[a]) for a in MODEL_AUDITS]
    y = _score()
    complete = y.isNotNull()
    for x in xs:
        complete = complete & x.isNotNull()
    data = _usable(parsed).where(complete).select("strategy", y.alias("y"), *[x.alias(f"x{i}") for i, x in enumerate(xs)])
    p = len(xs)
    sums = [F.count(F.lit(1)).cast("double").alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")]
    for i in range(p):
        sums.append(F.sum(f"x{i}").alias(f"sx{i}"))
        sums.append(F.sum(F.col(f"x{i}") * F.col("y")).alias(f"sxy{i}"))
        for j in range(i, p):
            sums.append(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"sxx{i}_{j}"))
    summary = data.groupBy("strategy").agg(*sums)
    return summary.groupBy("strategy").applyInPandas(
        _solve_ols, "strategy string, term string, coefficient double, r2 double, rows bigint"
    )


def lab_lcp_by_origin_month(parsed: DataFrame) -> DataFrame:
    """Mean lab LCP and audit count per origin (text before the third ``/``) and month."""
    lcp = falsy_to_null(F.col("lab").getField("Lab_LCP"))
    return (
        _usable(parsed)
        .where(lcp.isNotNull())
        .groupBy(url_origin(F.col("url")).alias("origin"), year_month_of(F.col("run_date")).alias("year_month"))
        .agg(F.avg(lcp).alias("lab_mean_lcp"), F.count(F.lit(1)).alias("lab_audits"))
    )
