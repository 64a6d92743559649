"""Reports over the field histograms: rating shares, trends, gaps, the 75th
percentile bin, data-quality checks and origin clusters.

Each report flattens the bins once (one Generate over all eight metrics),
rates them against the broadcast threshold table and aggregates. Groups are
(country, month, origin, metric) or coarser, pre-aggregated map-side, so a
very large origin is spread over many groups and never one task.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webperf.functions.columns import shift_month
from webperf.operators import histograms as H
from webperf.schemas import METRICS

GROUP = ["country", "year_month", "origin", "metric"]
VITALS = ["lcp", "fid", "cls"]


def rated_bins(hist: DataFrame, thresholds: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Every bin with a non-null start and density, rated by its start."""
    bins = H.unnest_bins(hist, metrics=metrics).where(F.col("start").isNotNull() & F.col("density").isNotNull())
    return H.rate(bins, thresholds)


def _class_sum(rating: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("rating") == rating, F.col("density"))), F.lit(0.0))


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part / total)


def origin_rating_shares(hist: DataFrame, thresholds: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Good, average and poor density per country, month, origin and metric (of ``metrics``, all by default)."""
    sums = rated_bins(hist, thresholds, metrics).groupBy(*GROUP).agg(
        _class_sum("good").alias("good"), _class_sum("average").alias("average"), _class_sum("poor").alias("poor")
    )
    total = F.col("good") + F.col("average") + F.col("poor")
    return sums.select(*GROUP, "good", "average", "poor", total.alias("total"), _share(F.col("good"), total).alias("good_share"))


def rating_trend(shares: DataFrame) -> DataFrame:
    """Month-over-month change of each good share (previous calendar month only)."""
    months = Window.partitionBy("country", "origin", "metric").orderBy("year_month")
    follows = F.lag("year_month").over(months) == shift_month(F.col("year_month"), -1)
    return shares.select(
        "country", "origin", "metric", "year_month", "good_share",
        F.when(follows, F.lag("good_share").over(months)).alias("prev_good_share"),
    ).withColumn("change", F.col("good_share") - F.col("prev_good_share"))


def form_factor_gap(hist: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Good share of phone against desktop traffic per country, month, origin and metric."""
    bins = rated_bins(hist.where(F.col("form_factor.name").isin("phone", "desktop")), thresholds)
    rated = F.col("rating").isNotNull()

    def part(form: str, good_only: bool) -> Column:
        cond = (F.col("form") == form) & rated
        if good_only:
            cond = cond & (F.col("rating") == "good")
        return F.coalesce(F.sum(F.when(cond, F.col("density"))), F.lit(0.0))

    sums = bins.groupBy(*GROUP).agg(
        part("phone", True).alias("pg"), part("phone", False).alias("pt"),
        part("desktop", True).alias("dg"), part("desktop", False).alias("dt"),
    )
    phone = F.when(F.col("pt") > 0, F.col("pg") / F.col("pt"))
    desktop = F.when(F.col("dt") > 0, F.col("dg") / F.col("dt"))
    return sums.where((F.col("pt") > 0) | (F.col("dt") > 0)).select(
        *GROUP, phone.alias("phone_good_share"), desktop.alias("desktop_good_share"),
        (desktop - phone).alias("gap"),
    )


def connection_rating_mix(hist: DataFrame, thresholds: DataFrame) -> DataFrame:
    """How good each metric is per country, month and connection over all origins."""
    sums = rated_bins(hist, thresholds).where(F.col("rating").isNotNull()).groupBy(
        "country", "year_month", "connection", "metric"
    ).agg(
        _class_sum("good").alias("good"), _class_sum("average").alias("average"), _class_sum("poor").alias("poor"),
        F.count_distinct("origin").alias("origins"),
    )
    total = F.col("good") + F.col("average") + F.col("poor")
    return sums.where(total > 0).select(
        "country", "year_month", "connection", "metric", "good", "average", "poor",
        (F.col("good") / total).alias("good_share"), "origins",
    )


def top_origins_by_good_share(shares: DataFrame, country: str, month: str, metric: str, k: int) -> DataFrame:
    """The k origins with the highest good share for one country, month and metric.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge
    of k rows per partition, so no task sees more than its own partition.
    """
    top = (
        shares.where(
            (F.col("country") == country) & (F.col("year_month") == month) & (F.col("metric") == metric)
            & F.col("good_share").isNotNull()
        )
        .orderBy(F.desc("good_share"), F.asc("origin"))
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("good_share"), F.asc("origin"))).cast("int"))
    return ranked.select("rank", "origin", "good_share", "total")


def histogram_p75_bin(hist: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """The bin holding the 75th percentile per country, month, origin and metric.

    Densities are summed per bin first; the running sum then runs over the
    (few) bins of each group, ordered by start and then end with open bins last.
    """
    bins = (
        H.unnest_bins(hist, metrics=metrics)
        .where(F.col("start").isNotNull())
        .groupBy(*GROUP, "start", "ended")
        .agg(F.sum("density").alias("density"))
    )
    return (
        bins.withColumn("p75", reaches_p75(GROUP))
        .groupBy(*GROUP)
        .agg(F.min(F.when(F.col("p75"), F.struct("start", F.col("ended").isNull().alias("open"), "ended"))).alias("p"), F.sum("density").alias("total"))
        .where(F.col("p").isNotNull())
        .select(*GROUP, F.col("p.start").alias("p75_start"), F.col("p.ended").alias("p75_end"), "total")
    )


def reaches_p75(group: list[str]) -> Column:
    """Whether the densities of a group's bins, summed in order, have come to three quarters of their total.

    Bins without a start do not count.
    """
    whole = Window.partitionBy(*group)
    upward = whole.orderBy(F.col("start").asc_nulls_last(), F.col("ended").asc_nulls_last())
    density = F.when(F.col("start").isNotNull(), F.coalesce(F.col("density"), F.lit(0.0))).otherwise(0.0)
    total = F.sum(density).over(whole)
    running = F.sum(density).over(upward.rowsBetween(Window.unboundedPreceding, 0))
    return F.col("start").isNotNull() & (total > 0) & (running >= 0.75 * total - 1e-12)


def vitals_assessment(p75: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Loading, interactivity and layout-stability ratings from the p75 bins."""
    rated = H.rate(
        p75.where(F.col("metric").isin(VITALS)).withColumnRenamed("p75_start", "start"), thresholds
    )
    pick = {m: F.max(F.when(F.col("metric") == m, F.col("rating"))) for m in VITALS}
    out = rated.groupBy("country", "year_month", "origin").agg(
        *[expr.alias(f"{m}_rating") for m, expr in pick.items()]
    )
    return out.withColumn("assessment", assessment())


def assessment() -> Column:
    """``fail`` if any vital is average or poor, ``pass`` if all are good, else NULL."""
    any_bad, all_good = F.lit(False), F.lit(True)
    for metric in VITALS:
        rating = F.col(f"{metric}_rating")
        any_bad = any_bad | F.coalesce(rating.isin("average", "poor"), F.lit(False))
        all_good = all_good & F.coalesce(rating == "good", F.lit(False))
    return F.when(any_bad, "fail").when(all_good, "pass")


def origin_month_gaps(hist: DataFrame) -> DataFrame:
    """Origins whose published (``all``) monthly data has missing months."""
    months = hist.where(F.col("country") == "all").groupBy("origin").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count_distinct("year_month").alias("months"),
    )
    first = F.col("first_month")
    last = F.col("last_month")
    span = (
        (F.substring(last, 1, 4).cast("int") - F.substring(first, 1, 4).cast("int")) * 12
        + F.substring(last, 5, 2).cast("int") - F.substring(first, 5, 2).cast("int") + 1
    )
    return months.withColumn("missing", (span - F.col("months")).cast("long"))


def form_factor_mix(hist: DataFrame) -> DataFrame:
    """Each form's share of an origin's LCP density per country and month."""
    bins = H.with_flat_keys(hist).select(
        "country", "year_month", "origin", "form",
        F.explode("largest_contentful_paint.histogram.bin").alias("b"),
    )
    sums = (
        bins.where(F.col("b.density").isNotNull())
        .groupBy("country", "year_month", "origin", "form")
        .agg(F.sum("b.density").alias("density"))
        .where(F.col("density") > 0)
    )
    whole = Window.partitionBy("country", "year_month", "origin")
    return sums.withColumn("share", F.col("density") / F.sum("density").over(whole))


def _metric_rows(hist: DataFrame) -> DataFrame:
    """One row per input row and metric, carrying that metric's bin list."""
    entries = F.array(*[
        F.struct(F.lit(stem).alias("metric"), F.col(f"{path}.histogram.bin").alias("bins"))
        for stem, _, path in METRICS
    ])
    return H.with_flat_keys(hist).select("country", "year_month", "origin", "form", "connection", F.inline(entries))


def density_totals(hist: DataFrame) -> DataFrame:
    """Histogram mass and bin-less rows per country, month, origin and metric.

    Each row's total is folded inside the row (``aggregate``), so bins are
    never exploded.
    """
    rows = _metric_rows(hist).select(
        *GROUP,
        F.aggregate("bins", F.lit(0.0), lambda acc, b: acc + F.coalesce(b.getField("density"), F.lit(0.0))).alias("row_total"),
        F.coalesce(F.size("bins") <= 0, F.lit(True)).alias("empty"),
    )
    return rows.groupBy(*GROUP).agg(
        F.coalesce(F.sum("row_total"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("empty"), True)).alias("empty_rows"),
    )


def invalid_histogram_rows(hist: DataFrame) -> DataFrame:
    """Rows and metrics whose bins break a basic rule, with the first rule broken."""
    bins = F.col("bins")
    n = F.size(bins)
    head = F.slice(bins, 1, F.greatest(n - 1, F.lit(1)))
    tail = F.slice(bins, 2, F.greatest(n - 1, F.lit(1)))
    # Bin i+1 starting before bin i ends, for consecutive bins as listed.
    overlaps = F.when(n > 1, F.zip_with(tail, head, lambda cur, prev: cur.getField("start") < prev.getField("end")))

    def density_bad(b):
        d = b.getField("density")
        return d.isNull() | (d < 0) | (d > 1)

    reason = (
        F.when(F.exists(bins, density_bad), "bad_density")
        .when(F.exists(bins, lambda b: b.getField("start").isNull()), "null_start")
        .when(F.exists(bins, lambda b: b.getField("end").isNotNull() & (b.getField("end") <= b.getField("start"))), "empty_range")
        .when(F.coalesce(F.exists(overlaps, lambda o: o), F.lit(False)), "overlap")
        .when((n > 1) & F.exists(head, lambda b: b.getField("end").isNull()), "open_not_last")
    )
    return (
        _metric_rows(hist)
        .where(F.size("bins") > 0)
        .select("country", "year_month", "origin", "form", "connection", "metric", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def registry_coverage(hist: DataFrame, origins: DataFrame, month: str) -> DataFrame:
    """For each registered home origin: field data in ``all``, other countries and rows in a month."""
    stats = (
        hist.where(F.col("year_month") == month)
        .join(origins.select("origin"), "origin", "left_semi")
        .groupBy("origin")
        .agg(
            F.max(F.col("country") == "all").alias("in_all"),
            F.count_distinct(F.when(F.col("country") != "all", F.col("country"))).alias("countries"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return origins.select("origin").join(stats, "origin", "left").select(
        "origin",
        F.coalesce(F.col("in_all"), F.lit(False)).alias("in_all"),
        F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def origin_profile_clusters(shares: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups origins by their good/average/poor profile over the eight metrics.

    Each origin's profile is its share of good, average and poor density per
    metric over all months of the all-countries data (24 features; a metric
    without data contributes zeros). Spark ML's distributed k-means then
    assigns each origin to one of ``k`` clusters.
    """
    sums = shares.where(F.col("country") == "all").groupBy("origin", "metric").agg(
        F.sum("good").alias("good"), F.sum("average").alias("average"), F.sum("poor").alias("poor")
    )
    total = F.col("good") + F.col("average") + F.col("poor")
    features = []
    aggs = []
    for stem, _, _ in METRICS:
        for cls in ("good", "average", "poor"):
            name = f"{cls}_{stem}"
            features.append(name)
            aggs.append(F.coalesce(F.max(F.when(F.col("metric") == stem, F.col(cls) / total)), F.lit(0.0)).alias(name))
    profiles = sums.where(total > 0).groupBy("origin").agg(*aggs)
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("origin", F.col("cluster").cast("int").alias("cluster"), *features)
