"""Reports that set lab audits beside real-user data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webperf.functions.columns import url_origin, year_month_of
from webperf.operators import histograms as H
from webperf.operators.field_reports import VITALS, assessment, reaches_p75
from webperf.operators.registry import device_requests, home_entries
from webperf.schemas import METRIC_STEMS

DEVICES = ["desktop", "mobile"]


def brand_benchmark(parsed: DataFrame, registry: DataFrame, shares: DataFrame) -> DataFrame:
    """Each brand's months: lab audits and mean scores per device beside the good shares of its home pages.

    ``shares`` holds the rating shares of one country. A brand's audits are
    its pairs of a request and a usable response: an entry or response that
    stands twice pairs twice. The pairs are counted from sums per page, not
    written out. An origin counts once per brand, and for each of its brands.
    """
    registry = registry.where(F.col("brand").isNotNull())
    month = year_month_of(F.col("run_date"))
    audits = parsed.where("usable").groupBy("url", "strategy", month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("n"), F.count("performance_score").alias("scored"), F.sum("performance_score").alias("score")
    )
    requests = device_requests(registry).groupBy("brand", "url", "strategy").agg(F.count(F.lit(1)).alias("entries"))
    pairs = audits.join(requests, ["url", "strategy"])

    def per_device(device: str, column: str):
        return F.sum(F.when(F.col("strategy") == device, F.col(column) * F.col("entries")))

    lab = pairs.groupBy("year_month", "brand").agg(
        *[F.coalesce(per_device(d, "n"), F.lit(0)).alias(f"{d}_audits") for d in DEVICES],
        *[(per_device(d, "score") / F.nullif(per_device(d, "scored"), F.lit(0))).alias(f"{d}_score") for d in DEVICES],
    )
    homes = home_entries(registry).select("brand", "origin").distinct()

    def good_share(metric: str):
        good, total = (F.sum(F.when(F.col("metric") == metric, F.col(c))) for c in ("good", "total"))
        return F.when(total != 0, good / total).alias(f"good_{metric}")

    field = shares.join(homes, "origin").groupBy("year_month", "brand", "origin", "metric").agg(
        F.sum("good").alias("good"), F.sum("total").alias("total")
    )
    field = field.groupBy("year_month", "brand").agg(F.count_distinct("origin").alias("origins"), *[good_share(m) for m in VITALS])
    return lab.join(field, ["year_month", "brand"], "full").select(
        "year_month", "brand",
        *[c for d in DEVICES for c in (F.coalesce(f"{d}_audits", F.lit(0)).alias(f"{d}_audits"), F.col(f"{d}_score"))],
        F.coalesce("origins", F.lit(0)).alias("origins"),
        *[f"good_{m}" for m in VITALS],
    )


def origin_month_report(hist: DataFrame, thresholds: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per country, month and origin: rating shares, vitals and audit counts.

    The histograms are read once: bins summed per origin give the shares and,
    through their running sums, the bins at the 75th percentile. Months with
    audits but without real-user data of all countries get a row of their
    own, so the audits of the rows for ``all`` add up to every response.
    """
    place = ["country", "year_month", "origin"]
    bins = H.rate(H.unnest_bins(hist), thresholds).groupBy(*place, "metric", "start", "ended", "rating").agg(F.sum("density").alias("density"))
    bins = bins.withColumn("p75", reaches_p75([*place, "metric"]))

    def share(metric: str, rating: str):
        own = (F.col("metric") == metric) & F.col("rating").isNotNull()
        total = F.sum(F.when(own, F.col("density")))
        part = F.coalesce(F.sum(F.when(own & (F.col("rating") == rating), F.col("density"))), F.lit(0.0))
        return F.when(total != 0, part / total).alias(f"{rating}_{metric}")

    def vital(metric: str):
        found = F.when((F.col("metric") == metric) & F.col("p75"), F.struct("start", F.col("ended").isNull(), "ended", "rating"))
        return F.min(found).getField("rating").alias(f"{metric}_rating")

    field = bins.groupBy(*place).agg(
        *[share(m, r) for m in METRIC_STEMS for r in ("good", "average", "poor")], *[vital(m) for m in VITALS]
    )
    field = field.withColumn("assessment", assessment())
    audits = parsed.groupBy(
        F.lit("all").alias("country"),
        year_month_of(F.col("run_date")).alias("year_month"),
        url_origin(F.col("url")).alias("origin"),
    ).agg(F.count(F.lit(1)).alias("audits"), F.count(F.when(F.col("usable"), True)).alias("usable_audits"))
    both = field.join(audits, place, "full")
    countries = Window.partitionBy("year_month", "origin")
    counts = [F.coalesce(F.max(c).over(countries), F.lit(0)).alias(c) for c in ("audits", "usable_audits")]
    return both.select(*field.columns, *counts)
