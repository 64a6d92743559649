"""The monitored-page registry: flat scan, audit requests, home origins, issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webperf.functions.columns import strip_trailing_slash, trim_blanks

# Page kinds a registry entry is expected to use, spelled exactly.
PAGE_KINDS = ["Home", "Product", "Category", "Search", "Checkout", "Blog"]


def site_registry_scan(registry: DataFrame) -> DataFrame:
    """One row per entry with the device flags as columns; values unchanged."""
    return registry.select(
        "entry_id", "url", "brand", "page",
        F.col("strategy.desktop").alias("desktop"),
        F.col("strategy.mobile").alias("mobile"),
    )


def device_requests(registry: DataFrame) -> DataFrame:
    """One audit request per entry and enabled device.

    The two flags are unpivoted into rows and only true flags survive, so a
    false, NULL or missing flag (or a NULL strategy) gives no request.
    """
    devices = F.array(
        F.struct(F.lit("desktop").alias("strategy"), F.col("strategy.desktop").alias("enabled")),
        F.struct(F.lit("mobile").alias("strategy"), F.col("strategy.mobile").alias("enabled")),
    )
    return (
        registry.select("entry_id", "url", "brand", "page", F.inline(devices))
        .where(F.col("enabled"))
        .select("entry_id", "strategy", "url", "brand", "page")
    )


def home_entries(registry: DataFrame) -> DataFrame:
    """Entries whose page is exactly ``Home`` with their origin."""
    return (
        registry.where((F.col("page") == "Home") & F.col("url").isNotNull())
        .withColumn("origin", strip_trailing_slash(F.col("url")))
    )


def home_origins(registry: DataFrame) -> DataFrame:
    """Distinct origins of home pages and how many entries give each."""
    return home_entries(registry).groupBy("origin").agg(F.count(F.lit(1)).alias("entries"))


def registry_issues(registry: DataFrame) -> DataFrame:
    """Entries the loads silently skip or duplicate, with the first issue found."""
    url_counts = (
        registry.where(F.col("url").isNotNull())
        .groupBy("url").agg(F.count(F.lit(1)).alias("_url_entries"))
    )
    page = F.col("page")
    kinds_lower = [k.lower() for k in PAGE_KINDS]
    desktop = F.coalesce(F.col("strategy.desktop"), F.lit(False))
    mobile = F.coalesce(F.col("strategy.mobile"), F.lit(False))
    issue = (
        F.when(F.col("url").isNull(), "null_url")
        .when(trim_blanks(F.col("url")) != F.col("url"), "url_spaces")
        .when(page.isNull(), "null_page")
        .when(F.lower(page).isin(kinds_lower) & ~page.isin(PAGE_KINDS), "page_case")
        .when(F.col("strategy").isNull(), "null_strategy")
        .when(~desktop & ~mobile, "no_device")
        .when(F.col("_url_entries") > 1, "repeated_url")
    )
    return (
        registry.join(url_counts, "url", "left")
        .select("entry_id", "url", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )
