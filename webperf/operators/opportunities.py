"""Improvement opportunities over time, and the hosts that cause them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webperf.functions.columns import falsy_to_null, trim_blanks, url_host, year_month_of
from webperf.operators.audits import is_opportunity, with_opportunities
from webperf.session import ensure_checkpoint_dir
from webperf.sources.audit_json import listed_files

PAGE = ["url", "strategy"]


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``nth``, the place of each row among those of ``keys`` by ``fetched_at``, and ``next_at``.

    Rows are numbered month by month and the months put in line, so a page
    audited very often is dealt to many tasks.
    """
    rows = rows.withColumn("month", F.date_trunc("month", "fetched_at"))
    within = Window.partitionBy(*keys, "month").orderBy("fetched_at")
    between = Window.partitionBy(*keys).orderBy("month")
    months = rows.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first_at"))
    months = months.select(
        *keys,
        "month",
        F.coalesce(F.sum("n").over(between.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first_at").over(between).alias("next_month_at"),
    )
    numbered = rows.select("*", F.row_number().over(within).alias("n"), F.lead("fetched_at").over(within).alias("later_at"))
    return numbered.join(months, [*keys, "month"]).select(
        *rows.columns[:-1],
        (F.col("before") + F.col("n")).alias("nth"),
        F.coalesce("later_at", "next_month_at").alias("next_at"),
    )


def _usable(parsed: DataFrame) -> DataFrame:
    """The usable responses with what they flag, stored once, since several steps read them."""
    flagged = F.transform(
        F.filter("resolved", is_opportunity), lambda r: F.struct(r.getField("ref_id").alias("audit_id"), r.getField("value").alias("value"))
    )
    ensure_checkpoint_dir(parsed.sparkSession)
    lcp = falsy_to_null(F.col("lab.Lab_LCP")).alias("lcp")
    return parsed.where("usable").select(*PAGE, "fetched_at", F.col("performance_score").alias("score"), lcp, flagged.alias("flagged")).checkpoint()


def _episodes(usable: DataFrame) -> DataFrame:
    """The episodes with ``last``: when and how much they were flagged last, and the audit that followed."""
    audits = _numbered(usable.select(*PAGE, "fetched_at").distinct(), PAGE)
    flags = (
        usable.select(*PAGE, "fetched_at", F.inline("flagged"))
        .groupBy(*PAGE, "fetched_at", "audit_id")
        .agg(F.max("value").alias("value"))
    )
    # The place among all audits and that among the flagging ones grow alike until a run ends.
    runs = _numbered(flags, [*PAGE, "audit_id"]).drop("next_at").withColumnRenamed("nth", "flag")
    return (
        runs.join(audits, [*PAGE, "fetched_at"])
        .groupBy(*PAGE, "audit_id", (F.col("nth") - F.col("flag")).alias("run"))
        .agg(
            F.min("fetched_at").alias("opened_at"),
            F.max(F.struct("fetched_at", "next_at", "value")).alias("last"),
            F.count(F.lit(1)).alias("audits"),
            F.max("value").alias("max_value"),
        )
    )


def opportunity_episodes(parsed: DataFrame) -> DataFrame:
    """When each opportunity of a page and device appeared, how long it stayed, and when it was fixed.

    An episode is an unbroken run of audits that flag the opportunity. An
    audit is one fetch time with a usable response; repeated deliveries belong
    to the same audit and unusable responses to none. ``fixed_at`` is the
    first audit after the run, NULL while the opportunity is open.
    """
    return _episodes(_usable(parsed)).select(
        *PAGE, "audit_id", "opened_at", F.col("last.fetched_at").alias("last_flagged_at"),
        F.col("last.next_at").alias("fixed_at"), "audits", "max_value",
    )


def fix_outcomes(parsed: DataFrame) -> DataFrame:
    """What fixing each opportunity brought, per device, against the saving it promised.

    Compares the last audit that flagged it with the first that did not.
    Score and largest paint are means over the fixes where both audits have
    one; ``returned`` counts the fixes after which the opportunity came back.
    """
    usable = _usable(parsed)
    later = F.lead("opened_at").over(Window.partitionBy(*PAGE, "audit_id").orderBy("opened_at"))
    fixes = _episodes(usable).withColumn("returned", later.isNotNull()).where(F.col("last.next_at").isNotNull()).select(
        *PAGE, "audit_id", "returned", F.col("last.value").alias("promise"),
        F.col("last.fetched_at").alias("before_at"), F.col("last.next_at").alias("after_at"),
    )
    values = usable.groupBy(*PAGE, "fetched_at").agg(F.max("score").alias("score"), F.max("lcp").alias("lcp"))
    for when in ("before", "after"):
        fixes = fixes.join(values.withColumnsRenamed({"fetched_at": f"{when}_at", "score": f"score_{when}", "lcp": f"lcp_{when}"}), [*PAGE, f"{when}_at"])

    def mean(name: str, when: str):
        both = F.col(f"{name}_before").isNotNull() & F.col(f"{name}_after").isNotNull()
        return F.avg(F.when(both, F.col(f"{name}_{when}"))).alias(f"{name}_{when}")

    return fixes.groupBy("strategy", "audit_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("url").alias("pages"),
        F.count(F.when(F.col("returned"), True)).alias("returned"),
        F.avg("promise").alias("promised_ms"),
        *[mean(name, when) for name in ("score", "lcp") for when in ("before", "after")],
    )


def wasteful_hosts(parsed: DataFrame) -> DataFrame:
    """The hosts whose files cause each opportunity, per month and device.

    ``parsed`` has to carry item lists (``parse_responses(..., items=True)``).
    A response counts once per opportunity, however often it refers to it.
    The sums are built up from responses to pages to hosts, each combined
    before it is shuffled, so a host on every page is no task of its own.
    """
    listed = F.transform(
        "opportunities", lambda r: F.struct(r.getField("ref_id").alias("audit_id"), listed_files(r.getField("items")).alias("files"))
    )
    files = (
        with_opportunities(parsed)
        .select("response_id", "url", "strategy", year_month_of(F.col("run_date")).alias("year_month"), F.inline(listed))
        .select("response_id", F.col("url").alias("page"), "strategy", "year_month", "audit_id", F.inline("files"))
        .where(F.contains("url", F.lit("://")))
        .withColumn("host", F.lower(trim_blanks(url_host(F.col("url")))))
    )
    keys = ["year_month", "strategy", "audit_id", "host"]
    sums = [F.sum(c).alias(c) for c in ("items", "wasted_bytes", "wasted_ms")]
    responses = files.withColumn("items", F.lit(1)).groupBy(*keys, "page", "response_id").agg(*sums)
    pages = responses.groupBy(*keys, "page").agg(F.count(F.lit(1)).alias("responses"), *sums)
    third = F.lower(trim_blanks(url_host(F.col("page")))) != F.col("host")
    return pages.groupBy(*keys).agg(
        F.sum("responses").alias("responses"),
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(third, True)).alias("third_party_pages"),
        *sums,
    )
