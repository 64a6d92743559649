"""Audit operators over parsed responses: usability, lab and real-user values,
audit references, opportunities, requests and the two stored row shapes.

All of them work on the output of :func:`webperf.sources.audit_json.parse_responses`
and stay row-local (array functions, no shuffle) except where requests are
paired with responses, which is an equi-join on (url, strategy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webperf import schemas
from webperf.functions.columns import falsy_to_null, truncate_bytes, empty_to_null


def usable_responses(parsed: DataFrame) -> DataFrame:
    """Whether each response can be loaded and, if not, the first reason."""
    return parsed.select("response_id", "usable", "reason")


def fcp_idle_whole(parsed_lab: Column) -> Column:
    """False exactly when first-cpu-idle is present, non-zero and fractional."""
    value = parsed_lab.getField("Lab_FCPUIdle")
    return ~F.coalesce((value != 0) & (value != F.floor(value)), F.lit(False))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Every response a load drops, and the table it misses.

    Unusable responses miss both tables. A usable one whose first-cpu-idle is
    fractional cannot fit the integer column, so only its metrics row is
    rejected; its suggestions still load.
    """
    fractional = F.col("usable") & ~fcp_idle_whole(F.col("lab"))
    return (
        parsed.where(~F.col("usable") | fractional)
        .select(
            "response_id", "url", "strategy", "run_date",
            F.when(F.col("usable"), F.lit("metrics")).otherwise(F.lit("both")).alias("target"),
            F.when(F.col("usable"), F.lit("fractional_first_cpu_idle")).otherwise(F.col("reason")).alias("reason"),
        )
    )


def _lab_columns(lab: Column, raw_idle: bool = False, keep_zeros: bool = False) -> list[Column]:
    columns = []
    for column, _ in schemas.LAB_AUDITS:
        value = lab.getField(column)
        if column == "Lab_FCPUIdle" and not raw_idle:
            whole = F.when(value == F.floor(value), value)
            columns.append(falsy_to_null(whole, keep_zeros).cast("long").alias(column))
        else:
            columns.append(falsy_to_null(value, keep_zeros).alias(column))
    return columns


def lab_metrics(parsed: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Device, score and the lab timings of each usable response; 0 is missing unless zeros are kept."""
    lab = F.col("lab")
    return parsed.where("usable").select(
        "response_id",
        F.col("emulated_form_factor").alias("Device"),
        F.col("performance_score").alias("Score"),
        *_lab_columns(lab, keep_zeros=keep_zeros),
        falsy_to_null(lab.getField("max_potential_fid"), keep_zeros).alias("max_potential_fid"),
        fcp_idle_whole(lab).alias("fcp_idle_whole"),
    )


def _percentile_text(value: Column, keep_zeros: bool) -> Column:
    """A percentile as base-10 integer text (``1200``, never ``1200.0``); 0 is missing unless zeros are kept."""
    nonzero = falsy_to_null(value, keep_zeros)
    return F.when(nonzero == F.floor(nonzero), nonzero.cast("long").cast("string")).otherwise(nonzero.cast("string"))


def _loading_columns(loading: Column, keep_zeros: bool = False) -> list[Column]:
    columns = []
    for stem, _ in schemas.LOADING_METRICS:
        columns.append(empty_to_null(loading.getField(f"{stem}_category")).alias(f"Loading_{stem}_Category"))
        columns.append(_percentile_text(loading.getField(f"{stem}_percentile"), keep_zeros).alias(f"Loading_{stem}"))
    columns.append(empty_to_null(loading.getField("overall_category")).alias("Loading_Overall_Category"))
    return columns


def field_metrics(parsed: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Real-user categories and percentiles reported with each usable response."""
    return parsed.where("usable").select("response_id", "has_loading", *_loading_columns(F.col("loading"), keep_zeros))


def resolve_audit_refs(parsed: DataFrame) -> DataFrame:
    """One row per usable response and performance audit reference, in order."""
    return parsed.where("usable").select("response_id", F.inline("resolved")).select(
        "response_id", "position", "ref_id", "found", "type", "value"
    )


def is_opportunity(ref: Column) -> Column:
    return ref.getField("found") & (ref.getField("type") == "opportunity") & (ref.getField("value") > 0)


def with_opportunities(parsed: DataFrame) -> DataFrame:
    """Usable responses with ``opportunities``: each one's first reference in the response."""
    found = parsed.where("usable").withColumn("opportunities", F.filter("resolved", is_opportunity))
    found = found.withColumn("_ids", F.transform("opportunities", lambda r: r.getField("ref_id")))
    first = F.filter("opportunities", lambda r, i: F.array_position("_ids", r.getField("ref_id")) == i + 1)
    return found.withColumn("opportunities", first).drop("_ids")


def ranked_opportunities(resolved: Column) -> Column:
    """The response's opportunities, largest saving first; ties keep reference order.

    Sorted inside the row (no shuffle) on (-value, position).
    """
    keyed = F.transform(
        F.filter(resolved, is_opportunity),
        lambda r: F.struct((-r.getField("value")).alias("neg_value"), r.getField("position").alias("pos"), r.alias("ref")),
    )
    return F.transform(F.sort_array(keyed), lambda k: k.getField("ref"))


def opportunity_filter(parsed: DataFrame) -> DataFrame:
    """Referenced audits that are opportunities with a positive saving."""
    return (
        parsed.where("usable")
        .select("response_id", F.inline(F.filter("resolved", is_opportunity)))
        .select("response_id", "position", F.col("ref_id").alias("audit_id"), "value")
    )


def order_opportunities(parsed: DataFrame) -> DataFrame:
    """Each response's opportunities ranked 1, 2, ... by saving, largest first."""
    return (
        parsed.where("usable")
        .select("response_id", F.posexplode(ranked_opportunities(F.col("resolved"))).alias("pos", "ref"))
        .select(
            "response_id",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("ref.ref_id").alias("audit_id"),
            F.col("ref.position").alias("position"),
            F.col("ref.value").alias("value"),
        )
    )


def responses_of_day(parsed: DataFrame, day) -> DataFrame:
    return parsed.where(F.col("run_date") == F.lit(day))


def attach_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Pairs each request with every response for its exact url and strategy.

    An equi-join on (url, strategy): both sides shuffle on those keys unless
    the request side is small enough for Spark to broadcast it; adaptive
    execution splits a hot url.
    """
    return requests.join(responses, ["url", "strategy"], "inner")


def unanswered_requests(requests: DataFrame, responses_of_the_day: DataFrame) -> DataFrame:
    """Requests of the day with no landed response at all (any body counts)."""
    return requests.join(
        responses_of_the_day.select("url", "strategy"), ["url", "strategy"], "left_anti"
    ).select("entry_id", "strategy", "url")


def metrics_rows(
    pairs: DataFrame, day_column: Column, raw_idle: bool = False, keep: list[str] | None = None, keep_zeros: bool = False
) -> DataFrame:
    """The 27 stored metrics columns for request/response pairs.

    ``Lab_FID`` comes from max-potential-fid but only when real-user data came
    with the audit (an empty object counts). A measured 0 is stored as missing
    unless ``keep_zeros`` is set.
    """
    lab = F.col("lab")
    return pairs.select(
        day_column.alias("Data"),
        F.col("brand").alias("Brand"),
        F.col("page").alias("Page"),
        F.col("url").alias("Site"),
        F.col("emulated_form_factor").alias("Device"),
        F.col("performance_score").alias("Score"),
        *_lab_columns(lab, raw_idle, keep_zeros),
        *_loading_columns(F.col("loading"), keep_zeros),
        F.when(F.col("has_loading"), falsy_to_null(lab.getField("max_potential_fid"), keep_zeros)).alias("Lab_FID"),
        *[F.col(c) for c in (keep or [])],
    )


def suggestion_rows(pairs: DataFrame, day_column: Column, default_brand: str, extra: bool = True) -> DataFrame:
    """One stored suggestion row per pair and ranked opportunity.

    Page defaults to ``Home`` and brand to ``default_brand`` when missing.
    Savings of 0 are stored as missing; byte savings are truncated to whole bytes.
    """
    exploded = pairs.select(
        "*", F.posexplode(ranked_opportunities(F.col("resolved"))).alias("_pos", "_op")
    )
    op = F.col("_op")
    columns = [
        day_column.alias("data"),
        F.coalesce(F.col("page"), F.lit("Home")).alias("page"),
        F.col("form_factor").alias("device"),
        op.getField("title").alias("opportunity"),
        op.getField("score").alias("score"),
        op.getField("description").alias("description"),
        op.getField("economy").alias("economy"),
        falsy_to_null(op.getField("savings_ms")).alias("loading_impact"),
        truncate_bytes(op.getField("savings_bytes")).alias("data_impact"),
        op.getField("type").alias("suggestion_type"),
        F.coalesce(F.col("brand"), F.lit(default_brand)).alias("brand"),
        F.col("final_url").alias("url"),
    ]
    if extra:
        columns += ["response_id", "entry_id", (F.col("_pos") + 1).cast("int").alias("rank")]
    return exploded.select(*columns)


def dedup_responses(responses: DataFrame) -> DataFrame:
    """One row per set of delivered copies (same url, strategy, fetched_at and body).

    The first landed copy is kept (ties by smallest response_id). Copies are
    found by one aggregate keyed on the SHA-256 digest of the body instead of
    the body text, so the shuffle carries 64 characters per row rather than
    whole responses; the earliest (landed_at, response_id) is kept with
    ``min`` on a struct, which combines map-side, so a hot key never
    materialises a group.
    """
    keyed = responses.select(
        "url", "strategy", "fetched_at", F.sha2(F.col("body"), 256).alias("_body_digest"),
        F.struct("landed_at", "response_id").alias("_first"),
    )
    return keyed.groupBy("url", "strategy", "fetched_at", "_body_digest").agg(
        F.min("_first").alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        F.col("_first.response_id").alias("response_id"),
        "url", "strategy", "fetched_at",
        F.col("_first.landed_at").alias("landed_at"),
        "copies",
    )




def formatter_rows(pairs: DataFrame, day_column: Column) -> DataFrame:
    """Metrics rows as the audit formatter emits them, before typing.

    Lab columns are spelled ``LAB_*``, first-cpu-idle is the raw number (a
    fractional value is kept), and the requested device rides along as an
    extra column the table does not declare.
    """
    rows = metrics_rows(pairs, day_column, raw_idle=True, keep=["strategy"])
    return rows.select(
        *[F.col(c).alias("LAB_" + c[len("Lab_"):]) if c.startswith("Lab_") else F.col(c) for c in rows.columns]
    )
