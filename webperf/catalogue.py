"""Ready-to-run queries over a folder of input tables.

Every function here takes ``(spark, root)``, where ``root`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Parameters that a
scheduled job would receive (month, day, country list, ...) take the
defaults below; the underlying operators and plans accept any value.
Jobs that write tables write them to fresh folders below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webperf import schemas
from webperf.operators import audit_reports as AR
from webperf.operators import audits as A
from webperf.operators import combined_reports as CR
from webperf.operators import field_reports as FR
from webperf.operators import occurrences as O
from webperf.operators import opportunities as OP
from webperf.operators import countries as C
from webperf.operators import histograms as H
from webperf.operators import registry as R
from webperf.plans import audit_load as AL
from webperf.plans import field_load as FL
from webperf.session import work_dir
from webperf.streaming import jobs as ST
from webperf.sinks import tables as TB
from webperf.sinks import tolerant as TA
from webperf.streaming import sinks as SK
from webperf.sources import tables as S
from webperf.sources.audit_json import audit_response_scan as _scan
from webperf.sources.audit_json import parse_responses

# Default job parameters.
MONTH = "202312"            # field month (yyyyMM)
LIST_ID = 3                  # country list used by the field load
AUDIT_DAY = dt.date(2023, 6, 15)   # UTC day of the audit load
AS_OF = dt.date(2024, 1, 15)       # run date of the monthly field load
BACKFILL_FROM = "202301"     # first month of a field backfill
DEFAULT_BRAND = "unbranded"  # brand of a suggestion whose entry has none
OCCURRENCES_AS_OF = dt.datetime(2023, 6, 16, 2, 0, tzinfo=dt.timezone.utc)
TOP_K = 10
TOP_MONTH = "202306"         # month of the opportunity ranking
DROP_MIN = 0.1               # score drop that counts as a regression
BENCHMARK_COUNTRY = "all"    # real-user side of the brand comparison
RANK_COUNTRY, RANK_METRIC = "all", "lcp"


def field_inputs(spark: SparkSession, root: str) -> FL.FieldInputs:
    return FL.FieldInputs(
        S.field_histograms(spark, root),
        S.site_registry(spark, root),
        S.country_lists(spark, root),
        S.metric_thresholds(spark, root),
    )


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    return parse_responses(S.audit_responses(spark, root))


# --- registry and country lists -------------------------------------------

def site_registry_scan(spark: SparkSession, root: str) -> DataFrame:
    return R.site_registry_scan(S.site_registry(spark, root))


def device_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.device_requests(S.site_registry(spark, root))


def home_origins(spark: SparkSession, root: str) -> DataFrame:
    return R.home_origins(S.site_registry(spark, root))


def registry_issues(spark: SparkSession, root: str) -> DataFrame:
    return R.registry_issues(S.site_registry(spark, root))


def country_scope(spark: SparkSession, root: str) -> DataFrame:
    return C.country_scope(S.country_lists(spark, root))


# --- field histograms -----------------------------------------------------

def rated_histograms(spark: SparkSession, root: str) -> DataFrame:
    return FL.rated_histograms(field_inputs(spark, root), MONTH, LIST_ID)


def histogram_month_scan(spark: SparkSession, root: str) -> DataFrame:
    return FL.histogram_month_scan(S.field_histograms(spark, root), S.country_lists(spark, root), MONTH, LIST_ID)


def origin_semi_join(spark: SparkSession, root: str) -> DataFrame:
    joined = FL.origin_semi_join(S.field_histograms(spark, root), S.site_registry(spark, root))
    return H.with_flat_keys(joined).select("country", "year_month", "origin", "form", "connection")


def unnest_bins(spark: SparkSession, root: str) -> DataFrame:
    return H.unnest_bins(S.field_histograms(spark, root))


def bin_density_sum(spark: SparkSession, root: str) -> DataFrame:
    bins = H.unnest_bins(S.field_histograms(spark, root), keep=["year_month", "origin", "form", "connection"])
    return H.bin_density_sum(bins)


def align_metrics(spark: SparkSession, root: str) -> DataFrame:
    bins = H.unnest_bins(S.field_histograms(spark, root), keep=["year_month", "origin", "form", "connection"])
    return H.align_metrics(bins).select(
        *schemas.FIELD_KEYS, *[f"{m}_density" for m in schemas.DENSITY_ORDER]
    )


def rate_bins(spark: SparkSession, root: str) -> DataFrame:
    bins = H.unnest_bins(S.field_histograms(spark, root), keep=[])
    return H.rate_bins(bins, S.metric_thresholds(spark, root))


def order_bins(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """The chart of one origin; without one, of the registered home page with the most histograms."""
    inputs = field_inputs(spark, root)
    if origin is None:
        selected = FL.histogram_month_scan(inputs.histograms, inputs.country_lists, MONTH, LIST_ID)
        origin = FL.busiest_origin(FL.origin_semi_join(selected, inputs.registry))
    return FL.order_bins(FL.rated_histograms(inputs, MONTH, LIST_ID), origin)


def month_available(spark: SparkSession, root: str) -> DataFrame:
    months = [f"2023{m:02d}" for m in range(1, 13)] + ["202401"]
    return FL.month_available(spark, S.field_histograms(spark, root), months)


def monthly_load(spark: SparkSession, root: str) -> DataFrame:
    destination = work_dir(spark, "crux_table")
    return FL.monthly_load(spark, field_inputs(spark, root), destination, AS_OF, LIST_ID)


def field_month_reload(spark: SparkSession, root: str) -> DataFrame:
    destination = work_dir(spark, "crux_table")
    return FL.field_month_reload(spark, field_inputs(spark, root), destination, MONTH, LIST_ID)


def field_backfill_months(spark: SparkSession, root: str) -> DataFrame:
    destination = work_dir(spark, "crux_table")
    return FL.field_backfill_months(spark, field_inputs(spark, root), destination, BACKFILL_FROM, AS_OF, LIST_ID)


# --- audits ---------------------------------------------------------------

def audit_response_scan(spark: SparkSession, root: str) -> DataFrame:
    return _scan(parsed_responses(spark, root))


def usable_responses(spark: SparkSession, root: str) -> DataFrame:
    return A.usable_responses(parsed_responses(spark, root))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return A.rejected_rows(parsed_responses(spark, root))


def lab_metrics(spark: SparkSession, root: str) -> DataFrame:
    return A.lab_metrics(parsed_responses(spark, root))


def field_metrics(spark: SparkSession, root: str) -> DataFrame:
    return A.field_metrics(parsed_responses(spark, root))


def resolve_audit_refs(spark: SparkSession, root: str) -> DataFrame:
    return A.resolve_audit_refs(parsed_responses(spark, root))


def opportunity_filter(spark: SparkSession, root: str) -> DataFrame:
    return A.opportunity_filter(parsed_responses(spark, root))


def order_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return A.order_opportunities(parsed_responses(spark, root))


def zero_value_bias(spark: SparkSession, root: str) -> DataFrame:
    return AR.zero_value_bias(parsed_responses(spark, root))


def opportunity_episodes(spark: SparkSession, root: str) -> DataFrame:
    return OP.opportunity_episodes(parsed_responses(spark, root))


def fix_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return OP.fix_outcomes(parsed_responses(spark, root))


def wasteful_hosts(spark: SparkSession, root: str) -> DataFrame:
    return OP.wasteful_hosts(parse_responses(S.audit_responses(spark, root), items=True))


def _responses_of_day(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses of the audit day, chosen at the scan."""
    return AL.fetched_between(S.audit_responses(spark, root), AUDIT_DAY, AUDIT_DAY + dt.timedelta(days=1))


def attach_responses(spark: SparkSession, root: str) -> DataFrame:
    day = _responses_of_day(spark, root).select("response_id", "url", "strategy")
    return A.attach_responses(R.device_requests(S.site_registry(spark, root)), day).select(
        "entry_id", "response_id", "url", "strategy", "brand", "page"
    )


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    day = _responses_of_day(spark, root)
    return A.unanswered_requests(R.device_requests(S.site_registry(spark, root)), day)


def suggestion_rows(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_responses(_responses_of_day(spark, root))
    pairs = AL.day_pairs(parsed, S.site_registry(spark, root), AUDIT_DAY).where("usable")
    return A.suggestion_rows(pairs, F.lit(AUDIT_DAY).cast("date"), DEFAULT_BRAND)


def dedup_responses(spark: SparkSession, root: str) -> DataFrame:
    return A.dedup_responses(S.read_table(spark, root, "audit_responses"))


def _audit_tables(spark: SparkSession) -> AL.AuditTables:
    base = work_dir(spark, "audit_tables")
    return AL.AuditTables(f"{base}/psi_metrics_results", f"{base}/psi_suggestions_results", f"{base}/psi_rejects")


def audit_load(spark: SparkSession, root: str) -> DataFrame:
    out = _audit_tables(spark)
    AL.audit_load(spark, S.audit_responses(spark, root), S.site_registry(spark, root), AUDIT_DAY, DEFAULT_BRAND, out)
    return AL.read_day(spark, out.metrics, schemas.METRICS_TABLE, "Data", AUDIT_DAY)


def audit_day_replace(spark: SparkSession, root: str) -> DataFrame:
    out = _audit_tables(spark)
    responses, registry = S.audit_responses(spark, root), S.site_registry(spark, root)
    AL.audit_day_replace(spark, responses, registry, AUDIT_DAY, DEFAULT_BRAND, out)
    AL.audit_day_replace(spark, responses, registry, AUDIT_DAY, DEFAULT_BRAND, out)
    return AL.read_day(spark, out.metrics, schemas.METRICS_TABLE, "Data", AUDIT_DAY)


def _suggestions_all_days(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Suggestion rows of every day present: each request paired with the
    responses of its url and device, dated by their UTC fetch day."""
    parsed = parsed if parsed is not None else parsed_responses(spark, root)
    pairs = A.attach_responses(R.device_requests(S.site_registry(spark, root)), parsed.where("usable"))
    return A.suggestion_rows(pairs, F.col("run_date"), DEFAULT_BRAND)


# --- audit reports --------------------------------------------------------

def daily_lab_summary(spark: SparkSession, root: str) -> DataFrame:
    return AR.daily_lab_summary(parsed_responses(spark, root))


def rolling_score_7d(spark: SparkSession, root: str) -> DataFrame:
    return AR.rolling_score_7d(parsed_responses(spark, root))


def score_regressions(spark: SparkSession, root: str) -> DataFrame:
    return AR.score_regressions(parsed_responses(spark, root), DROP_MIN)


def top_opportunities(spark: SparkSession, root: str) -> DataFrame:
    first = dt.datetime.strptime(TOP_MONTH, "%Y%m").date()
    end = (first + dt.timedelta(days=31)).replace(day=1)
    parsed = parse_responses(AL.fetched_between(S.audit_responses(spark, root), first, end))
    return AR.top_opportunities(_suggestions_all_days(spark, root, parsed), TOP_K)


def opportunity_frequency(spark: SparkSession, root: str) -> DataFrame:
    return AR.opportunity_frequency(parsed_responses(spark, root))


def suggestion_savings_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return AR.suggestion_savings_by_brand(_suggestions_all_days(spark, root))


def lab_field_agreement(spark: SparkSession, root: str) -> DataFrame:
    return AR.lab_field_agreement(parsed_responses(spark, root))


def failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return AR.failure_rates(parsed_responses(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return AR.late_arrivals(S.audit_responses(spark, root))


def device_score_gap(spark: SparkSession, root: str) -> DataFrame:
    return AR.device_score_gap(parsed_responses(spark, root))


def latest_audit_per_site(spark: SparkSession, root: str) -> DataFrame:
    return AR.latest_audit_per_site(parsed_responses(spark, root))


def redirected_audits(spark: SparkSession, root: str) -> DataFrame:
    return AR.redirected_audits(parsed_responses(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AR.approx_score_quantiles(parsed_responses(spark, root))


def approx_distinct_final_urls(spark: SparkSession, root: str) -> DataFrame:
    return AR.approx_distinct_final_urls(parsed_responses(spark, root))


def score_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return AR.score_anomalies(parsed_responses(spark, root))


def lab_score_model(spark: SparkSession, root: str) -> DataFrame:
    return AR.lab_score_model(parsed_responses(spark, root))


# --- field reports --------------------------------------------------------

def _shares(spark: SparkSession, root: str, metrics: list[str] | None = None) -> DataFrame:
    return FR.origin_rating_shares(S.field_histograms(spark, root), S.metric_thresholds(spark, root), metrics)


def origin_rating_shares(spark: SparkSession, root: str) -> DataFrame:
    return _shares(spark, root)


def rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return FR.rating_trend(_shares(spark, root))


def form_factor_gap(spark: SparkSession, root: str) -> DataFrame:
    return FR.form_factor_gap(S.field_histograms(spark, root), S.metric_thresholds(spark, root))


def connection_rating_mix(spark: SparkSession, root: str) -> DataFrame:
    return FR.connection_rating_mix(S.field_histograms(spark, root), S.metric_thresholds(spark, root))


def top_origins_by_good_share(spark: SparkSession, root: str) -> DataFrame:
    return FR.top_origins_by_good_share(_shares(spark, root, [RANK_METRIC]), RANK_COUNTRY, MONTH, RANK_METRIC, TOP_K)


def histogram_p75_bin(spark: SparkSession, root: str) -> DataFrame:
    return FR.histogram_p75_bin(S.field_histograms(spark, root))


def vitals_assessment(spark: SparkSession, root: str) -> DataFrame:
    return FR.vitals_assessment(FR.histogram_p75_bin(S.field_histograms(spark, root), FR.VITALS), S.metric_thresholds(spark, root))


def origin_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    return FR.origin_month_gaps(S.field_histograms(spark, root))


def form_factor_mix(spark: SparkSession, root: str) -> DataFrame:
    return FR.form_factor_mix(S.field_histograms(spark, root))


def density_totals(spark: SparkSession, root: str) -> DataFrame:
    return FR.density_totals(S.field_histograms(spark, root))


def invalid_histogram_rows(spark: SparkSession, root: str) -> DataFrame:
    return FR.invalid_histogram_rows(S.field_histograms(spark, root))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    origins = R.home_origins(S.site_registry(spark, root))
    return FR.registry_coverage(S.field_histograms(spark, root), origins, MONTH)


def origin_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return FR.origin_profile_clusters(_shares(spark, root))


def field_vs_lab_by_origin(spark: SparkSession, root: str) -> DataFrame:
    field = _shares(spark, root, ["lcp"]).where(F.col("country") == "all").select(
        "origin", "year_month", F.col("good_share").alias("field_good_share")
    )
    lab = AR.lab_lcp_by_origin_month(parsed_responses(spark, root))
    return field.join(lab, ["origin", "year_month"]).select(
        "origin", "year_month", "field_good_share", "lab_mean_lcp", "lab_audits"
    )


# --- lab audits beside field data -----------------------------------------

def brand_benchmark(spark: SparkSession, root: str) -> DataFrame:
    hist = S.field_histograms(spark, root).where(F.col("country") == BENCHMARK_COUNTRY)
    shares = FR.origin_rating_shares(hist, S.metric_thresholds(spark, root), FR.VITALS)
    return CR.brand_benchmark(parsed_responses(spark, root), S.site_registry(spark, root), shares)


def origin_month_report(spark: SparkSession, root: str) -> DataFrame:
    return CR.origin_month_report(S.field_histograms(spark, root), S.metric_thresholds(spark, root), parsed_responses(spark, root))


# --- occurrences ----------------------------------------------------------

def daily_occurrences(spark: SparkSession, root: str) -> DataFrame:
    return O.daily_occurrences(S.occurrence_log(spark, root), O.local_yesterday(OCCURRENCES_AS_OF))


def occurrences_by_day(spark: SparkSession, root: str) -> DataFrame:
    return O.occurrences_by_day(S.occurrence_log(spark, root))


# --- streams --------------------------------------------------------------

def audit_stream(spark: SparkSession, root: str) -> DataFrame:
    out = _audit_tables(spark)
    source = ST.stream_source(spark, S.table_path(root, "audit_responses"), schemas.AUDIT_RESPONSES)
    query = ST.audit_stream(source, lambda: S.site_registry(spark, root), out, work_dir(spark, "audit_stream_ckpt"), DEFAULT_BRAND)
    query.awaitTermination()
    return SK.read_batches(spark, out.metrics, schemas.METRICS_TABLE)


def occurrence_count_stream(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "occurrence_counts")
    source = ST.stream_source(spark, S.table_path(root, "occurrence_log"), schemas.OCCURRENCE_LOG)
    query = ST.occurrence_count_stream(source, out, work_dir(spark, "occurrence_stream_ckpt"))
    query.awaitTermination()
    return SK.latest_values(spark, out, schemas.OCCURRENCES_TABLE, ["data", "name"])


def hourly_score_stream(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "hourly_scores")
    source = ST.stream_source(spark, S.table_path(root, "audit_responses"), schemas.AUDIT_RESPONSES)
    query = ST.hourly_score_stream(source, out, work_dir(spark, "hourly_stream_ckpt"))
    query.awaitTermination()
    return SK.latest_values(spark, out, ST.HOURLY_SCORES, ["strategy", "hour"])


def tolerant_append(spark: SparkSession, root: str) -> DataFrame:
    """Formatter rows of every day appended to a fresh metrics table; returns what was stored."""
    parsed = parsed_responses(spark, root)
    pairs = A.attach_responses(R.device_requests(S.site_registry(spark, root)), parsed.where("usable"))
    path = work_dir(spark, "psi_metrics_results")
    TA.tolerant_append(A.formatter_rows(pairs, F.col("run_date")), schemas.METRICS_TABLE, path, "Data")
    return TB.read_or_none(spark, path, schemas.METRICS_TABLE)
