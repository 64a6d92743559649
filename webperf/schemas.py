"""Declared schemas and the metric catalogue.

Inputs are always read with a declared schema (never inferred), holding the
fields the jobs use. Outputs have one fixed StructType per table.
"""

from __future__ import annotations

from pyspark.sql import types as T

EDGE = T.DecimalType(38, 9)
BIN = T.StructType([
    T.StructField("start", EDGE),
    T.StructField("end", EDGE),
    T.StructField("density", T.DoubleType()),
])
HIST = T.StructType([T.StructField("histogram", T.StructType([T.StructField("bin", T.ArrayType(BIN))]))])
NAME = T.StructType([T.StructField("name", T.StringType())])

FIELD_HISTOGRAMS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("form_factor", NAME),
    T.StructField("effective_connection_type", NAME),
    T.StructField("largest_contentful_paint", HIST),
    T.StructField("first_contentful_paint", HIST),
    T.StructField("dom_content_loaded", HIST),
    T.StructField("onload", HIST),
    T.StructField("first_paint", HIST),
    T.StructField("first_input", T.StructType([T.StructField("delay", HIST)])),
    T.StructField("experimental", T.StructType([T.StructField("time_to_first_byte", HIST)])),
    T.StructField("layout_instability", T.StructType([T.StructField("cumulative_layout_shift", HIST)])),
])

SITE_REGISTRY = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("strategy", T.StructType([
        T.StructField("desktop", T.BooleanType()),
        T.StructField("mobile", T.BooleanType()),
    ])),
])

COUNTRY_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("countries", T.StringType()),
])

METRIC_THRESHOLDS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("min_value", EDGE),
    T.StructField("max_value", EDGE),
])

AUDIT_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

OCCURRENCE_LOG = T.StructType([
    T.StructField("data", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
])

INPUTS = {
    "field_histograms": FIELD_HISTOGRAMS,
    "site_registry": SITE_REGISTRY,
    "country_lists": COUNTRY_LISTS,
    "metric_thresholds": METRIC_THRESHOLDS,
    "audit_responses": AUDIT_RESPONSES,
    "occurrence_log": OCCURRENCE_LOG,
}

# The eight field metrics: column stem, threshold key and the nested path of
# the histogram in a field_histograms row. Onload's threshold key is "OL".
METRICS = [
    ("lcp", "LCP", "largest_contentful_paint"),
    ("fcp", "FCP", "first_contentful_paint"),
    ("dcl", "DCL", "dom_content_loaded"),
    ("onload", "OL", "onload"),
    ("fp", "FP", "first_paint"),
    ("fid", "FID", "first_input.delay"),
    ("ttfb", "TTFB", "experimental.time_to_first_byte"),
    ("cls", "CLS", "layout_instability.cumulative_layout_shift"),
]
METRIC_STEMS = [m[0] for m in METRICS]
THRESHOLD_KEYS = {m[1]: m[0] for m in METRICS}

# Stored column order of the rated field table: densities in this order ...
DENSITY_ORDER = ["fcp", "lcp", "dcl", "onload", "fp", "fid", "ttfb", "cls"]
# ... then good, poor, average for each metric in this order.
RATING_ORDER = ["lcp", "fp", "onload", "fcp", "dcl", "fid", "cls", "ttfb"]
RATING_CLASSES = ["good", "poor", "average"]

FIELD_KEYS = ["year_month", "start", "ended", "form", "origin", "connection"]

RATED_COLUMNS = (
    ["data", "year_month", "start", "ended", "form", "origin", "connection"]
    + [f"{m}_density" for m in DENSITY_ORDER]
    + [f"{c}_{m}" for m in RATING_ORDER for c in RATING_CLASSES]
)

RATED_TABLE = T.StructType(
    [
        T.StructField("data", T.DateType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("start", EDGE),
        T.StructField("ended", EDGE),
        T.StructField("form", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("connection", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATED_COLUMNS[7:]]
)

# Lab audits stored in the metrics table: column and audit id.
LAB_AUDITS = [
    ("Lab_FCP", "first-contentful-paint"),
    ("Lab_FMP", "first-meaningful-paint"),
    ("Lab_FCPUIdle", "first-cpu-idle"),
    ("Lab_SpeedIndex", "speed-index"),
    ("Lab_TTI", "interactive"),
    ("Lab_InputLatency", "estimated-input-latency"),
    ("Lab_TTFB", "server-response-time"),
    ("Lab_RenderBlocking", "render-blocking-resources"),
    ("Lab_TBT", "total-blocking-time"),
    ("Lab_CLS", "cumulative-layout-shift"),
    ("Lab_LCP", "largest-contentful-paint"),
]
MAX_POTENTIAL_FID = "max-potential-fid"

# Real-user metrics reported with an audit: column stem and metrics key.
LOADING_METRICS = [
    ("CLS", "CUMULATIVE_LAYOUT_SHIFT_SCORE"),
    ("FCP", "FIRST_CONTENTFUL_PAINT_MS"),
    ("FID", "FIRST_INPUT_DELAY_MS"),
    ("LCP", "LARGEST_CONTENTFUL_PAINT_MS"),
]

METRICS_TABLE = T.StructType(
    [
        T.StructField("Data", T.DateType()),
        T.StructField("Brand", T.StringType()),
        T.StructField("Page", T.StringType()),
        T.StructField("Site", T.StringType()),
        T.StructField("Device", T.StringType()),
        T.StructField("Score", T.DoubleType()),
    ]
    + [T.StructField(c, T.LongType() if c == "Lab_FCPUIdle" else T.DoubleType()) for c, _ in LAB_AUDITS]
    + [f for stem, _ in LOADING_METRICS for f in (
        T.StructField(f"Loading_{stem}_Category", T.StringType()),
        T.StructField(f"Loading_{stem}", T.StringType()),
    )]
    + [
        T.StructField("Loading_Overall_Category", T.StringType()),
        T.StructField("Lab_FID", T.DoubleType()),
    ]
)
METRICS_COLUMNS = [f.name for f in METRICS_TABLE.fields]

SUGGESTIONS_TABLE = T.StructType([
    T.StructField("data", T.DateType()),
    T.StructField("page", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("opportunity", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("economy", T.StringType()),
    T.StructField("loading_impact", T.DoubleType()),
    T.StructField("data_impact", T.LongType()),
    T.StructField("suggestion_type", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("url", T.StringType()),
])
SUGGESTIONS_COLUMNS = [f.name for f in SUGGESTIONS_TABLE.fields]

REJECTS_TABLE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("target", T.StringType()),
    T.StructField("reason", T.StringType()),
])

OCCURRENCES_TABLE = T.StructType([
    T.StructField("data", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("ocorrencias", T.LongType()),
])
