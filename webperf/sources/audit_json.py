"""Parsing landed audit responses.

Each body is parsed exactly once, into Spark's VARIANT type. Every later step
(usability checks, JSON kind checks, lab values, real-user values and the
audit references) reads typed fields out of that one variant inside the JVM,
so the text is never parsed twice and no Python runs per row.

The result of :func:`parse_responses` is one compact row per response:
identifiers, the first reason it cannot be used (or NULL), the values the
metrics table needs, and the performance audit references resolved against
the audits object, in reference order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webperf import schemas
from webperf.functions.columns import utc_date

AUDIT_FIELDS = "struct<title:variant, description:variant, score:variant, numericValue:variant, displayValue:variant, details:variant>"
DETAIL_FIELDS = "struct<type:variant, overallSavingsMs:variant, overallSavingsBytes:variant>"
METRIC_FIELDS = "struct<category:variant, percentile:variant>"

# Reasons a response cannot be used, in the order they are checked.
REASONS = [
    "null_body",
    "bad_json",
    "no_lighthouse",
    "no_audits",
    "no_max_potential_fid",
    "no_config",
    "no_performance",
    "no_refs",
    "null_ref",
    "bad_type",
]

NUMBER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _get(value: Column, path: str = "$", type_: str = "variant") -> Column:
    return F.try_variant_get(value, path, type_)


def _absent(value: Column) -> Column:
    """Missing, or a JSON null (which counts as absent)."""
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _number_ok(value: Column) -> Column:
    kind = _kind(value)
    return _absent(value) | kind.isin(NUMBER_KINDS) | kind.startswith("DECIMAL")


def _string_ok(value: Column) -> Column:
    return _absent(value) | (_kind(value) == "STRING")


def _object(value: Column, fields: str) -> Column:
    """The value cast to a struct of variants, NULL unless it is a JSON object."""
    return _get(value, "$", fields)


def _audit_entries_ok(entries: Column) -> Column:
    """Every audits entry is absent or an object whose listed fields have the right kinds.

    Each entry is cast to a struct once and its details once, through nested
    ``transform`` steps, because expressions inside a lambda are not shared.
    """
    cast = F.transform(entries, lambda e: F.struct(e.alias("raw"), _object(e, AUDIT_FIELDS).alias("audit")))
    with_details = F.transform(
        cast,
        lambda x: F.struct(
            x.getField("raw").alias("raw"),
            x.getField("audit").alias("audit"),
            _object(x.getField("audit").getField("details"), DETAIL_FIELDS).alias("details"),
        ),
    )

    def entry_ok(x: Column) -> Column:
        audit, details = x.getField("audit"), x.getField("details")
        fields_ok = (
            _string_ok(audit.getField("title"))
            & _string_ok(audit.getField("description"))
            & _string_ok(audit.getField("displayValue"))
            & _number_ok(audit.getField("score"))
            & _number_ok(audit.getField("numericValue"))
            & (_absent(audit.getField("details")) | details.isNotNull())
            & (
                details.isNull()
                | (
                    _string_ok(details.getField("type"))
                    & _number_ok(details.getField("overallSavingsMs"))
                    & _number_ok(details.getField("overallSavingsBytes"))
                )
            )
        )
        return _absent(x.getField("raw")) | (audit.isNotNull() & fields_ok)

    return F.forall(with_details, entry_ok)


def _metric_entries_ok(entries: Column) -> Column:
    cast = F.transform(entries, lambda e: F.struct(e.alias("raw"), _object(e, METRIC_FIELDS).alias("metric")))

    def entry_ok(x: Column) -> Column:
        metric = x.getField("metric")
        return _absent(x.getField("raw")) | (
            metric.isNotNull()
            & _string_ok(metric.getField("category"))
            & _number_ok(metric.getField("percentile"))
        )

    return F.forall(cast, entry_ok)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


TYPED_AUDITS = (
    "map<string, struct<title:string, description:string, score:double, numericValue:double, "
    "displayValue:string, details:struct<type:string, overallSavingsMs:double, overallSavingsBytes:double{items}>>>"
)


def _resolve_refs(refs: Column, typed_audits: Column, items: bool) -> Column:
    """The auditRefs elements looked up in the audits object, in order.

    Each id is looked up once; the found entry is then read field by field.
    """
    ids = F.transform(
        refs, lambda r, i: F.struct((i + 1).cast("int").alias("position"), _get(r, "$.id", "string").alias("ref_id"))
    )
    looked_up = F.transform(
        ids,
        lambda x: F.struct(
            x.getField("position").alias("position"),
            x.getField("ref_id").alias("ref_id"),
            F.try_element_at(typed_audits, x.getField("ref_id")).alias("audit"),
        ),
    )

    def flatten(x: Column) -> Column:
        audit = x.getField("audit")
        details = audit.getField("details")
        return F.struct(
            x.getField("position").alias("position"),
            x.getField("ref_id").alias("ref_id"),
            audit.isNotNull().alias("found"),
            details.getField("type").alias("type"),
            audit.getField("numericValue").alias("value"),
            audit.getField("title").alias("title"),
            audit.getField("description").alias("description"),
            audit.getField("score").alias("score"),
            audit.getField("displayValue").alias("economy"),
            details.getField("overallSavingsMs").alias("savings_ms"),
            details.getField("overallSavingsBytes").alias("savings_bytes"),
            *([details.getField("items").alias("items")] if items else []),
        )

    return F.transform(looked_up, flatten)


def parse_responses(responses: DataFrame, items: bool = False) -> DataFrame:
    """One compact, typed row per landed response (see the module docstring).

    With ``items`` the resolved audits also carry their item lists, which name
    the files behind an opportunity and make up much of a body. A body that
    repeats a key counts as JSON where the session allows it
    (``spark.sql.variant.allowDuplicateKeys``, set in ``webperf.session``).
    """
    body = F.col("body")
    # As the only element of an array a body is one complete value: text after it makes the array
    # invalid or longer. White space around it is part of JSON.
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    is_object = F.regexp_like(body, F.lit(r"^[ \t\r\n]*+\{"))
    stage = responses.select(
        "response_id", "url", "strategy", "fetched_at", "landed_at",
        body.isNull().alias("_body_null"),
        F.when(is_object, elements).alias("_elements"),
    )
    # A column of its own, since the parse would run once for each mention.
    stage = stage.select("*", F.when(F.size("_elements") == 1, F.get("_elements", F.lit(0))).alias("_v"))
    v = F.col("_v")
    stage = stage.select(
        "*",
        v.isNotNull().alias("parsed"),
        _get(v, "$.lighthouseResult").alias("_lh_raw"),
        _get(v, "$.loadingExperience").alias("_le_raw"),
    )
    lh_fields = "struct<finalUrl:variant, configSettings:variant, categories:variant, audits:variant>"
    stage = stage.select("*", _object(F.col("_lh_raw"), lh_fields).alias("_lh"))
    lh = F.col("_lh")
    stage = stage.select(
        "*",
        _get(lh.getField("audits"), "$", "map<string,variant>").alias("_audits"),
        _object(lh.getField("configSettings"), "struct<emulatedFormFactor:variant, formFactor:variant>").alias("_config"),
        _object(
            _object(lh.getField("categories"), "struct<performance:variant>").getField("performance"),
            "struct<score:variant, auditRefs:variant>",
        ).alias("_perf"),
        _object(F.col("_le_raw"), "struct<overall_category:variant, metrics:variant>").alias("_le"),
    )
    stage = stage.select(
        "*",
        _get(F.col("_perf").getField("auditRefs"), "$", "array<variant>").alias("_refs"),
        _get(F.col("_le").getField("metrics"), "$", "map<string,variant>").alias("_metrics"),
        _get(lh.getField("audits"), "$", TYPED_AUDITS.format(items=", items:variant" if items else "")).alias("_typed_audits"),
    )
    audits, config, perf, refs = F.col("_audits"), F.col("_config"), F.col("_perf"), F.col("_refs")
    le, metrics = F.col("_le"), F.col("_metrics")

    mpf = _object(F.try_element_at(audits, F.lit(schemas.MAX_POTENTIAL_FID)), AUDIT_FIELDS)
    loading_ok = F.coalesce(
        _string_ok(le.getField("overall_category"))
        & F.coalesce(_metric_entries_ok(F.map_values(metrics)), F.lit(True)),
        F.lit(True),
    )
    kinds_ok = (
        _string_ok(lh.getField("finalUrl"))
        & _string_ok(config.getField("emulatedFormFactor"))
        & _string_ok(config.getField("formFactor"))
        & _number_ok(perf.getField("score"))
        & F.forall(refs, lambda r: _string_ok(_get(r, "$.id")))
        & _audit_entries_ok(F.map_values(audits))
        & loading_ok
    )
    reason = _first_reason(
        [
            ("null_body", F.col("_body_null")),
            ("bad_json", ~F.col("parsed")),
            ("no_lighthouse", lh.isNull()),
            ("no_audits", audits.isNull()),
            ("no_max_potential_fid", mpf.isNull()),
            ("no_config", config.isNull()),
            ("no_performance", perf.isNull()),
            ("no_refs", refs.isNull()),
            ("null_ref", F.exists(refs, _absent)),
            ("bad_type", ~F.coalesce(kinds_ok, F.lit(False))),
        ]
    )

    def audit_value(audit_id: str) -> Column:
        return F.try_element_at(F.col("_typed_audits"), F.lit(audit_id)).getField("numericValue")

    lab = F.struct(
        *[audit_value(audit_id).alias(column) for column, audit_id in schemas.LAB_AUDITS],
        audit_value(schemas.MAX_POTENTIAL_FID).alias("max_potential_fid"),
    )
    loading_parts = [_get(le.getField("overall_category"), "$", "string").alias("overall_category")]
    for stem, key in schemas.LOADING_METRICS:
        entry = F.try_element_at(metrics, F.lit(key))
        loading_parts.append(_get(entry, "$.category", "string").alias(f"{stem}_category"))
        loading_parts.append(_get(entry, "$.percentile", "double").alias(f"{stem}_percentile"))
    parsed = F.col("parsed")
    outputs = [
        F.col("response_id"), F.col("url"), F.col("strategy"), F.col("fetched_at"), F.col("landed_at"),
        utc_date(F.col("fetched_at")).alias("run_date"),
        parsed.alias("parsed"),
        F.when(parsed, ~_absent(F.col("_lh_raw"))).alias("has_lighthouse"),
        F.when(parsed, ~_absent(F.col("_le_raw"))).alias("has_loading"),
        _get(lh.getField("finalUrl"), "$", "string").alias("final_url"),
        _get(config.getField("formFactor"), "$", "string").alias("form_factor"),
        _get(config.getField("emulatedFormFactor"), "$", "string").alias("emulated_form_factor"),
        _get(perf.getField("score"), "$", "double").alias("performance_score"),
        F.when(audits.isNotNull(), F.size(audits)).alias("audits"),
        F.when(refs.isNotNull(), F.size(refs)).alias("refs"),
        reason.alias("reason"),
        reason.isNull().alias("usable"),
        lab.alias("lab"),
        F.struct(*loading_parts).alias("loading"),
        F.when(reason.isNull(), _resolve_refs(refs, F.col("_typed_audits"), items)).alias("resolved"),
    ]
    # A one-element generator is a barrier for the optimizer: filters on the
    # parsed columns (for example ``usable``) stay above it instead of being
    # pushed down and re-evaluating the parse inside every predicate.
    return stage.select(F.inline(F.array(F.struct(*outputs))))


def listed_files(items: Column) -> Column:
    """The entries of an audit's item list that are objects with a text ``url``, with what each wastes.

    NULL unless the list is an array. A waste that is absent or no number is NULL.
    """
    entries = F.transform(
        _get(items, "$", "array<variant>"), lambda e: _object(e, "struct<url:variant, wastedBytes:variant, wastedMs:variant>")
    )

    def number(value: Column) -> Column:
        return F.when(_number_ok(value), _get(value, "$", "double"))

    files = F.transform(
        entries,
        lambda e: F.struct(
            F.when(_string_ok(e.getField("url")), _get(e.getField("url"), "$", "string")).alias("url"),
            number(e.getField("wastedBytes")).alias("wasted_bytes"),
            number(e.getField("wastedMs")).alias("wasted_ms"),
        ),
    )
    return F.filter(files, lambda f: f.getField("url").isNotNull())


def audit_response_scan(parsed: DataFrame) -> DataFrame:
    """The main parts of every landed response, flagging bodies that are not JSON objects."""
    return parsed.select(
        "response_id", "url", "strategy", "run_date", "parsed", "has_lighthouse", "has_loading",
        "final_url", "form_factor", "emulated_form_factor", "performance_score", "audits", "refs",
    )
