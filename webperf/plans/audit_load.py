"""Daily audit jobs: one day's landed responses into the metrics, suggestions
and rejects tables.

The day's responses are parsed once and the compact parsed rows are
checkpointed to the shared checkpoint folder, which cuts the lineage so the
three outputs (and a lost executor) never re-parse the JSON. Requests come
from the registry (one per entry and enabled device) and are paired with the
day's responses by an equi-join on (url, strategy).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webperf import schemas
from webperf.functions.columns import utc_date
from webperf.operators import audits as A
from webperf.operators.registry import device_requests
from webperf.session import ensure_checkpoint_dir
from webperf.sinks import tables
from webperf.sources.audit_json import parse_responses


@dataclass(frozen=True)
class AuditTables:
    """Folders of the three audit outputs."""

    metrics: str
    suggestions: str
    rejects: str


@dataclass
class AuditLoadResult:
    day: dt.date
    metrics_rows: int
    suggestion_rows: int
    rejected: int


def day_pairs(parsed: DataFrame, registry: DataFrame, day: dt.date) -> DataFrame:
    """Request/response pairs of one UTC day, usable or not."""
    return A.attach_responses(device_requests(registry), A.responses_of_day(parsed, day))


def outputs(parsed: DataFrame, registry: DataFrame, default_brand: str, keep_zeros: bool = False):
    """(metrics rows, suggestion rows, rejected rows) of all given responses, dated by their UTC fetch day."""
    pairs = A.attach_responses(device_requests(registry), parsed).where("usable")
    day = F.col("run_date")
    metrics = A.metrics_rows(pairs.where(A.fcp_idle_whole(F.col("lab"))), day, keep_zeros=keep_zeros)
    return metrics, A.suggestion_rows(pairs, day, default_brand, extra=False), A.rejected_rows(parsed)


def day_outputs(parsed: DataFrame, registry: DataFrame, day: dt.date, default_brand: str, keep_zeros: bool = False):
    """The same for one day."""
    return outputs(A.responses_of_day(parsed, day), registry, default_brand, keep_zeros)


def fetched_between(responses: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """The responses fetched from ``first`` until before ``end`` (UTC days).

    A range on the raw instant reaches the scan as a pushed filter.
    """
    start, stop = (F.lit(dt.datetime.combine(d, dt.time(0), tzinfo=dt.timezone.utc)) for d in (first, end))
    return responses.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < stop))


def parsed_day(responses: DataFrame, day: dt.date) -> DataFrame:
    """The parsed responses fetched on ``day`` (UTC), checkpointed once."""
    return parse_responses(fetched_between(responses, day, day + dt.timedelta(days=1))).checkpoint(eager=True)


def audit_load(
    spark: SparkSession, responses: DataFrame, registry: DataFrame, day: dt.date,
    default_brand: str, out: AuditTables, keep_zeros: bool = False,
) -> AuditLoadResult:
    """Append one day's metrics, suggestions and rejects; returns the counts.

    An append creates a missing table, partitioned by its date column. Like
    a daily trigger, a second run of the same day appends again; use
    :func:`audit_day_replace` to re-run a day idempotently. A measured 0 is
    stored as missing unless ``keep_zeros`` is set.
    """
    parsed = parsed_day(responses, day)
    metrics, suggestions, rejects = day_outputs(parsed, registry, day, default_brand, keep_zeros)
    n_metrics = tables.append(metrics, out.metrics, "Data")
    n_suggestions = tables.append(suggestions, out.suggestions, "data")
    n_rejects = tables.append(rejects, out.rejects, "run_date")
    return AuditLoadResult(day, n_metrics, n_suggestions, n_rejects)


def audit_day_replace(
    spark: SparkSession, responses: DataFrame, registry: DataFrame, day: dt.date,
    default_brand: str, out: AuditTables, keep_zeros: bool = False,
) -> AuditLoadResult:
    """Re-run one day so it replaces that day's rows in all three tables."""
    parsed = parsed_day(responses, day)
    metrics, suggestions, rejects = day_outputs(parsed, registry, day, default_brand, keep_zeros)
    tables.replace_partition(spark, metrics, out.metrics, schemas.METRICS_TABLE, "Data", day)
    tables.replace_partition(spark, suggestions, out.suggestions, schemas.SUGGESTIONS_TABLE, "data", day)
    tables.replace_partition(spark, rejects, out.rejects, schemas.REJECTS_TABLE, "run_date", day)
    counts = [
        tables.read_or_none(spark, path, schema).where(F.col(col) == F.lit(day)).count()
        for path, schema, col in (
            (out.metrics, schemas.METRICS_TABLE, "Data"),
            (out.suggestions, schemas.SUGGESTIONS_TABLE, "data"),
            (out.rejects, schemas.REJECTS_TABLE, "run_date"),
        )
    ]
    return AuditLoadResult(day, *counts)


CATCH_UP_SCHEMA = (
    "run_date date, new_responses bigint, metrics_before bigint, metrics_after bigint, "
    "suggestions_before bigint, suggestions_after bigint"
)


def audit_catch_up(
    spark: SparkSession, responses: DataFrame, registry: DataFrame, since: dt.datetime,
    default_brand: str, out: AuditTables, keep_zeros: bool = False,
) -> DataFrame:
    """Reload exactly the days that received responses after ``since``.

    All those days are parsed in one pass and take the place of their old rows
    in the three tables, each table in one job; other days are not touched.
    If a job fails, its table keeps the old rows, and running again with the
    same instant ends the work. Returns a row per reloaded day.
    """
    day = utc_date(F.col("fetched_at"))
    landed = responses.where(F.col("landed_at") > F.lit(since)).groupBy(day.alias("day")).count()
    # One entry per calendar day.
    late = {r["day"]: r["count"] for r in landed.collect()}
    if not late:
        return spark.createDataFrame([], CATCH_UP_SCHEMA)
    touched = fetched_between(responses, min(late), max(late) + dt.timedelta(days=1)).where(day.isin(list(late)))
    ensure_checkpoint_dir(spark)
    parsed = parse_responses(touched).checkpoint()
    changes = []
    for rows, path, schema, column in zip(
        outputs(parsed, registry, default_brand, keep_zeros),
        (out.metrics, out.suggestions, out.rejects),
        (schemas.METRICS_TABLE, schemas.SUGGESTIONS_TABLE, schemas.REJECTS_TABLE),
        ("Data", "data", "run_date"),
    ):
        changes.append(tables.replace_partitions(spark, rows, path, schema, column, list(late)))
    metrics, suggestions, _ = changes
    result = [(d, n, *metrics[d], *suggestions[d]) for d, n in sorted(late.items())]
    return spark.createDataFrame(result, CATCH_UP_SCHEMA)


def import_history(spark: SparkSession, exported: str, destination: str, schema: T.StructType, partition: str) -> DataFrame:
    """Append the exported days that a table lacks; days it has keep their rows.

    The export has a JSON object per row: nulls left out, dates as
    ``yyyy-MM-dd``, whole numbers as text. A line that is no such object ends
    the import before anything is written. Returns, per exported day, its rows
    in the export and how many were appended.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.dataType == T.LongType() else f.dataType) for f in schema.fields])
    rows = spark.read.schema(as_text).option("mode", "FAILFAST").json(exported)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    table = tables.ensure_table(spark, destination, schema, partition)
    # One entry per calendar day.
    held = [r[0] for r in table.select(partition).distinct().collect()]
    new = ~F.col(partition).isin(held)
    tables.append(rows.where(new), destination, partition)
    return rows.groupBy(F.col(partition).alias("data")).agg(F.count(F.lit(1)).alias("exported"), F.count(F.when(new, True)).alias("imported"))


def read_day(spark: SparkSession, path: str, schema, column: str, day: dt.date) -> DataFrame:
    """One day of an audit table; empty when the table does not exist yet."""
    table = tables.read_or_none(spark, path, schema)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.where(F.col(column) == F.lit(day))
