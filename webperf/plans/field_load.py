"""Monthly field jobs: rate one month of histograms and keep the field table current.

``rated_histograms`` is one lazy plan: a pruned scan of one month and the
chosen countries, a semi join to registered home origins, one flattening of
all eight metrics' bins, a broadcast of the fixed threshold table and a
single aggregate shuffle. The load jobs wrap it with small gate queries
(each reads at most one partition or one row) and an observed append.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webperf import schemas
from webperf.operators import histograms as H
from webperf.operators.countries import list_codes
from webperf.operators.registry import home_origins
from webperf.session import ensure_checkpoint_dir
from webperf.sinks import tables


@dataclass(frozen=True)
class FieldInputs:
    """The four input tables of the field jobs."""

    histograms: DataFrame
    registry: DataFrame
    country_lists: DataFrame
    thresholds: DataFrame


def histogram_month_scan(hist: DataFrame, lists: DataFrame, month: str | list[str], list_id: int) -> DataFrame:
    """Rows of month ``month`` for the countries of list ``list_id``, nested bins kept."""
    return H.select_month_countries(hist, month, list_codes(lists, list_id))


def origin_semi_join(hist: DataFrame, registry: DataFrame) -> DataFrame:
    """Histogram rows whose origin is a registered home origin.

    A left semi join: an origin registered several times does not multiply
    rows. Spark broadcasts the origin side when its measured size allows,
    and otherwise shuffles both sides (adaptive execution splits a hot origin).
    """
    return hist.join(home_origins(registry).select("origin"), "origin", "left_semi")


def rated_histograms(inputs: FieldInputs, month: str | list[str], list_id: int) -> DataFrame:
    """One month (or several) of rated per-bin densities for registered home origins."""
    return _rated(inputs, histogram_month_scan(inputs.histograms, inputs.country_lists, month, list_id))


def _rated(inputs: FieldInputs, selected: DataFrame) -> DataFrame:
    """Rated rows of the registered home origins among the selected histograms."""
    bins = H.unnest_bins(origin_semi_join(selected, inputs.registry), keep=["year_month", "origin", "form", "connection"])
    return H.rated_rows(bins, inputs.thresholds)


def order_bins(rated: DataFrame, origin: str) -> DataFrame:
    """Rated rows of one origin in chart order, numbered from 1."""
    order = [F.col(c).asc_nulls_last() for c in ("form", "connection", "start", "ended")]
    return (
        rated.where(F.col("origin") == F.lit(origin))
        .withColumn("row_number", F.row_number().over(Window.partitionBy("origin").orderBy(*order)).cast("long"))
        .orderBy("row_number")
    )


def busiest_origin(hist: DataFrame) -> str | None:
    """The origin with the most histogram rows (ties by origin), for a default chart."""
    row = hist.groupBy("origin").count().orderBy(F.desc("count"), F.asc("origin")).first()
    return row.origin if row else None


def month_available(spark: SparkSession, hist: DataFrame, months: list[str]) -> DataFrame:
    """Whether each listed month is published, judged by the ``all`` rows only."""
    wanted = spark.createDataFrame([(m,) for m in sorted(set(months))], "year_month string")
    present = (
        hist.where((F.col("country") == "all") & F.col("year_month").isin(sorted(set(months))))
        .select("year_month").distinct().withColumn("available", F.lit(True))
    )
    return wanted.join(present, "year_month", "left").select(
        "year_month", F.coalesce(F.col("available"), F.lit(False)).alias("available")
    )


def month_loaded(spark: SparkSession, destination: str, months: list[str]) -> DataFrame:
    """Whether the field table at ``destination`` holds any row of each listed month."""
    distinct = sorted(set(months))
    wanted = spark.createDataFrame([(m,) for m in distinct], "year_month string")
    table = tables.read_or_none(spark, destination, schemas.RATED_TABLE)
    if table is None:
        return wanted.withColumn("loaded", F.lit(False))
    present = (
        table.where(F.col("year_month").isin(distinct))
        .select("year_month").distinct().withColumn("loaded", F.lit(True))
    )
    return wanted.join(present, "year_month", "left").select(
        "year_month", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded")
    )


def previous_month(day: dt.date, months_back: int = 1) -> str:
    year, month = day.year, day.month - months_back
    while month < 1:
        year, month = year - 1, month + 12
    return f"{year:04d}{month:02d}"


def next_month(month: str) -> str:
    year, mon = int(month[:4]), int(month[4:6]) + 1
    return f"{year + (mon > 12):04d}{(mon - 1) % 12 + 1:02d}"


def month_first_day(month: str) -> dt.date:
    return dt.date(int(month[:4]), int(month[4:6]), 1)


def _month_condition(month: str):
    # The partition column is derived from year_month, so filtering on both
    # prunes to one partition and stays exact.
    return (F.col("data") == F.lit(month_first_day(month))) & (F.col("year_month") == F.lit(month))


def load_month(spark: SparkSession, inputs: FieldInputs, destination: str, month: str, list_id: int) -> tuple[str, int]:
    """Gate and append one month; returns (status, rows added)."""
    table = tables.ensure_table(spark, destination, schemas.RATED_TABLE, "data")
    if tables.has_rows(table, _month_condition(month)):
        return "already_loaded", 0
    published = (F.col("country") == "all") & (F.col("year_month") == F.lit(month))
    if not tables.has_rows(inputs.histograms, published):
        return "unavailable", 0
    before = tables.count_where(table, _month_condition(month))
    written = tables.append(rated_histograms(inputs, month, list_id), destination, "data")
    after = tables.count_where(tables.read_or_none(spark, destination, schemas.RATED_TABLE), _month_condition(month))
    added = after - before
    if added != written:
        raise RuntimeError(f"field load of {month}: wrote {written} rows but the table grew by {added}")
    return ("loaded", added) if added > 0 else ("no_rows", 0)


STATUS_SCHEMA = "year_month string, status string, rows_added bigint"


def monthly_load(spark: SparkSession, inputs: FieldInputs, destination: str, as_of: dt.date, list_id: int) -> DataFrame:
    """Load last month once: skip when loaded, wait when unpublished, else append and verify.

    Last month is the month before ``as_of``'s; an empty table starts one month earlier.
    """
    table = tables.ensure_table(spark, destination, schemas.RATED_TABLE, "data")
    target = previous_month(as_of, 2 if not tables.has_rows(table) else 1)
    status, added = load_month(spark, inputs, destination, target, list_id)
    return spark.createDataFrame([(target, status, added)], STATUS_SCHEMA)


def field_backfill_months(
    spark: SparkSession, inputs: FieldInputs, destination: str, first_month: str, as_of: dt.date, list_id: int
) -> DataFrame:
    """Load every missing month from ``first_month`` to last month, oldest first."""
    last = previous_month(as_of, 1)
    results = []
    month = first_month
    while month <= last:
        status, added = load_month(spark, inputs, destination, month, list_id)
        results.append((month, status, added))
        month = next_month(month)
    return spark.createDataFrame(results, STATUS_SCHEMA)


def field_origin_backfill(spark: SparkSession, inputs: FieldInputs, destination: str, list_id: int) -> DataFrame:
    """Add the origins registered since a month was loaded to every month the field table holds.

    The months are compared with their source in one plan: histograms of
    (month, origin) pairs that have rows already are left out before they are
    flattened, so a second run rates nothing. Months the table lacks are not
    loaded. Returns how many rows each month and origin got.
    """
    table = tables.ensure_table(spark, destination, schemas.RATED_TABLE, "data")
    held = table.select("year_month", "origin").distinct()
    months = [r["year_month"] for r in held.select("year_month").distinct().collect()]
    selected = histogram_month_scan(inputs.histograms, inputs.country_lists, months, list_id)
    ensure_checkpoint_dir(spark)
    added = _rated(inputs, selected.join(held, ["year_month", "origin"], "left_anti")).checkpoint()
    tables.append(added, destination, "data")
    return added.groupBy("year_month", "origin").agg(F.count(F.lit(1)).alias("rows_added"))


def field_rerate(spark: SparkSession, destination: str, thresholds: DataFrame) -> DataFrame:
    """Rate every stored month anew under other bounds, from the stored rows alone.

    A row's densities and bin starts are all a rating needs. Months in which
    no rating changes are not written. Returns, per month and metric, how many
    rows changed and the sums of each rating before and after.
    """
    bounds = {r["metric"]: r for r in H.thresholds_by_stem(thresholds).collect()}
    table = tables.ensure_table(spark, destination, schemas.RATED_TABLE, "data")
    new = {}
    for metric in schemas.METRIC_STEMS:
        least, most = (F.lit(bounds[metric][c] if metric in bounds else None).cast(schemas.EDGE) for c in ("min_value", "max_value"))
        own = H.rating(F.col("start"), least, most)
        for rating in schemas.RATING_CLASSES:
            new[f"{rating}_{metric}"] = F.when(own == rating, F.col(f"{metric}_density")).otherwise(0.0)
    old = {f"old_{c}": F.col(c) for c in new}
    ensure_checkpoint_dir(spark)
    rated = table.select("*", *[c.alias(n) for n, c in old.items()]).withColumns(new).checkpoint()

    def entry(metric: str) -> Column:
        ratings = [f"{rating}_{metric}" for rating in ("good", "average", "poor")]
        changed = reduce(or_, [~F.col(r).eqNullSafe(F.col(f"old_{r}")) for r in ratings])
        sums = [F.col(f"{p}{r}").alias(f"{r.split('_')[0]}_{when}") for p, when in (("old_", "before"), ("", "after")) for r in ratings]
        return F.struct(F.lit(metric).alias("metric"), changed.cast("long").alias("changed_rows"), *sums)

    entries = rated.select("data", "year_month", F.inline(F.array(*[entry(m) for m in schemas.DENSITY_ORDER])))
    shifts = entries.groupBy("data", "year_month", "metric").agg(*[F.sum(c).alias(c) for c in entries.columns[3:]]).checkpoint()
    months = [r["data"] for r in shifts.where("changed_rows > 0").select("data").distinct().collect()]
    if months:
        tables.replace_partitions(spark, rated, destination, schemas.RATED_TABLE, "data", months)
    return shifts.drop("data")


def field_month_reload(spark: SparkSession, inputs: FieldInputs, destination: str, month: str, list_id: int) -> DataFrame:
    """Replace month ``month`` of the field table with freshly rated rows."""
    rows = rated_histograms(inputs, month, list_id)
    tables.replace_partition(spark, rows, destination, schemas.RATED_TABLE, "data", month_first_day(month))
    table = tables.read_or_none(spark, destination, schemas.RATED_TABLE)
    return table.where(_month_condition(month))
