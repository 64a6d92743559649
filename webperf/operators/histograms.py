"""Field histograms: month and country scans, bin flattening, sums and alignment.

The eight metrics live in eight nested bin arrays per row. Rather than eight
scans joined back together, every operator here tags each array with its
metric, concatenates them and flattens once, so a whole month is one scan and
at most one aggregate shuffle.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webperf import schemas
from webperf.functions.columns import month_start
from webperf.schemas import EDGE, METRICS

FLAT_KEYS = ["country", "year_month", "origin", "form", "connection"]


def select_month_countries(hist: DataFrame, month: str | list[str], codes: list[str]) -> DataFrame:
    """Rows of one month, or of several, whose country is one of ``codes``, once per listed code.

    The distinct codes become an ``IN`` filter that reaches the Parquet scan
    (partition or row-group pruning). A code listed twice selects its rows
    twice, which is done row-locally by repeating rows; no join or shuffle.
    """
    counts = Counter(codes)
    if not counts:
        return hist.where(F.lit(False))
    selected = hist.where(F.col("year_month").isin(month) & F.col("country").isin(list(counts)))
    repeated = {code: n for code, n in counts.items() if n > 1}
    if repeated:
        copies = F.lit(1)
        for code, n in repeated.items():
            copies = F.when(F.col("country") == F.lit(code), F.lit(n)).otherwise(copies)
        selected = (
            selected.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies)))
            .drop("_copy")
        )
    return selected


def with_flat_keys(hist: DataFrame) -> DataFrame:
    """Adds ``form`` and ``connection`` from their one-field structs."""
    return hist.withColumn("form", F.col("form_factor.name")).withColumn(
        "connection", F.col("effective_connection_type.name")
    )


def _metric_bins(stem: str, path: str) -> Column:
    """The bins of one metric tagged with its name; a NULL or empty list gives
    a single bin with NULL edges and density."""
    bins = F.col(f"{path}.histogram.bin")
    tagged = F.transform(
        bins,
        lambda b: F.struct(
            F.lit(stem).alias("metric"),
            b.getField("start").alias("start"),
            b.getField("end").alias("ended"),
            b.getField("density").alias("density"),
        ),
    )
    empty = F.array(
        F.struct(
            F.lit(stem).alias("metric"),
            F.lit(None).cast(EDGE).alias("start"),
            F.lit(None).cast(EDGE).alias("ended"),
            F.lit(None).cast("double").alias("density"),
        )
    )
    return F.when(F.size(bins) > 0, tagged).otherwise(empty)


def all_metric_bins(metrics: list[str] | None = None) -> Column:
    """One array holding the tagged bins of the given metrics (all by default) of a row."""
    return F.concat(*[_metric_bins(stem, path) for stem, _, path in METRICS if metrics is None or stem in metrics])


def unnest_bins(hist: DataFrame, keep: list[str] | None = None, metrics: list[str] | None = None) -> DataFrame:
    """One row per input row, metric and bin (a metric without bins keeps one
    row with NULL start, ended and density). Only the histograms of ``metrics``
    are read, all by default."""
    keep = keep if keep is not None else FLAT_KEYS
    return with_flat_keys(hist).select(*keep, F.inline(all_metric_bins(metrics)))


def bin_density_sum(bins: DataFrame) -> DataFrame:
    """Sum of densities per metric, month, origin, form, connection and bin.

    Countries are not a key: they add up. NULL keys group together.
    """
    return bins.groupBy("metric", "year_month", "origin", "form", "connection", "start", "ended").agg(
        F.sum("density").alias("density")
    )


def null_key_discriminator() -> Column:
    """The metric when any alignment key is NULL, else NULL.

    Grouping on it keeps a NULL-keyed sum of each metric in a row of its own,
    the way equi-joins on the keys would never match NULLs, while rows with
    complete keys of all metrics meet in one group.
    """
    any_null = F.lit(False)
    for key in schemas.FIELD_KEYS:
        any_null = any_null | F.col(key).isNull()
    return F.when(any_null, F.col("metric"))


def align_metrics(bins: DataFrame, extra_sums: dict[str, Column] | None = None) -> DataFrame:
    """Side-by-side densities of the eight metrics per month, bin, form,
    origin and connection, in one aggregate.

    ``extra_sums`` adds further conditional sums to the same aggregate.
    """
    sums = {
        f"{stem}_density": F.coalesce(F.sum(F.when(F.col("metric") == stem, F.col("density"))), F.lit(0.0))
        for stem in schemas.DENSITY_ORDER
    }
    if extra_sums:
        sums.update(extra_sums)
    aligned = bins.groupBy(*schemas.FIELD_KEYS, null_key_discriminator().alias("_alone")).agg(
        *[expr.alias(name) for name, expr in sums.items()]
    )
    return aligned.drop("_alone")


def thresholds_by_stem(thresholds: DataFrame) -> DataFrame:
    """Threshold rows keyed by metric stem; at most one row per known metric.

    Only the eight known keys are kept and the key is unique, so this side
    has a fixed, proven size and is broadcast.
    """
    stem = F.lit(None).cast("string")
    for key, name in schemas.THRESHOLD_KEYS.items():
        stem = F.when(F.col("metric") == F.lit(key), F.lit(name)).otherwise(stem)
    return F.broadcast(
        thresholds.select(stem.alias("metric"), F.col("min_value"), F.col("max_value")).where(
            F.col("metric").isNotNull()
        )
    )


def rating(start: Column, min_value: Column, max_value: Column) -> Column:
    """``good`` below min, ``average`` from min to below max, ``poor`` from max.

    Only the bin start decides, compared as exact decimals; NULL start gives NULL.
    """
    return (
        F.when(start < min_value, F.lit("good"))
        .when(start < max_value, F.lit("average"))
        .when(start >= max_value, F.lit("poor"))
    )


def rate(bins: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Adds ``rating`` to metric bins from the thresholds table."""
    return bins.join(thresholds_by_stem(thresholds), "metric", "left").withColumn(
        "rating", rating(F.col("start"), F.col("min_value"), F.col("max_value"))
    ).drop("min_value", "max_value")


def rate_bins(bins: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rating of every distinct (metric, start)."""
    return rate(bins.select("metric", "start").distinct(), thresholds).select("metric", "start", "rating")


def rated_rows(bins: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The 39-column rated table from flattened bins.

    Each density goes to exactly one of good, average or poor by its bin's
    start; the other two get 0. Because the rating depends only on the metric
    and the start (both grouping keys), it is attached before the aggregate
    and the 24 rating sums ride in the same single shuffle as the densities.
    """
    rated = rate(bins, thresholds)
    extra = {}
    for stem in schemas.RATING_ORDER:
        for cls in schemas.RATING_CLASSES:
            cond = (F.col("metric") == stem) & (F.col("rating") == cls)
            extra[f"{cls}_{stem}"] = F.coalesce(F.sum(F.when(cond, F.col("density"))), F.lit(0.0))
    aligned = align_metrics(rated, extra)
    return aligned.select(
        month_start(F.col("year_month")).alias("data"),
        *schemas.RATED_COLUMNS[1:],
    )
