"""The occurrence log: distinct occurrence times per name and day.

``data`` is a São Paulo wall-clock time stored without a zone, so days are
taken from the stored value. A count of distinct times is planned by Spark
as a pre-aggregation on (day, name, time) followed by a count, so a name
holding a large share of the log is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SAO_PAULO = "America/Sao_Paulo"


def local_yesterday(as_of: dt.datetime, zone: str = SAO_PAULO) -> dt.date:
    """The day before ``as_of``'s calendar date in ``zone``."""
    return as_of.astimezone(ZoneInfo(zone)).date() - dt.timedelta(days=1)


def daily_occurrences(log: DataFrame, day: dt.date) -> DataFrame:
    """Distinct occurrence times of each name on one day.

    The day is a range on the stored timestamp, so it reaches the Parquet scan.
    """
    start, end = (F.lit(d).cast("date").cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1)))
    return (
        log.where((F.col("data") >= start) & (F.col("data") < end))
        .groupBy("name")
        .agg(F.count_distinct("data").alias("ocorrencias"))
        .select(F.lit(day).cast("date").alias("data"), "name", "ocorrencias")
    )


def occurrences_by_day(log: DataFrame) -> DataFrame:
    """Distinct occurrence times and rows per name for every day of the log."""
    return log.groupBy(F.to_date("data").alias("data"), "name").agg(
        F.count_distinct("data").alias("ocorrencias"),
        F.count(F.lit(1)).alias("rows"),
    )

