"""Reads the input tables of a folder with their declared schemas.

A table is ``<root>/<name>.parquet``: one file or a folder of files, possibly
partitioned (for example ``field_histograms`` by ``country`` and
``year_month``). The declared schema keeps partition values as strings and
lets Parquet prune columns, including nested ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webperf import schemas

SCAN_PARTITIONS = "webperf.scanPartitions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """The scan in as many partitions as the setting ``webperf.scanPartitions`` names, if it is set.

    Tables stored as one or two large row groups would otherwise be parsed on
    as few cores. Leave it unset where tables have many files: it moves rows.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def field_histograms(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "field_histograms"))


def site_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_registry")


def country_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_lists")


def metric_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_thresholds")


def audit_responses(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "audit_responses"))


def occurrence_log(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "occurrence_log"))
