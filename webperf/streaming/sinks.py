"""Replay-safe micro-batch sinks.

Every micro-batch is written into its own ``batch_id`` partition with dynamic
partition overwrite. If a batch is replayed after a failure (same id, same
input files), it overwrites its own partition instead of appending a second
copy, so output is exactly-once without transactions.

Streaming aggregations emit, per batch, the current value of every changed
key (update mode). Those are kept as change records; readers take, per key,
the record of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webperf.sinks.tables import read_or_none


def write_batch(df: DataFrame, batch_id: int, path: str, order: str | None = None) -> None:
    """Write one micro-batch's rows into partition ``batch_id``.

    Sorted by ``order`` (a date), files and their row groups span few days, so
    readers of some days skip the others without a folder for each.
    """
    (
        (df.sortWithinPartitions(order) if order else df)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by a batch sink, in the table's column order."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    table = read_or_none(spark, path, full)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select(*schema.fieldNames())


def latest_values(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the values from the latest batch of a change-record sink."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    table = read_or_none(spark, path, full)
    if table is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return table.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(
        *schema.fieldNames()
    )
