"""Streaming versions of the audit load and of the occurrence and score counts.

Sources are file streams of landed Parquet files; each job has its own
checkpoint folder, so a restart resumes after the last committed batch and a
replayed batch rewrites only its own output partition (see ``sinks``).
No watermark is used: rows that land days late must still count, and the
keyed state (distinct times and names, hours x devices) is kept. On a cluster,
set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
so that state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from webperf.functions.columns import utc_hour
from webperf.plans.audit_load import AuditTables, outputs
from webperf.sources.audit_json import parse_responses
from webperf.streaming.sinks import write_batch

FILES_PER_BATCH = 100

HOURLY_SCORES = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("responses", T.LongType()),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("min_score", T.DoubleType()),
])


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a folder of Parquet files or over one file, read with a declared schema.

    Spark reads characters such as ``*`` and ``[`` in the path as patterns.
    A batch takes at most ``files_per_batch`` files; the others follow in the next ones.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    # As a pattern the path may name a file as well as a folder, in any file system.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def audit_stream(
    responses: DataFrame, registry: Callable[[], DataFrame], out: AuditTables, checkpoint: str,
    default_brand: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the metrics, suggestions and rejects tables growing as responses land.

    Each micro-batch is parsed once (persisted for its three outputs) and
    written to its own ``batch_id`` partition of each table. Responses are
    paired with the requests of the registry as ``registry`` reads it at each
    batch, so pages registered later count from the next batch on. They are
    dated by their own UTC fetch day, so late landings carry their fetched date.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_responses(batch).persist()
        try:
            metrics, suggestions, rejects = outputs(parsed, registry(), default_brand)
            write_batch(metrics, batch_id, out.metrics, "Data")
            write_batch(suggestions, batch_id, out.suggestions, "data")
            write_batch(rejects, batch_id, out.rejects, "run_date")
        finally:
            parsed.unpersist()

    writer = responses.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def occurrence_count_stream(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per day and name, the distinct occurrence times, kept current as rows arrive.

    Duplicate (time, name) rows are dropped by streaming de-duplication, so a
    repeated row never counts twice, and the per-day counts are a streaming
    aggregation; rows arriving out of time order update their own day.
    """
    counts = (
        log.dropDuplicates(["data", "name"])
        .groupBy(F.to_date("data").alias("data"), "name")
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def hourly_score_stream(responses: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hourly lab-score statistics per device over usable responses, late ones included."""
    parsed = parse_responses(responses).where("usable")
    stats = parsed.groupBy("strategy", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("performance_score").alias("mean_score"),
        F.min("performance_score").alias("min_score"),
    )
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()

