"""Streams equal their batch counterparts, and a restart adds no rows."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import bag
from webperf import schemas
from webperf.operators import occurrences as O
from webperf.plans import audit_load as AL
from webperf.sources import tables as S
from webperf.streaming import jobs as ST
from webperf.streaming import sinks as SK


def land_in_parts(df, folder, column, parts=3):
    """Split a table into several landed files by ``column`` order, as arrivals."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for part in range(1, parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
    os.makedirs(f"{folder}/landing", exist_ok=True)
    for part in range(1, parts + 1):
        src = f"{folder}/part{part}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(f"{src}/{name}", f"{folder}/landing/{part:03d}-{name}")
    return f"{folder}/landing"


def test_occurrence_stream_equals_batch_and_survives_restart(spark, sf0001, scratch):
    log = S.occurrence_log(spark, sf0001)
    landing = land_in_parts(log, scratch, "name")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    source = ST.stream_source(spark, landing, schemas.OCCURRENCE_LOG, files_per_batch=1)
    ST.occurrence_count_stream(source, out, ckpt).awaitTermination()
    first = SK.latest_values(spark, out, schemas.OCCURRENCES_TABLE, ["data", "name"]).collect()
    ST.occurrence_count_stream(ST.stream_source(spark, landing, schemas.OCCURRENCE_LOG, 1), out, ckpt).awaitTermination()
    second = SK.latest_values(spark, out, schemas.OCCURRENCES_TABLE, ["data", "name"]).collect()
    batch = O.occurrences_by_day(log).drop("rows").collect()
    assert bag(first) == bag(batch) == bag(second)


def test_audit_stream_equals_daily_loads(spark, sf0001, scratch):
    responses, registry = S.audit_responses(spark, sf0001), S.site_registry(spark, sf0001)
    landing = land_in_parts(responses, scratch, "landed_at")
    out = AL.AuditTables(f"{scratch}/m", f"{scratch}/s", f"{scratch}/r")
    source = ST.stream_source(spark, landing, schemas.AUDIT_RESPONSES, files_per_batch=1)
    ST.audit_stream(source, lambda: registry, out, f"{scratch}/ckpt", "house").awaitTermination()
    ST.audit_stream(ST.stream_source(spark, landing, schemas.AUDIT_RESPONSES, 1), lambda: registry, out, f"{scratch}/ckpt", "house").awaitTermination()
    streamed = SK.read_batches(spark, out.metrics, schemas.METRICS_TABLE).collect()
    from webperf.sources.audit_json import parse_responses

    parsed = parse_responses(responses)
    days = [r.run_date for r in parsed.select("run_date").distinct().collect()]
    expected = []
    for day in days:
        metrics, _, _ = AL.day_outputs(parsed, registry, day, "house")
        expected += metrics.collect()
    assert bag(streamed) == bag(expected)
    assert len(streamed) > 0


def test_hourly_score_stream_equals_batch(spark, sf0001, scratch):
    responses = S.audit_responses(spark, sf0001)
    landing = land_in_parts(responses, scratch, "landed_at")
    out = f"{scratch}/out"
    ST.hourly_score_stream(ST.stream_source(spark, landing, schemas.AUDIT_RESPONSES, 1), out, f"{scratch}/ckpt").awaitTermination()
    streamed = SK.latest_values(spark, out, ST.HOURLY_SCORES, ["strategy", "hour"]).collect()
    from webperf.functions.columns import utc_hour
    from webperf.sources.audit_json import parse_responses

    batch = (
        parse_responses(responses).where("usable")
        .groupBy("strategy", utc_hour(F.col("fetched_at")).alias("hour"))
        .agg(F.count(F.lit(1)), F.avg("performance_score"), F.min("performance_score"))
        .collect()
    )
    assert bag(streamed) == bag(batch)


def test_pages_registered_between_batches_count_from_the_next_one(spark, sf0001, scratch):
    responses, registry = S.audit_responses(spark, sf0001), S.site_registry(spark, sf0001)
    landing = land_in_parts(responses, scratch, "landed_at", parts=2)
    out = AL.AuditTables(f"{scratch}/m", f"{scratch}/s", f"{scratch}/r")
    reads = []

    def current():
        # Nobody is registered while the first batch is loaded.
        reads.append(1)
        return registry if len(reads) > 1 else registry.where("false")

    ST.audit_stream(ST.stream_source(spark, landing, schemas.AUDIT_RESPONSES, 1), current, out, f"{scratch}/ckpt", "house").awaitTermination()
    from webperf.sources.audit_json import parse_responses

    second = [p for p in sorted(os.listdir(landing)) if p.startswith("002")]
    later = parse_responses(spark.read.schema(schemas.AUDIT_RESPONSES).parquet(*[f"{landing}/{p}" for p in second]))
    expected = AL.outputs(later, registry, "house")[0].collect()
    found = bag(SK.read_batches(spark, out.metrics, schemas.METRICS_TABLE).collect())
    assert expected and found == bag(expected)
