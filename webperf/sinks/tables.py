"""Day-partitioned Parquet destination tables.

Each output is a folder of Parquet files partitioned by its date column, so
month and day gates prune to a single partition. Appends go through Spark's
file commit protocol (a lost task is retried, a failed job leaves no files),
and a replace overwrites exactly one static partition.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` in its stored column order, or None when missing."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """Create an empty table partitioned by ``partition`` when missing; return it."""
    table = read_or_none(spark, path, schema)
    if table is None:
        spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)
        table = read_or_none(spark, path, schema)
    return table


def append(df: DataFrame, path: str, partition: str) -> int:
    """Append ``df`` partitioned by ``partition``; returns the rows written,
    counted as the write runs."""
    observed = Observation(f"append-{uuid.uuid4().hex[:8]}")
    (
        df.observe(observed, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .partitionBy(partition)
        .parquet(path)
    )
    return int(observed.get.get("rows", 0))


def _sql_literal(value) -> str:
    return f"DATE'{value.isoformat()}'" if hasattr(value, "isoformat") else f"'{value}'"


def replace_partition(
    spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, partition: str, value
) -> None:
    """Make ``df`` the whole content of partition ``partition = value``.

    The new files take the place of the old ones when the job commits, so a
    failed run leaves the partition as it was. Only a finished result without
    rows clears it. Other partitions stay untouched.
    """
    ensure_table(spark, path, schema, partition)
    observed = Observation(f"replace-{uuid.uuid4().hex[:8]}")
    others = [F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields if f.name != partition]
    rows = df.select(*others, F.lit(value).cast(schema[partition].dataType).alias(partition))
    writer = rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(partition)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    if not observed.get.get("rows", 0):
        _clear_partition(spark, path, schema, partition, value)


def replace_partitions(
    spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, partition: str, values: list
) -> dict[object, tuple[int, int]]:
    """Make ``df`` the whole content of the partitions ``values``, in one job.

    All of them change when the job commits, none if it fails. Returns the
    rows of each before and after. ``df`` is read twice.
    """

    def counts(rows: DataFrame) -> dict:
        return {r[0]: r[1] for r in rows.groupBy(partition).count().collect()}

    table = ensure_table(spark, path, schema, partition)
    before = counts(table.where(F.col(partition).isin(values)))
    rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields]).where(F.col(partition).isin(values))
    after = counts(rows)
    # Few files per partition, and more than one for a large one.
    writer = rows.hint("rebalance", partition).write.mode("overwrite")
    writer.partitionBy(partition).option("partitionOverwriteMode", "dynamic").parquet(path)
    for value in before.keys() - after.keys():
        _clear_partition(spark, path, schema, partition, value)
    return {value: (before.get(value, 0), after.get(value, 0)) for value in values}


def _clear_partition(spark: SparkSession, path: str, schema: T.StructType, partition: str, value) -> None:
    """Empties one partition; the table is registered for the statement only."""
    name = f"webperf_dest_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != partition)
    spark.sql(
        f"CREATE TABLE `{name}` ({columns}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'"
    )
    try:
        spark.sql(
            f"INSERT OVERWRITE `{name}` PARTITION (`{partition}` = {_sql_literal(value)}) "
            f"SELECT {nothing} WHERE false"
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def count_where(table: DataFrame | None, condition) -> int:
    if table is None:
        return 0
    return table.where(condition).count()


def has_rows(table: DataFrame | None, condition=None) -> bool:
    """True when the table has at least one (matching) row; reads one row at most."""
    if table is None:
        return False
    if condition is not None:
        table = table.where(condition)
    return not table.isEmpty()
