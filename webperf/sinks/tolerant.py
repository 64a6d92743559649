"""Appending loosely shaped rows to a declared table.

Formatter output may spell column names in another case (``LAB_FCP`` for
``Lab_FCP``, ``URL`` for ``url``), carry columns the table does not have, or
hold values that do not fit the declared type (a fractional value for an
integer column). The append matches names without regard to case, drops
unknown columns, and skips rows with values that do not fit; the skipped
rows are returned with the offending columns as the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webperf.session import ensure_checkpoint_dir
from webperf.sinks import tables

INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


@dataclass
class AppendResult:
    accepted: int
    rejected: DataFrame


def _fits(value: Column, target: T.DataType, source: T.DataType) -> tuple[Column, Column]:
    """(converted value, does it fit) for one column."""
    converted = value.try_cast(target)
    fits = value.isNull() | converted.isNotNull()
    if isinstance(target, INTEGRAL) and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        fits = fits & (value.isNull() | (value == F.floor(value)))
    return converted, fits


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in the table's shape plus ``_bad``: the names of columns that do not fit."""
    by_lower = {}
    for field in rows.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    values, problems = [], []
    for target in schema.fields:
        source = by_lower.get(target.name.lower())
        if source is None:
            values.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        converted, fits = _fits(F.col(f"`{source.name}`"), target.dataType, source.dataType)
        values.append(F.when(fits, converted).alias(target.name))
        problems.append(F.when(~fits, F.lit(target.name)))
    bad = F.array_compact(F.array(*problems)) if problems else F.array().cast("array<string>")
    return rows.select(*values, bad.alias("_bad"))


def tolerant_append(rows: DataFrame, schema: T.StructType, path: str, partition: str) -> AppendResult:
    """Append the rows that fit ``schema`` to the table at ``path``.

    The shaped rows are stored once; what was accepted and what was rejected are read from there.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    shaped = conform(rows, schema).checkpoint()
    accepted = tables.append(shaped.where(F.size("_bad") == 0).drop("_bad"), path, partition)
    rejected = shaped.where(F.size("_bad") > 0).select(*schema.fieldNames(), F.concat_ws(",", "_bad").alias("reason"))
    return AppendResult(accepted, rejected)
