"""Reads a monitoring configuration kept as one JSON file.

The file is an object with ``URLS``, a list of pages ``{URL, brand, page,
strategy {desktop, mobile}}``, and ``COUNTRIES``, a list of codes; other keys
are ignored. It is written by hand, so it is read as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES = "array<struct<URL:string, brand:string, page:string, strategy:struct<desktop:boolean, mobile:boolean>>>"


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """One row with ``pages`` and ``countries``; reading it fails unless the file is one valid JSON object."""
    # An empty file has no row of its own.
    text = spark.read.text(path, wholetext=True).agg(F.array_join(F.collect_list("value"), "").alias("value"))
    # As the only element of an array the text is one complete value.
    value = text.select(F.variant_get(F.parse_json(F.concat(F.lit("["), "value", F.lit("]"))), "$", "array<variant>").alias("values"))
    only = F.get("values", F.lit(0))
    valid = (F.size("values") == 1) & F.schema_of_variant(only).startswith("OBJECT")
    return value.select(F.when(valid, only).otherwise(F.raise_error(F.lit("the configuration is not one JSON object"))).alias("config")).select(
        F.variant_get("config", "$.URLS", PAGES).alias("pages"),
        F.coalesce(F.variant_get("config", "$.COUNTRIES", "array<string>"), F.array().cast("array<string>")).alias("countries"),
    )


def config_pages(config: DataFrame) -> DataFrame:
    """The pages in file order, numbered from 1, each with the joined country codes. Text stays as it is."""
    return config.select(F.posexplode("pages").alias("at", "entry"), F.array_join("countries", ",").alias("countries")).select(
        (F.col("at") + 1).cast("int").alias("position"),
        F.col("entry.URL").alias("url"),
        F.col("entry.brand").alias("brand"),
        F.col("entry.page").alias("page"),
        F.col("entry.strategy.desktop").alias("desktop"),
        F.col("entry.strategy.mobile").alias("mobile"),
        "countries",
    )


def config_registry(config: DataFrame) -> DataFrame:
    """The pages as a registry the loads accept; the place in the file is the entry id."""
    return config.select(F.posexplode("pages").alias("at", "entry")).select(
        (F.col("at") + 1).cast("long").alias("entry_id"), F.col("entry.URL").alias("url"), "entry.brand", "entry.page", "entry.strategy"
    )


def config_country_list(config: DataFrame, list_id: int = 1) -> DataFrame:
    """The country codes as a list the field loads accept."""
    return config.select(F.lit(list_id).cast("long").alias("list_id"), F.array_join("countries", ",").alias("countries"))
