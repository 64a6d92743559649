"""Country scopes: raw comma-separated lists into ordered country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webperf.functions.columns import trim_blanks


def country_scope(lists: DataFrame) -> DataFrame:
    """One row per non-empty item of each list, with its 1-based position.

    Items are split on commas and trimmed of white space; empty items are
    dropped. Case, repeats and unknown codes are kept.
    """
    items = F.filter(
        F.transform(F.split(F.col("countries"), ","), lambda item: trim_blanks(item)),
        lambda item: item != "",
    )
    return lists.select("list_id", F.posexplode(items).alias("pos", "code")).select(
        "list_id", (F.col("pos") + 1).cast("int").alias("position"), "code"
    )


def list_codes(lists: DataFrame, list_id: int) -> list[str]:
    """The ordered codes of one list; a job parameter, so it is read eagerly.

    The result is one row's worth of codes, so its size is bounded by the
    length of that list's text.
    """
    rows = country_scope(lists.where(F.col("list_id") == F.lit(list_id))).collect()
    return [r.code for r in sorted(rows, key=lambda r: r.position)]
