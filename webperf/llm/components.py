"""Connected components of a graph given as links between ids, by alternating stars.

Large-star links every node's larger neighbours to its smallest neighbour,
small-star its smaller ones; after a few rounds each component is a star
around its smallest id. Every step is a pre-aggregated minimum and a join, so
a node with very many links is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webperf.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that has a link in ``links`` (a, b); the component is its smallest id."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.where("m < u").select("u", F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
