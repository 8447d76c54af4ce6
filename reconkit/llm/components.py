"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "star-minima")
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    lower = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lower.unionByName(least.withColumnRenamed("m", "v"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for links ``(a, b)`` of longs.

    Covers nodes with a link to another node; a smallest node has no row for
    itself. Each step shuffles edges only and is written to the shared folder,
    so neither links nor components pass through the driver.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))]
    before, now = None, edges.agg(*mark).first()
    while before != now:
        edges = staged(_small_star(_large_star(edges).distinct()).distinct(), "stars")
        before, now = now, edges.agg(*mark).first()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
