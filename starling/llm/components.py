"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``root``, for edges a, b.

    Alternating star contraction: each step links a node's neighbours to its smallest one, until
    every component is a star. Nodes that are their own root are left out."""
    lowest = F.min("b").over(Window.partitionBy("a"))
    edges, before = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = edges.union(edges.select("b", "a")).withColumn("low", F.least("a", lowest))
        large = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        ends = large.withColumn("low", lowest).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = ends.where("a != b").distinct().checkpoint()
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or not sums[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = sums
