"""Connected components of a large graph, by joins on its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.tables import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (columns a and b).

    ``component`` is the smallest id reachable.  Each step links a node's larger
    neighbours, then its smaller ones, to the smallest of them, so components
    become stars in a number of steps that grows with the logarithm of the
    graph.  Only counts reach the driver; loops and repeated edges are harmless.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now, before = stage(now, "edges"), None
    while (state := _state(now)) != before:
        before = state
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        larger = stage(larger.unionAll(least.where("u != least").select("u", F.col("least").alias("v"))).distinct(), "edges")
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        now = stage(smaller.unionAll(least.select("u", F.col("least").alias("v"))).distinct(), "edges")
    members = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionAll(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
