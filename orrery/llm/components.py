"""Connected components of an edge table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the least of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    linked = edges.join(least, "node").where(F.col("low") != F.col("least"))
    return (linked.select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(least.select("node", F.col("least").alias("low"))).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
    return (both.join(least, "node").where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all but the roots.

    ``edges`` holds pairs ``node``, ``low`` of comparable keys; loops and repeated
    edges do no harm, no edges give no rows.  Large-star and small-star steps
    alternate until every edge leads to a root, which takes a number of steps
    that grows with the logarithm of the longest chain.  Each step is written to
    the checkpoint folder, so a lost executor does not undo the ones before.
    """
    edges = (edges.where(F.col("node") != F.col("low"))
             .select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct().checkpoint())
    seen = None
    while True:
        edges = _star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.withColumnRenamed("low", "root")
        seen = state
