"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns node and component. Alternates two steps until nothing changes: link each
    larger neighbour of a node to the node's smallest neighbour, then each smaller one.
    The number of edges never grows, and each step is a grouped minimum and a join on the
    node, so a node with very many neighbours is split like any skewed join key. An edge
    from a node to itself makes it a component of its own.
    """
    edges = durable(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select(F.col("a").alias("node")).unionAll(edges.select(F.col("b").alias("node"))).distinct()
    edges = edges.where("a <> b")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node"))
        edges = durable(small.select(F.greatest("b", "low").alias("a"), F.col("low").alias("b"))
                        .unionAll(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    low = edges.select(F.col("a").alias("of"), F.col("b").alias("low"))
    return nodes.join(low, F.col("node") == F.col("of"), "left").select("node", F.coalesce("low", "node").alias("component"))
