"""Connected components of a graph that is given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import shared_root


def _star_of_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy("hi").agg(F.min("lo").alias("low"))
    smallest = smallest.select("hi", F.least("hi", "low").alias("low"))
    larger = both.where("lo > hi")
    return larger.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo")).distinct()


def _star_of_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo")).where("hi <> lo")
    return moved.unionByName(smallest.withColumnRenamed("low", "lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: ``(node, root)``.

    ``edges`` has two columns of one ordered type; direction, repeats, loops and nulls
    don't matter. Nodes that only have loops are left out. Alternating star steps need
    a number of rounds that grows with the logarithm of the largest component. Only
    sums reach the driver, and every round is checkpointed in the session's shared
    folder, so a lost executor never costs an earlier round.
    """
    shared_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    now = (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                now.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        seen = state
        now = _star_of_smaller(_star_of_larger(now)).checkpoint()
