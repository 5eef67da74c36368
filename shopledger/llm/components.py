"""Connected components of a graph whose edges are rows.

Every round replaces each edge by links to the smallest neighbour (alternating
"large star" and "small star" steps), so chains shorten exponentially and the
work stays in joins and aggregations; no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = _both_ways(edges)
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (around.where(F.col("b") > F.col("a")).join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(smallest, "a").where(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` that reaches a smaller one; ``root`` is the smallest.

    ``a`` and ``b`` are longs.  Loops and repeated edges are harmless; an edge
    with a null end is ignored.  Nodes that are the smallest of their component are
    not returned.  Each round is checkpointed, so a lost executor costs one round.
    """
    checkpoint_dir(edges.sparkSession)
    now = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    signature = None
    while True:
        now = _small_star(_large_star(now)).checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(20,0)")),
                        F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == signature:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        signature = state
