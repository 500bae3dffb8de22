"""Connected components of a graph given as an edge table, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest id around it.

    ``larger_only``: only neighbours above the node move; otherwise the node
    and its smaller neighbours do. Alternating both keeps the components and
    turns each into a star around its smallest node. Hubs cost no large
    group: the minimum is a partial aggregate and the join may split a key.
    """
    if larger_only:
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = edges
    low = ends.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    joined = ends.join(low, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.a", "e.b")
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that some edge touches.

    ``edges`` holds two columns of 64-bit ids in any order and direction;
    self-loops, repeats and nulls are ignored. ``root`` is the smallest id
    reachable from the node, the node itself included. An empty edge table
    gives an empty result. Each step is written to the checkpoint folder, and
    the number of steps grows with the logarithm of the longest path.
    """
    x, y = edges.columns[:2]
    current = cut_lineage(edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                          .where("a > b").distinct())
    before = None
    while True:
        size = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if size == before or not size[0]:
            break
        before = size
        current = cut_lineage(_hook(_hook(current, larger_only=True), larger_only=False))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
