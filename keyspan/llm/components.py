"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.storage import settle


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for each node that has a link to another; the root is the component's least node.

    Alternates large-star and small-star steps, which need about the square of
    the logarithm of the longest chain in rounds. Each is an aggregation and a
    join, so a node with very many links is no single task's work. Roots have
    no row of their own. Null ends and loops are ignored.
    """
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    pairs = settle(pairs)
    while not _is_settled(pairs):
        pairs = settle(_small_star(_large_star(pairs)))
    return pairs


def _is_settled(pairs: DataFrame) -> bool:
    """Whether every node has one root, and no root has one itself."""
    ends = (pairs.select(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionAll(pairs.select(F.col("root"), F.lit(0), F.lit(1))))
    odd = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
           .filter((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))))
    return odd.isEmpty()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour, or to itself if it is less."""
    both = pairs.unionAll(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.filter(F.col("root") > F.col("node")).join(least, "node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    moved = (pairs.join(least, "node").filter(F.col("root") != F.col("least"))
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionAll(least.select("node", F.col("least").alias("root"))).distinct()
