"""Connected components of a graph given as a table of links.

Alternating star contractions: each pass points the larger neighbours of a
node, then the smaller ones, at the least node it knows, until only stars
around the least node of each component are left. The number of passes grows
with the logarithm of the longest chain of links, not with its length. Every
pass is two shuffles of the links and is checkpointed, so a lost executor
costs one pass at most and the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: for each node of a link between two different nodes, the least node of its component.

    Nodes are of any orderable type. Links with a null end or equal ends are
    ignored; repeated links and both directions count once.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = ends.where("node != root").distinct().checkpoint()
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and order-free checksum of the links; equal when a pass changed nothing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at the least of the node and its neighbours."""
    both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    larger = stars.select(F.col("root").alias("node"), F.col("node").alias("neighbour"))
    return larger.join(least, "node").select(F.col("neighbour").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the least of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).where("node != root").distinct()
