"""Connected components of a graph held in a DataFrame of edges.

Nothing is collected: every round is a grouped minimum and a join.  Rounds
alternate between linking all larger neighbours and all smaller neighbours of
a node to the smallest one it knows, which ends with every node linked to its
component's smallest node after a number of rounds that grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import materialize


def smallest_reachable(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node with an edge but the roots.

    ``edges`` has two columns ``a`` and ``b`` of one integer type; direction,
    repeats and self-links do not matter.
    """
    # Every edge points from the larger node to the smaller one.
    stars = materialize(spark, edges.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), name="links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Written, so that the join below can split a node with very many neighbours.
        nearest = materialize(spark, both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least")), name="nearest")
        # Each larger neighbour of a node is linked to the node's smallest neighbour.
        larger = (both.filter("root > node").join(nearest, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        # Each smaller neighbour, and the node itself, is linked to the smallest of them.
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(lowest, "node").filter("root <> least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        stars = materialize(spark, smaller.unionByName(
            lowest.withColumnRenamed("least", "root")).distinct(), name="links")
        # Sums of the links change as long as any link does, since roots only ever get smaller.
        now = stars.agg(F.count("*"), F.sum(F.col("root").cast("decimal(38,0)")),
                        F.sum(F.col("node").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
