"""Connected components of a graph of any size, with joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.ordering import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and root.

    `links` has columns a and b, in any direction. Nodes that are the smallest
    of their component aren't listed. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node it sees, until the
    links are stars around the smallest nodes; this takes few rounds even for
    long chains. Smallest neighbours are found by grouping with partial sums on
    the map side, so a node with very many links is no burden to one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("root")).withColumn("root", F.least("node", "root"))
        edges = both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("root").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        tied = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = checkpointed(tied.where("a != b").distinct())
        # Stars are all there is once no root is tied to a smaller node and no node to two.
        ends = edges.select("a", F.lit(1).alias("tied")).union(edges.select("b", F.lit(None)).distinct())
        if ends.groupBy("a").agg(F.count("*").alias("n"), F.count("tied").alias("tied")).where("tied > 0 and n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
