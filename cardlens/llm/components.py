"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.sources.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of the links (a, b).

    Links are rewired towards the smallest neighbour, in turn from larger and from smaller nodes,
    until none moves and each component is a star. The number of links never grows. The centre of a star
    may have any number of neighbours: only a node's smaller ones, which soon are one, are sorted together.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smaller = Window.partitionBy("a").orderBy("b")
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        far = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"), (F.col("least") < F.col("a")).alias("moved"))
        near = far.select("a", "b", "moved", F.first("b").over(smaller).alias("least"), F.lag("b").over(smaller).alias("last"))
        # A node's first link stays, its others lead from its neighbours, and repeated ones go.
        edges = cut_lineage(near.where("last IS NULL OR b != last").select(
            F.when(F.col("last").isNull(), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"),
            (F.col("moved") | F.col("last").isNotNull()).alias("moved")))
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
