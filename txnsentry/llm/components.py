"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node that isn't itself the smallest of its component.

    ``links`` has two node columns; direction, repeats, loops and rows with nulls don't
    matter.  Nodes hang on to their smallest neighbour in alternating directions
    until every component is a star around its smallest node, in a number of
    rounds that grows with the logarithm of the graph.  Minima are taken before the
    shuffle, and each round is checkpointed.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        up = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        least = up.groupBy("node").agg(F.min("near").alias("least"))
        pairs = F.array(F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near")))
        edges = up.join(least, "node").select(F.explode(pairs).alias("e")).select("e.*").where("node != near").distinct().checkpoint()
        # Stars are left when each node has one neighbour, and that one has none of its own.
        ends = edges.select(F.explode(F.array(F.struct("node", F.lit(1).alias("out")), F.struct(F.col("near").alias("node"), F.lit(0).alias("out")))).alias("e"))
        tied = ends.groupBy("e.node").agg(F.sum("e.out").alias("out"), F.count("*").alias("all")).where("out > 1 OR out = 1 AND all > 1")
        if tied.isEmpty():
            return edges.withColumnRenamed("near", "component")
