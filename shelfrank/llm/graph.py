"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component's number is its smallest node.

    Each pass maps every node to its smallest neighbour and the edges along
    with it, until no edge joins two different nodes.  A path shrinks to a
    fraction in each pass, a star is done after one.
    """
    edges = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = written(
            ends.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("from"), F.least("a", "to").alias("to")), "parents"
        )
        follow = lambda df, column: (
            df.join(to, F.col(column) == F.col("from"), "left")
            .withColumn(column, F.coalesce("to", column)).drop("from", "to")
        )
        labels = written(follow(labels, "component"), "labels")
        edges = written(follow(follow(edges, "a"), "b").where("a <> b").distinct(), "edges")
    return labels
