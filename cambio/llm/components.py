"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.session import stage


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a`` and ``b``).

    Nodes of one component get the same label, one of the nodes.  In every round each node
    moves to its smallest neighbour, and the links move with it.  Links within a merged node
    vanish, and the work ends when none is left.  A node with many links is summed up by a
    minimum, which Spark combines before it shuffles.
    """
    left = stage(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("label", F.col("node"))
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        moves = stage(
            both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.first("a")).alias("new")),
            "moves",
        )
        moved = F.coalesce("new", "label")
        labels = stage(
            labels.join(moves, F.col("label") == F.col("old"), "left").select("node", moved.alias("label")),
            "labels",
        )
        for end in ("a", "b"):
            left = left.join(moves, F.col(end) == F.col("old")).drop(end, "old").withColumnRenamed("new", end)
        left = stage(left.where("a <> b").select("a", "b").distinct(), "links")
    return labels
