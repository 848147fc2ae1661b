"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges (a long, b long)`` its component.

    Each round maps a node to the neighbour (or itself) of least hashed rank and
    moves the edges along, so that the graph shrinks by a constant factor in
    expectation, long chains included. Groups are reduced to minima, never
    gathered. Returns ``node, root``: two nodes share a root if and only if a
    path joins them. Self-loops and nulls are ignored.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    left = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = staged(left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
                    .select("node", F.col("node").alias("root")), "labels")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        moves = staged(
            both.groupBy("a").agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least(rank("a"), F.col("best"))["id"].alias("to"))
            .where("node <> to"),
            "moves",
        )
        onward = lambda df, c: (
            df.join(moves.withColumnRenamed("node", c), c, "left")
            .withColumn(c, F.coalesce("to", c)).drop("to")
        )
        labels = staged(onward(labels, "root").select("node", "root"), "labels")
        left = staged(onward(onward(left, "a"), "b").where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return labels
