"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); component is its smallest node.

    Each round moves every node to its smallest neighbour and keeps only the edges
    between nodes that are still apart, so the graph shrinks quickly and no node's
    neighbours are ever gathered in one place.
    """
    edges = saved(edges.where("a != b").select("a", "b").distinct(), "component-edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                      .select("node", F.least("node", "near").alias("to")), "component-moves")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            labels = saved(labels.join(step, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")), "component-labels")
        for end in ("a", "b"):
            edges = edges.join(moves.select(F.col("node").alias(end), "to"), end).drop(end) \
                .withColumnRenamed("to", end)
        edges = saved(edges.where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "component-edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
