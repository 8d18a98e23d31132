"""Paths along table-to-table lineage edges: all connected pairs, and what a set of tables reaches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import job_dir


def lineage_cutter(spark: SparkSession, job: str, work: str | None = None) -> Callable[[DataFrame, str], DataFrame]:
    """A function that stores a DataFrame under a name, so that plans don't grow from round to round.

    It checkpoints, or writes under ``work`` when the session has no checkpoint folder.
    """
    folder = None if spark.sparkContext.getCheckpointDir() else job_dir(spark, job, work)

    def cut(df: DataFrame, name: str) -> DataFrame:
        if folder is None:
            return df.checkpoint()
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return cut


#: Steps along the edges that are taken in one Spark job.
STEPS_PER_ROUND = 4


def steps_from(edges: DataFrame, start: DataFrame, work: str | None = None) -> DataFrame:
    """Every node that can be reached from ``start`` and the least number of edges to it.

    ``edges`` has the columns src and dst, ``start`` the column node. What is known moves on
    along the edges until no node is new, so circles end and chains may have any length.
    The result has a row for each node; pairs of nodes are never built.
    """
    cut = lineage_cutter(edges.sparkSession, "steps", work)
    edges = cut(edges.select("src", "dst").distinct(), "edges")
    reached = cut(start.select("node").distinct().withColumn("steps", F.lit(0)), "round0")
    known, number = -1, 0
    while reached.count() > known:
        known, number = reached.count(), number + 1
        for _ in range(STEPS_PER_ROUND):
            onward = reached.join(edges, F.col("node") == F.col("src")).select(
                F.col("dst").alias("node"), (F.col("steps") + 1).alias("steps"))
            reached = reached.unionByName(onward).groupBy("node").agg(F.min("steps").alias("steps"))
        reached = cut(reached, f"round{number}")
    return reached


def lineage_closure(edges: DataFrame, src: str = "src", dst: str = "dst",
                    max_depth: int | None = None, work: str | None = None) -> DataFrame:
    """Every (src, dst) pair connected by a path, with the length of the shortest.

    Iterated equi-join of the newest pairs with the edges, keeping only pairs not
    seen before, until none appear (safe on cycles) or ``max_depth`` is reached.
    Each round is one Spark job; the pair set is checkpointed between rounds (or
    written under ``work`` when the session has no checkpoint folder) so the plan
    does not grow with the depth.
    """
    cut = lineage_cutter(edges.sparkSession, "lineage", work)
    base = cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
                    .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(),
               "edges")
    closure = base.withColumn("depth", F.lit(1))
    frontier = base
    depth = 1
    while max_depth is None or depth < max_depth:
        step = (frontier.alias("f").join(base.alias("e"), F.col("f.dst") == F.col("e.src"))
                        .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst"))
                        .distinct())
        new = cut(step.join(closure.select("src", "dst"), ["src", "dst"], "left_anti"),
                  f"new{depth + 1}")
        if new.isEmpty():
            break
        depth += 1
        closure = cut(closure.unionByName(new.withColumn("depth", F.lit(depth))), f"all{depth}")
        frontier = new
    return closure.select(F.col("src").alias(src), F.col("dst").alias(dst), "depth")
