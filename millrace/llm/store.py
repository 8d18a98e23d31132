"""Intermediate tables of multi-step jobs, kept in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import job_dir
from millrace.tables import table_path

#: Frees the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A table is broadcast only if its measured size is below this many bytes.
BROADCAST_BYTES = 24_000_000
#: Groups of more rows than this don't meet in one task.
LARGE_GROUP = 1000


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    This cuts the lineage: later steps read files that every executor can
    reach, so a lost executor never makes a finished step run again. The shuffle
    files behind the table have no further use and are freed at once.
    """
    spark, path = df.sparkSession, job_dir(df.sparkSession, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def sheltered(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` as ``work`` returns them.

    Columns that aren't ``used`` have other names meanwhile, so that none clashes with a
    column that ``work`` adds.
    """
    names = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c not in used}
    out = work(docs.withColumnsRenamed(names))
    return out.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def small_or_shuffled(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """``df`` marked for broadcast if its rows fit BROADCAST_BYTES, else unchanged.

    ``df`` should be a saved table, which is counted cheaply. For rows without a fixed
    size, ``row_bytes`` is a column that gives it.
    """
    size = df.agg(F.sum(row_bytes)).first()[0] or 0 if isinstance(row_bytes, Column) \
        else df.count() * row_bytes
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, row_bytes: int,
                how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which has one row for each ``key``.

    ``members`` names its column with the size of the group. Large groups are few, so their rows are
    looked up where they are, and only those of small groups are shuffled to meet theirs.
    """
    groups = saved(groups, "groups")
    large = small_or_shuffled(groups.where(F.col(members) > LARGE_GROUP), row_bytes)
    small = groups.where(F.col(members) <= LARGE_GROUP)
    found = rows.join(large, key).unionByName(
        rows.where(F.col(key).isNotNull()).join(large, key, "left_anti").join(small, key, how))
    if how == "left":
        found = found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
    return found


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One text table (documents, benchmark or pages) of a data set folder."""
    return spark.read.parquet(table_path(root, name))
