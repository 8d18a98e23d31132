"""Keyed merge (upsert) into a Parquet table without a table format.

The table is partitioned by a hash bucket of the key.  A merge reads only the
buckets the batch touches, keeps the best row per key from old and new rows, and
replaces exactly those buckets (dynamic partition overwrite).  Re-loading a batch
gives the same table, and batches may come in any order, because the best row
per key is chosen by a fixed ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.latest import latest_per_key

BUCKET = "bucket"


#: Rows that a bucket is planned for when a table is created.
ROWS_PER_BUCKET = 2_000_000


def _found(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None if nothing is there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _bucket_count(spark: SparkSession, batch: DataFrame, path: str, asked: int | None) -> int:
    """The table's bucket count, kept beside it since it was created."""
    layout = f"{path.rstrip('/')}.layout"
    known = _found(spark, layout)
    if known is not None:
        count = known.first().buckets
        if asked not in (None, count):
            raise ValueError(f"the table at {path} has {count} buckets, not {asked}")
        return count
    count = asked or max(16, -(-batch.count() // ROWS_PER_BUCKET))
    spark.createDataFrame([(count,)], "buckets int").write.parquet(layout)
    return count


def merge_by_key(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                 order: Sequence[str | Column], staging: str, buckets: int | None = None) -> None:
    """Upsert ``batch`` into the table at ``path``: one row per key, the one with
    the greatest ``order`` tuple.  ``staging`` must be a fresh folder for this run.

    Each bucket is rewritten by one task, so choose ``buckets`` for the size the
    table will reach (about 0.5-1 GB per bucket; thousands of buckets for a
    multi-terabyte table); by default the first batch decides.  The count is stored
    with the table, and a later merge that asks for another one is refused.
    """
    keys = list(keys)
    cols = batch.columns
    buckets = _bucket_count(spark, batch, path, buckets)
    new = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    if _found(spark, path) is not None:
        schema = new.schema
        touched = new.select(BUCKET).distinct()
        # At most `buckets` rows: a bounded broadcast that prunes the buckets read.
        old = spark.read.schema(schema).parquet(path).join(F.broadcast(touched), BUCKET)
        rows = old.select(*cols, BUCKET).unionByName(new)
    else:
        rows = new
    # Hash-partitioning on the bucket satisfies the grouping on (bucket, keys), so
    # this one exchange serves the merge and leaves one writer task per bucket.
    rows = rows.repartition(buckets, BUCKET)
    best = latest_per_key(rows, [BUCKET] + keys, list(order), [c for c in cols if c not in keys])
    # Write to staging first: a job may not overwrite the files it is reading.
    best.write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    (spark.read.schema(new.schema).parquet(staging)
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(BUCKET).parquet(path))


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the merged table back with the batch schema (ids stay text)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(full).parquet(path).drop(BUCKET)
