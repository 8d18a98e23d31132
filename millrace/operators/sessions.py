"""Sessionization by inactivity gap, safe for very hot keys.

A plain ``Window.partitionBy(user).orderBy(start)`` puts all of one user's rows in
one task.  Here rows are split into time buckets per key; the order-dependent work
runs per (key, bucket), and only one small summary row per (key, bucket) is
ordered per key to carry state across bucket borders:

1. per bucket, the greatest end time (carry-in for later buckets);
2. inside a bucket, a row opens a session when its start is more than ``gap``
   after the greatest end of all earlier rows of the key;
3. rows before the first opening in a bucket belong to the last session opened
   in an earlier bucket.

Because a session opens only after ``gap`` of silence, the greatest earlier end of
the key equals the greatest earlier end inside the session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import epoch_micros


def sessionize(df: DataFrame, keys: Sequence[str], start: str, end: str,
               gap_seconds: int, bucket_seconds: int = 86_400,
               tie_break: Sequence[str] = (), out: str = "session_start") -> DataFrame:
    """Add ``out``: the start time of the session each row belongs to.

    A new session starts when a row's start is more than ``gap_seconds`` after the
    greatest end of the key's earlier rows (ordered by start, then ``tie_break``).
    """
    keys = list(keys)
    gap = F.lit(gap_seconds * 1_000_000)
    rows = (df.withColumn("_st", epoch_micros(start))
              .withColumn("_en", F.greatest(epoch_micros(end), F.col("_st")))
              .withColumn("_b", F.floor(F.col("_st") / F.lit(bucket_seconds * 1_000_000))))
    by_key = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    ends = (rows.groupBy(*keys, "_b").agg(F.max("_en").alias("_bmax"))
                .withColumn("_carry_end", F.max("_bmax").over(by_key))
                .drop("_bmax"))
    rows = rows.join(ends, [*keys, "_b"])

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_st", *tie_break)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.greatest(F.col("_carry_end"), F.max("_en").over(before))
    rows = rows.withColumn("_new", prev_end.isNull() | (F.col("_st") > prev_end + gap))
    rows = rows.withColumn("_local", F.max(F.when(F.col("_new"), F.col("_st"))).over(upto))

    opened = (rows.groupBy(*keys, "_b").agg(F.max("_local").alias("_last"))
                  .withColumn("_carry_start", F.max("_last").over(by_key))
                  .drop("_last"))
    rows = rows.join(opened, [*keys, "_b"])
    session = F.coalesce(F.col("_local"), F.col("_carry_start"))
    return (rows.withColumn(out, F.timestamp_micros(session))
                .drop("_st", "_en", "_b", "_carry_end", "_new", "_local", "_carry_start"))
