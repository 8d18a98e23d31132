"""Previous value in time order, spread over time buckets so a hot series does not
end up in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import epoch_micros


def with_previous_time(df: DataFrame, keys: Sequence[str], ts: str, out: str = "prev_ts",
                       bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``out``: the greatest ``ts`` of the same key that is earlier than this row's.

    Rows are windowed per (key, time bucket); the first row of a bucket takes the
    greatest time of the key's earlier buckets from a one-row-per-bucket summary.
    Expects one row per (key, ts), e.g. after ``distinct``.
    """
    keys = list(keys)
    rows = (df.withColumn("_u", epoch_micros(ts))
              .withColumn("_b", F.floor(F.col("_u") / F.lit(bucket_seconds * 1_000_000))))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(*keys, "_b").agg(F.max("_u").alias("_bmax"))
                 .withColumn("_carry", F.max("_bmax").over(earlier)).drop("_bmax"))
    w = Window.partitionBy(*keys, "_b").orderBy("_u")
    joined = rows.join(carry, [*keys, "_b"])
    prev = F.coalesce(F.lag("_u").over(w), F.col("_carry"))
    return (joined.withColumn(out, F.timestamp_micros(prev))
                  .drop("_u", "_b", "_carry"))
