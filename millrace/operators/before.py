"""The nearest earlier marked row of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, key: str, at: str, marked: Column, out: str,
                  with_own: bool = False, bucket: int = 86_400_000_000) -> DataFrame:
    """Add ``out``: the greatest ``at`` (a long) of the key's marked rows that lie before the row.

    Rows at the same ``at`` don't count as earlier, unless ``with_own`` is set. Rows are ordered within
    buckets of ``at`` (a day of microseconds), and only one row for each bucket is ordered for the
    whole key, so a frequent key is spread over many tasks. Negate ``at`` to look ahead.
    """
    rows = rows.withColumn("_bucket", F.floor(F.col(at) / bucket)).withColumn("_mark", F.when(marked, F.col(at)))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_bucket").agg(F.max("_mark").alias("_top")).select(
        key, "_bucket", F.max("_top").over(earlier).alias("_carried"))
    inside = Window.partitionBy(key, "_bucket").orderBy(at).rangeBetween(
        Window.unboundedPreceding, 0 if with_own else -1)
    found = rows.withColumn("_near", F.max("_mark").over(inside)).join(carried, [key, "_bucket"])
    return found.withColumn(out, F.coalesce("_near", "_carried")).drop("_bucket", "_mark", "_near", "_carried")
