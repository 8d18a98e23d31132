"""Interval operators: peak concurrency by sweep, and splitting intervals by day.

Peak concurrency over a grid of whole-second instants is computed without joining
intervals to the grid (that join plans as a nested loop).  Each interval is cut at
bucket (hour) boundaries, turned into +weight / -weight events, and a running sum
per (key, bucket) gives the active weight between events.  Every step is an
equi-shuffle on (key, bucket), so the work spreads over keys and hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import epoch_micros

MICROS = 1_000_000


def _ceil_second(ts) -> Column:
    """Least whole epoch second >= ts."""
    m = epoch_micros(ts)
    return F.floor((m + F.lit(MICROS - 1)) / F.lit(MICROS)).cast("bigint")


def interval_peaks(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                   weight: str, grid_end, grid_seconds: int,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Per key and bucket, the greatest total weight and count of active intervals.

    Instants are the whole seconds t with grid_end - grid_seconds <= t < grid_end.
    An interval is active at t when start <= t < end; a null end or an empty
    interval is never active, and back-to-back intervals do not overlap.

    Returns keys, ``bucket_start`` (timestamp), ``max_weight``, ``max_count`` for
    every (key, bucket) with at least one active instant.
    """
    keys = list(keys)
    g_end = F.floor(epoch_micros(F.lit(grid_end).cast("timestamp")) / F.lit(MICROS)).cast("bigint")
    g_start = g_end - F.lit(grid_seconds)
    s = F.greatest(_ceil_second(start), g_start)
    e = F.least(_ceil_second(end), g_end)
    b = F.lit(bucket_seconds)
    # least/greatest skip nulls, so open intervals are removed before clipping.
    bounded = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
    clipped = (bounded.select(*keys, s.alias("_s"), e.alias("_e"),
                                F.col(weight).cast("bigint").alias("_w"))
                        .filter(F.col("_e") > F.col("_s")))
    buckets = F.sequence(F.floor(F.col("_s") / b) * b, F.floor((F.col("_e") - 1) / b) * b, b)
    pieces = clipped.select(*keys, "_s", "_e", "_w", F.explode(buckets).alias("_b"))
    lo = F.greatest(F.col("_s"), F.col("_b"))
    hi = F.least(F.col("_e"), F.col("_b") + b)
    events = pieces.select(*keys, "_b", F.explode(F.array(
        F.struct(lo.alias("t"), F.col("_w").alias("dw"), F.lit(1).alias("dc")),
        F.struct(hi.alias("t"), (-F.col("_w")).alias("dw"), F.lit(-1).alias("dc")),
    )).alias("_ev"))
    # Events at the same instant net out first, so an interval ending at t and
    # another starting at t never count together.
    net = (events.groupBy(*keys, "_b", F.col("_ev.t").alias("t"))
                 .agg(F.sum("_ev.dw").alias("dw"), F.sum("_ev.dc").alias("dc")))
    w = (Window.partitionBy(*keys, "_b").orderBy("t")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = net.select(*keys, "_b", F.sum("dw").over(w).alias("w"),
                         F.sum("dc").over(w).alias("c"))
    return (running.groupBy(*keys, "_b")
                   .agg(F.max("w").cast("bigint").alias("max_weight"),
                        F.max("c").cast("bigint").alias("max_count"))
                   .select(*keys, F.timestamp_seconds("_b").alias("bucket_start"),
                           "max_weight", "max_count"))


def split_by_day(df: DataFrame, start: str, end: str, day: str = "day",
                 seconds: str = "overlap_sec") -> DataFrame:
    """One row per (input row, UTC day it overlaps) with the overlap in fractional
    seconds.  Rows with a null or non-positive interval give no row."""
    s = epoch_micros(start)
    e = epoch_micros(end)
    valid = df.withColumn("_s", s).withColumn("_e", e).filter(F.col("_e") > F.col("_s"))
    days = F.sequence(F.to_date(F.timestamp_micros("_s")),
                      F.to_date(F.timestamp_micros(F.col("_e") - 1)))
    exploded = valid.withColumn(day, F.explode(days))
    d0 = epoch_micros(F.col(day).cast("timestamp"))
    overlap = F.least(F.col("_e"), d0 + F.lit(86_400 * MICROS)) - F.greatest(F.col("_s"), d0)
    return (exploded.withColumn(seconds, overlap / F.lit(float(MICROS)))
                    .filter(F.col(seconds) > 0)
                    .drop("_s", "_e"))


def second_series(spark, end, seconds: int = 604_800) -> DataFrame:
    """The whole-second instants end-1s ... end-seconds as a column ``dt``.

    Generated by ``spark.range`` in parallel; no row source table is needed, so
    the series never shrinks with a small table.
    """
    end_s = F.floor(epoch_micros(F.lit(end).cast("timestamp")) / F.lit(MICROS)).cast("bigint")
    return spark.range(1, seconds + 1).select(F.timestamp_seconds(end_s - F.col("id")).alias("dt"))
