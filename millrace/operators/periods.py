"""Runs of consecutive period indexes within a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, series: Sequence[str], index: str,
                     out: str = "run_length") -> DataFrame:
    """Add ``out``: how many consecutive indexes (index, index-1, ...) present in
    ``df`` end at this row, per series.  One row per (series, index) expected.

    One window (partition by series, order by index) gives both the previous index
    and the start of the current run.
    """
    w = Window.partitionBy(*series).orderBy(index)
    prev = F.lag(index).over(w)
    starts = df.withColumn("_start", F.when(prev.isNull() | (prev != F.col(index) - 1),
                                            F.col(index)))
    run_start = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (starts.withColumn(out, (F.col(index) - run_start + 1).cast("int"))
                  .drop("_start"))
