"""Attach a one-row aggregate (a total) to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Add every column of a global aggregate (one row, no grouping keys) to ``df``.

    Each column becomes a scalar subquery: Spark computes it once and uses the
    value as a constant, so there is no join, and nothing grows with the data.
    """
    for name in scalar.columns:
        df = df.withColumn(name, scalar.select(name).scalar())
    return df
