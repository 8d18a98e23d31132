"""Category lists kept as arrays of single-key maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_pivot(df: DataFrame, tag_col: str, categories: Mapping[str, str],
              prefix: str = "tag:") -> DataFrame:
    """One column per category: the largest count listed under that exact name.

    Works inside each row on the array (no explode, no shuffle); rows without
    tags, or without a category, keep a null there, so no channel is lost.
    """
    def count_of(name: str):
        return lambda m: m[F.lit(name)]

    out = df
    for name, label in categories.items():
        counts = F.transform(F.col(tag_col), count_of(name))
        out = out.withColumn(f"{prefix}{label}", F.array_max(counts))
    return out


def tag_list(entries: Column) -> Column:
    """Array of structs (name, count) to an array of single-key maps."""
    return F.transform(entries, lambda e: F.create_map(e["name"], e["count"]))
