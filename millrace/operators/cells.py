"""Sparse wide-column cells: (row, family, qualifier, value, written_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_cells(cells: DataFrame, row: str = "row", family: str = "family",
                 qualifier: str = "qualifier", value: str = "value",
                 written_at: str = "written_at") -> DataFrame:
    """Latest value of every (row, family, qualifier): greatest written_at, ties by
    greatest value.  Partial aggregation keeps hot rows cheap."""
    best = F.max(F.struct(F.col(written_at).alias("w"), F.col(value).alias("v")))
    return (cells.groupBy(row, family, qualifier).agg(best.alias("_c"))
                 .select(row, family, qualifier, F.col("_c.v").alias(value),
                         F.col("_c.w").alias(written_at)))


def cells_to_map(latest: DataFrame, row: str = "row", qualifier: str = "qualifier",
                 value: str = "value", out: str = "cells") -> DataFrame:
    """One row per row key with a map qualifier -> value of its latest cells.

    Qualifiers never written for a row are absent from its map.  The map size is
    bounded by the number of distinct qualifiers of a row, not by the data size.
    """
    entries = F.collect_list(F.struct(F.col(qualifier).alias("k"), F.col(value).alias("v")))
    return latest.groupBy(row).agg(F.map_from_entries(entries).alias(out))
