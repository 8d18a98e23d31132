"""Latest / earliest row per key and top-k per key.

Latest-per-key is an aggregation (``max_by`` over an ordering struct), not a window:
the partial aggregate runs before the shuffle, so a key holding a third of all rows
is reduced to one row per map task before it moves.  Struct comparison orders
fields left to right with nulls lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = str | Column


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
          columns: Sequence[str] | None, fn, extra: Sequence[Column] = ()) -> DataFrame:
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    # Rows tied on ``order`` are told apart by the picked columns themselves, in
    # their listed order, so the choice never depends on task scheduling.
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    tie = [F.col(c) for c in columns if _orderable(types[c])]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order) + tie)])
    picked = fn(F.struct(*[F.col(c) for c in columns]), ordering).alias("_row")
    out = df.groupBy(*keys).agg(picked, *extra)
    extra_names = out.columns[len(keys) + 1:]
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns], *extra_names)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                   columns: Sequence[str] | None = None,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (nulls lowest).

    ``order`` lists the ordering columns, most significant first; negate a numeric
    column to prefer its smallest value.  Rows tied on the whole tuple are told
    apart by the greatest values of ``columns`` in their listed order.
    ``extra`` aggregates (aliased) are computed in the same aggregation.
    """
    return _pick(df, keys, order, columns, F.max_by, extra)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is least (nulls lowest);
    remaining ties go to the least values of ``columns`` in their listed order."""
    return _pick(df, keys, order, columns, F.min_by)


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per key by ``order`` (use ``F.desc`` for descending).

    ``row_number() <= k`` plans as a partial WindowGroupLimit before the shuffle,
    so at most k rows per key leave each map task even for a very hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))
