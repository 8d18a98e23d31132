"""Compare a Spark result with independent SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from millrace.tables import JOB_SCHEMAS, TABLE_NAMES


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_NAMES, *JOB_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if type(v).__name__ in ("int64", "int32"):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    rows = [tuple(r) for r in sdf.collect()]
    return pd.DataFrame(rows, columns=sdf.columns, dtype=object)


def assert_same(sdf, root: str, sql: str) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    got = spark_rows(sdf)
    want = duck(root, sql)
    cols = list(sdf.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
    return len(g)
