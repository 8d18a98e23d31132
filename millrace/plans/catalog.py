"""Data set catalogue jobs: table registration, data dictionary, storage profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import read_tables, sql_code, written_table
from millrace.operators.lineage import lineage_closure
from millrace.session import dataset_database, prepare
from millrace.sources.catalog import crawl_register, data_dictionary, external_table
from millrace.tables import SCHEMAS, TABLE_NAMES, column_types, read_table, table_path

# Layout key of each profiled table: the column its files are spread by.
LAYOUT_KEYS = {"video_crawls": "mid", "channel_crawls": "mid",
               "catalog_sales": "cs_warehouse_sk", "wlm_queries": "service_class",
               "metric_points": "cluster_id", "query_log": "userid"}


def register_dataset(spark: SparkSession, root: str, database: str,
                     names: Sequence[str] = TABLE_NAMES) -> list[str]:
    """Register the data set tables in ``database`` over their files (declared types)."""
    return [external_table(spark, n, SCHEMAS[n], table_path(root, n), database=database)
            for n in names]


def _profile_one(name: str, df: DataFrame, key: str | None) -> DataFrame:
    """One scan: per layout-key value partial counts, then one row for the table."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    grouping = [key] if key else []
    per_key = df.groupBy(*grouping).agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.count(F.lit(1)) - F.count(c)).alias(f"_null{i}") for i, c in enumerate(df.columns)],
        *[F.max(F.length(c)).alias(f"_len{i}") for i, c in enumerate(strings)])
    nulls = [F.sum(f"_null{i}") for i in range(len(df.columns))]
    total_nulls = nulls[0]
    for n in nulls[1:]:
        total_nulls = total_nulls + n
    lengths = [F.max(f"_len{i}") for i in range(len(strings))]
    if not lengths:
        longest = F.lit(None).cast("int")
    elif len(lengths) == 1:
        longest = lengths[0]
    else:
        longest = F.greatest(*lengths)
    skew = (F.max("n") / F.min("n")).cast("double") if key else F.lit(None).cast("double")
    out = per_key.agg(F.sum("n").cast("bigint").alias("rows"), longest.cast("int").alias("max_varchar"),
                      total_nulls.alias("null_cells"), skew.alias("skew_rows"))
    cells = F.col("rows") * F.lit(len(df.columns))
    return out.select(F.lit(name).alias("table_name"), "rows", "max_varchar",
                      F.when(cells > 0, F.col("null_cells") / cells * 100.0).alias("null_cells_pct"),
                      "skew_rows")


def table_profile(tables: Mapping[str, DataFrame], layout_keys: Mapping[str, str],
                  exclude: Sequence[str] = ()) -> DataFrame:
    """Storage profile per table: rows, share of all rows, null share, longest
    string and row skew of the layout key.  One small aggregate per table."""
    parts = [_profile_one(n, df, layout_keys.get(n)) for n, df in tables.items()
             if n not in exclude]
    if not parts:
        raise ValueError("every table is excluded")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per table: the global window covers only that many rows.
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy()) * 100.0
    return out.select("table_name", "rows", share.cast("double").alias("pct_of_total"),
                      "max_varchar", "null_cells_pct", "skew_rows")


# ---------------------------------------------------------------- runners

def run_data_dictionary(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Register the twelve tables in one database and list their columns."""
    prepare(spark)
    db = dataset_database(spark, root, "catalog", work)
    register_dataset(spark, root, db)
    return data_dictionary(spark, db)


def run_table_profile(spark: SparkSession, root: str, exclude: Sequence[str] = ()) -> DataFrame:
    prepare(spark)
    tables = {n: read_table(spark, root, n) for n in LAYOUT_KEYS}
    return table_profile(tables, LAYOUT_KEYS, exclude)


def run_dataset_crawl_register(spark: SparkSession, root: str, exclude=("**json**",),
                               prefix: str = "raw_", work: str | None = None) -> DataFrame:
    """Scan the data set folder and register or update one table per dataset."""
    prepare(spark)
    db = dataset_database(spark, root, "crawl", work)
    return crawl_register(spark, root, db, prefix=prefix, exclude=exclude)


def _profile_sql() -> str:
    """Independent SQL of the profile, spelled out per table from the declared columns."""
    parts = []
    for name, key in LAYOUT_KEYS.items():
        cols = column_types(name)
        strings = [c for c, t in cols if t == "string"]
        if not strings:
            longest = "NULL"
        elif len(strings) == 1:
            longest = f"max(length({strings[0]}))"
        else:
            longest = f"greatest({', '.join(f'max(length({c}))' for c in strings)})"
        nulls = " + ".join(f"(count(*) - count({c}))" for c, _ in cols)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows, {longest} AS max_varchar, "
            f"({nulls}) * 100.0 / (count(*) * {len(cols)}) AS null_cells_pct, "
            f"(SELECT max(n) / min(n) FROM (SELECT count(*) AS n FROM {name} GROUP BY {key})) "
            f"AS skew_rows FROM {name}")
    union = " UNION ALL ".join(parts)
    return (f"WITH p AS ({union}) "
            "SELECT table_name, rows::BIGINT AS rows, rows * 100.0 / sum(rows) OVER () AS pct_of_total, "
            "max_varchar::INTEGER AS max_varchar, null_cells_pct, skew_rows::DOUBLE AS skew_rows FROM p")


TABLE_PROFILE_SQL = _profile_sql()


def statement_lineage_edges(log: DataFrame, text: str = "substring") -> DataFrame:
    """Direct table-to-table edges written by the statements of a log.

    A statement that writes a table (INSERT ..., CREATE TABLE ...) gives one edge
    from each table it reads to the table it writes.  One row per edge with the
    number of statements, distinct users and the first and last start time.
    Comments are ignored; statements that only read give no edge.
    """
    code = sql_code(text)
    writes = (log.select(written_table(code).alias("dst"), read_tables(code).alias("srcs"),
                         "userid", "starttime")
                 .filter(F.col("dst").isNotNull()))
    return (writes.select(F.explode("srcs").alias("src"), "dst", "userid", "starttime")
                  .groupBy("src", "dst").agg(
                      F.count(F.lit(1)).alias("statements"),
                      F.count_distinct("userid").alias("users"),
                      F.min("starttime").cast("timestamp").alias("first_seen"),
                      F.max("starttime").cast("timestamp").alias("last_seen")))


def statement_lineage_closure(log: DataFrame, text: str = "substring",
                              work: str | None = None) -> DataFrame:
    """Every (src, dst) table pair joined by a chain of writes in the log, with the
    length of the shortest chain."""
    return lineage_closure(statement_lineage_edges(log, text), work=work)


def run_statement_lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return statement_lineage_edges(read_table(spark, root, "query_log"))


def run_statement_lineage_closure(spark: SparkSession, root: str,
                                  work: str | None = None) -> DataFrame:
    prepare(spark)
    return statement_lineage_closure(read_table(spark, root, "query_log"), work=work)


# Statement text without comments, in lower case with white space collapsed.
_CODE_SQL = r"""trim(regexp_replace(lower(regexp_replace(regexp_replace(substring,
    '/\*.*?\*/', ' ', 'gs'), '--[^\n]*', ' ', 'g')), '[ \t\n\r\f\v]+', ' ', 'g'))"""

_WRITES_SQL = r"""
WITH c AS (SELECT userid, starttime, """ + _CODE_SQL + r""" AS code FROM query_log),
b AS (SELECT userid, starttime, code,
             regexp_replace(code, '(?:extract|substring|trim|overlay) ?\([^()]*\)|\bdistinct from ', ' ', 'g') AS body
      FROM c),
w AS (SELECT userid, starttime, body,
             replace(regexp_extract(code, '^(?:insert (?:into|overwrite)(?: table)?|create (?:or replace )?(?:temp(?:orary)? )?table(?: if not exists)?) ([a-z0-9_$."]+)', 1), '"', '') AS dst,
             regexp_extract(body, '^(?:insert (?:into|overwrite)(?: table)?|create (?:or replace )?(?:temp(?:orary)? )?table(?: if not exists)?) ([a-z0-9_$."]+) like ([a-z0-9_$."]+)', 2) AS model
      FROM b),
r AS (SELECT userid, starttime, dst,
             list_distinct(list_transform(
                 list_concat(list_transform(flatten(list_transform(
                         regexp_extract_all(body, '\b(?:from|join) ([a-z0-9_$."]+(?:(?: as)?(?: [a-z0-9_$]+)? ?, ?[a-z0-9_$."]+)*)', 1),
                         lambda part: string_split_regex(part, ' ?, ?'))),
                         lambda name: regexp_extract(name, '^[a-z0-9_$."]+')),
                             CASE WHEN model <> '' THEN [model] ELSE [] END),
                 lambda n: replace(n, '"', ''))) AS srcs,
             list_transform(regexp_extract_all(body,
                 '(?:\bwith (?:recursive )?|\) ?, ?)([a-z0-9_$"]+) ?(?:\([^()]*\) ?)?as ?\(', 1),
                 lambda n: replace(n, '"', '')) AS own
      FROM w WHERE dst <> ''),
e AS (SELECT unnest(list_filter(srcs, lambda s: NOT list_contains(own, s))) AS src, dst, userid,
             starttime FROM r)
"""

STATEMENT_LINEAGE_EDGES_SQL = _WRITES_SQL + """
SELECT src, dst, count(*)::BIGINT AS statements, count(DISTINCT userid)::BIGINT AS users,
       min(starttime) AS first_seen, max(starttime) AS last_seen
FROM e GROUP BY src, dst
"""

STATEMENT_LINEAGE_CLOSURE_SQL = "WITH RECURSIVE " + _WRITES_SQL.strip()[len("WITH "):] + """,
d AS (SELECT DISTINCT src, dst FROM e),
walk(src, dst, depth) AS (
    SELECT src, dst, 1 FROM d
    UNION
    SELECT w.src, d.dst, w.depth + 1 FROM walk w JOIN d ON w.dst = d.src
    WHERE w.depth < (SELECT count(*) FROM d))
SELECT src, dst, min(depth)::INT AS depth FROM walk GROUP BY src, dst
"""
