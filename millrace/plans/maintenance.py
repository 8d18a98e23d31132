"""Upkeep of stored tables: rows out of sort order, and tables older than their sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.lineage import steps_from
from millrace.session import job_dir, prepare
from millrace.tables import read_table, table_path

# The column by which queries select ranges of each table.
SORT_KEYS = {"video_crawls": "crawl_date", "channel_crawls": "crawl_date",
             "catalog_sales": "cs_sold_date_sk", "wlm_queries": "service_class_start_time",
             "query_log": "starttime", "metric_points": "ts"}
#: Rows of a file that are compared in one task.
BLOCK_ROWS = 1_000_000


def unsorted_rows(table: DataFrame, key: str) -> DataFrame:
    """One row: tbl_rows and unsorted_rows, those stored behind a greater key in their file.

    ``table`` must be a plain scan of Parquet files, whose metadata gives each row's place. Files
    are compared in blocks, and blocks with the greatest key of the blocks before, so one
    large file is spread over many tasks. Null is the smallest key.
    """
    rows = table.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
                        F.col(key).alias("key")).withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("file", "block").agg(F.max("key").alias("top")).select(
        "file", "block", F.max("top").over(earlier).alias("before"))
    above = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("above", F.max("key").over(above)).join(tops, ["file", "block"])
    top = F.greatest("above", "before")
    return seen.agg(F.count(F.lit(1)).alias("tbl_rows"), F.count_if(
        top.isNotNull() & (F.col("key").isNull() | (top > F.col("key")))).alias("unsorted_rows"))


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: the bytes of all data files under ``path``, which are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))


def write_sorted(table: DataFrame, key: str, path: str) -> None:
    """Write a copy of a Parquet scan whose files follow each other in the order of ``key``.

    Rows of one key are spread by their old place, so a frequent key fills several files
    instead of one task.
    """
    spread = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    (table.select("*", spread.alias("_spread")).repartitionByRange(key, "_spread")
          .sortWithinPartitions(key).drop("_spread").write.parquet(path))


def _fingerprint(table: DataFrame) -> list:
    """Number of rows and two sums over their hashes; equal for equal rows in any order."""
    columns = [F.to_json(F.col(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name)
               for f in table.schema.fields]
    row = F.xxhash64(*columns)
    return list(table.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first())


def check_sorted_copy(table: DataFrame, copy: DataFrame, key: str) -> None:
    """Raise an error unless ``copy`` has the rows of ``table``, sorted in and across files."""
    if _fingerprint(table) != _fingerprint(copy):
        raise RuntimeError("the sorted copy has other rows than the table")
    files = copy.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("low"), F.max(key).alias("high"))
    # One row per file reaches this window.
    before = Window.orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = files.select("low", F.max("high").over(before).alias("top")).where("top > low")
    if unsorted_rows(copy, key).first()["unsorted_rows"] or overlaps.take(1):
        raise RuntimeError("the copy is not sorted")


def sort_maintenance(spark: SparkSession, root: str, out: str,
                     sort_keys: dict[str, str] = SORT_KEYS) -> DataFrame:
    """Size and unsorted share of each table; those with unsorted rows get a sorted copy in ``out``."""
    parts = [unsorted_rows(read_table(spark, root, name), key).crossJoin(stored_bytes(spark, table_path(root, name)))
             .select(F.lit(name).alias("table_name"), F.lit(key).alias("sortkey1"), "*")
             for name, key in sort_keys.items()]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    rows = report.collect()
    for r in rows:
        if r.unsorted_rows:
            table, path = read_table(spark, root, r.table_name), f"{out.rstrip('/')}/{r.table_name}"
            write_sorted(table, r.sortkey1, path)
            check_sorted_copy(table, spark.read.schema(table.schema).parquet(path), r.sortkey1)
    return spark.createDataFrame(
        [(r.table_name, r.sortkey1, r.tbl_rows, r.unsorted_rows, r.unsorted_rows / max(r.tbl_rows, 1),
          r.bytes / 1048576, r.unsorted_rows > 0) for r in rows],
        "table_name string, sortkey1 string, tbl_rows bigint, unsorted_rows bigint, unsorted double, "
        "mbytes double, rewritten boolean")


def _later(source: Column, own: Column) -> Column:
    return F.count_if(F.coalesce(source > own, F.lit(False)))


def stale_tables(writes: DataFrame, work: str | None = None) -> DataFrame:
    """Tables of which a source, or a source further up, was written later than they were.

    ``writes`` has a row for each source table that a run has read. distance is 0 for
    tables with newer sources of their own, else the number of stale tables up to such a one.
    """
    written = writes.groupBy(F.col("target_table").alias("table_name")).agg(
        F.max("written_at").alias("last_written_at"))
    edges = writes.where("source_table <> target_table").select(
        F.col("source_table").alias("src"), F.col("target_table").alias("dst")).distinct()
    sources = written.select(F.col("table_name").alias("src"), F.col("last_written_at").alias("source_at"))
    newer = edges.join(written, F.col("dst") == F.col("table_name")).join(sources, "src", "left").groupBy(
        "table_name", "last_written_at").agg(_later(F.col("source_at"), F.col("last_written_at")).alias("newer_sources"))
    spread = steps_from(edges, newer.where("newer_sources > 0").select(F.col("table_name").alias("node")), work)
    return newer.join(spread, F.col("table_name") == F.col("node")).select(
        "table_name", "last_written_at", "newer_sources", F.col("steps").alias("distance"))


STALE_TABLES_SQL = """
WITH RECURSIVE w AS (SELECT target_table AS t, max(written_at) AS at FROM table_writes GROUP BY 1),
e AS (SELECT DISTINCT source_table AS s, target_table AS t FROM table_writes WHERE source_table <> target_table),
n AS (SELECT e.t, own.at, count(*) FILTER (WHERE src.at > own.at) AS newer
      FROM e JOIN w AS own ON own.t = e.t LEFT JOIN w AS src ON src.t = e.s GROUP BY 1, 2),
walk(t, d) AS (SELECT t, 0 FROM n WHERE newer > 0
               UNION
               SELECT e.t, d + 1 FROM walk JOIN e ON e.s = walk.t WHERE d < (SELECT count(*) FROM w))
SELECT n.t AS table_name, n.at AS last_written_at, n.newer::BIGINT AS newer_sources, min(d)::INTEGER AS distance
FROM n JOIN walk ON walk.t = n.t GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- runners

def run_sort_maintenance(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    prepare(spark)
    return sort_maintenance(spark, root, job_dir(spark, "sorted", work))


def run_stale_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    prepare(spark)
    return stale_tables(read_table(spark, root, "table_writes"), work)
