"""Catalog sources: external tables, dataset registration, data dictionary."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def external_table(spark: SparkSession, name: str, schema: str, location: str,
                   database: str | None = None, database_location: str | None = None,
                   fmt: str = "parquet", partitioned_by: Sequence[str] = ()) -> str:
    """Declare a table over existing files; dropping it leaves the files in place."""
    full = name
    if database:
        create_database(spark, database, database_location)
        full = f"{database}.{name}"
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({schema}) USING {fmt}{parts} "
              f"LOCATION '{location}'")
    if partitioned_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")
    return full


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """Every table of ``database`` with its columns, types and partition columns.

    This reads catalog metadata only (a few rows per table), never table data.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        full = f"{database}.{t.name}"
        parts = _partition_columns(spark, full)
        # The resolved schema lists data columns, then partition columns, as
        # listColumns does, at a fraction of the catalog round trips.
        for pos, f in enumerate(spark.table(full).schema.fields, start=1):
            rows.append((t.name, f.name, pos, f.dataType.simpleString().lower(),
                         bool(f.nullable), f.name in parts))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()), T.StructField("is_partition", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def _partition_columns(spark: SparkSession, table: str) -> set[str]:
    """Partition column names of ``table``: the rows DESCRIBE TABLE lists after
    its partition information header."""
    names: set[str] = set()
    in_partitions = False
    for r in spark.sql(f"DESCRIBE TABLE {table}").collect():
        if r.col_name == "# Partition Information":
            in_partitions = True
        elif in_partitions and r.col_name and not r.col_name.startswith("#"):
            names.add(r.col_name)
    return names


#: Ending of a data file's name, which tells its format; compressed files have one more.
ENDING = r"\.(csv|json|parquet)(\.[a-z0-9]+)?$"
#: How files of a format are read. Text formats have no stored schema, so all of it is read for one.
READ_OPTIONS = {"csv": {"header": "true"}, "json": {}, "parquet": {}}
INFER_OPTIONS = {"csv": {"inferSchema": "true"}, "json": {}, "parquet": {"mergeSchema": "true"}}


def _excluded(patterns: Sequence[str] | Mapping[str, Sequence[str]]) -> Column:
    """Whether a file matches a pattern that applies to its data set."""
    def matches(listed: Sequence[str]) -> Column:
        found = F.lit(False)
        for pattern in listed:
            found |= F.col("rel").like(re.sub(r"\*+", "%", re.sub(r"([%_\\])", r"\\\1", pattern)))
        return found

    if not isinstance(patterns, Mapping):
        return matches(patterns)
    found = F.lit(False)
    for dataset, own in patterns.items():
        found |= (F.col("dataset") == dataset) & matches(own)
    return found


def list_datasets(spark: SparkSession, path: str,
                  exclude: Sequence[str] | Mapping[str, Sequence[str]] = ()) -> DataFrame:
    """Datasets under ``path``: one row per top-level entry (file or folder) that has data files left.

    files counts them, endings are those of their names, and partitions the columns that their
    folders name. Files that match an exclusion (``*`` for any text, from ``path`` on) don't
    count; skipped_endings are theirs. A mapping gives exclusions for single data sets.

    Listing uses the binary file reader with only its path column, so file
    contents are never read; the per-dataset grouping runs in Spark.
    """
    base = path.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .load(base).select("path"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base) + "/", "")
    listed = (files.withColumn("rel", rel).withColumn("dataset", F.split("rel", "/").getItem(0))
                   .withColumn("skipped", _excluded(exclude))
                   .withColumn("ending", F.regexp_extract("rel", ENDING, 1))
                   .withColumn("partitions", F.regexp_extract_all("rel", F.lit("/([^/=]+)=[^/]*(?=/)"), F.lit(1))))
    kept = ~F.col("skipped")
    return (listed.groupBy("dataset").agg(
                F.count_if(kept).alias("files"), F.max(F.when(kept, F.col("partitions"))).alias("partitions"),
                F.collect_set(F.when(kept, F.col("ending"))).alias("endings"),
                F.collect_set(F.when(F.col("skipped"), F.col("ending"))).alias("skipped_endings"))
            .filter("files > 0"))


def _escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


#: Marks the tables that a crawl has made with the folder they were found in.
CRAWL_PROPERTY = "millrace.crawled_from"


def _crawled_from(spark: SparkSession, table: str) -> str | None:
    for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if r.key == CRAWL_PROPERTY:
            return r.value
    return None


def _read_as(spark: SparkSession, table: str) -> tuple[str, dict[str, str]]:
    """(format, filter of file names) with which a table reads its files."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    glob = re.search(r"pathGlobFilter=([^,\]]*)", facts.get("Storage Properties") or "")
    return (facts.get("Provider") or "").lower(), {"pathGlobFilter": glob[1]} if glob else {}


def _table_name(prefix: str, dataset: str) -> str:
    """The data set's name without its ending, with ``_`` for what a table name can't have."""
    return re.sub(r"[^0-9A-Za-z_]", "_", prefix + dataset.split(".")[0])


def _format(listed: Row) -> tuple[str, dict[str, str]]:
    """(format, options that let a reader skip the excluded files) of a listed data set."""
    if len(listed.endings) > 1:
        raise ValueError(f"{listed.dataset} holds files of several formats: {sorted(listed.endings)}")
    fmt = listed.endings[0]
    if fmt and fmt in listed.skipped_endings:
        raise ValueError(f"excluded files of {listed.dataset} can't be told from others by their ending")
    return fmt or "parquet", {"pathGlobFilter": f"*.{fmt}*"} if listed.skipped_endings else {}


def crawl_register(spark: SparkSession, path: str, database: str, prefix: str = "",
                   exclude: Sequence[str] | Mapping[str, Sequence[str]] = (),
                   database_location: str | None = None) -> DataFrame:
    """Register or update one table per dataset found under ``path``.

    The format of each dataset (Parquet, CSV with a header, or JSON lines) follows from its
    files' names. New datasets become tables over their files; for known ones, columns that
    appeared in the data are added; tables of earlier crawls of this folder whose data
    is gone are dropped. Other tables are never touched. Folders named ``column=value``
    become partitions. Excluded files inside a dataset are neither looked at nor read by
    queries of its table; they must differ from the others in their ending.
    Returns (table_name, location, action, columns).  Only the dataset list (one
    row per dataset) reaches the Spark driver.
    """
    create_database(spark, database, database_location)
    listed = {r.dataset: r for r in list_datasets(spark, path, exclude).collect()}
    found, base = list(listed), path.rstrip("/")
    actions = []
    for ds in sorted(found):
        loc = f"{path.rstrip('/')}/{ds}"
        name = _table_name(prefix, ds)
        full = f"{database}.`{name}`"
        partitions = listed[ds].partitions
        fmt, skipping = _format(listed[ds])
        options = READ_OPTIONS[fmt] | skipping
        # Merge the schemas of all files (footers are read in one distributed
        # job): a column added by newer files must show up whichever file is
        # listed first.
        inferred = spark.read.format(fmt).options(**options, **INFER_OPTIONS[fmt]).load(loc).schema
        if spark.catalog.tableExists(full) and _crawled_from(spark, full) == base \
                and _read_as(spark, full) != (fmt, skipping):
            spark.sql(f"DROP TABLE {full}")
        if not spark.catalog.tableExists(full):
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inferred.fields)
            parts = ", ".join(f"`{c}`" for c in partitions)
            given = ", ".join(f"'{k}' = '{v}'" for k, v in options.items())
            spark.sql(f"CREATE TABLE {full} ({ddl}) USING {fmt}"
                      + (f" OPTIONS ({given})" if given else "")
                      + (f" PARTITIONED BY ({parts})" if parts else "")
                      + f" LOCATION '{loc}' TBLPROPERTIES ('{CRAWL_PROPERTY}' = '{base}')")
            if parts:
                spark.sql(f"MSCK REPAIR TABLE {full}")
            actions.append((name, loc, "created", len(inferred.fields)))
            continue
        # The resolved table schema holds the same names as listColumns at a
        # fraction of the catalog round trips.
        known = set(spark.table(full).columns)
        added = [f for f in inferred.fields if f.name not in known]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")
        if partitions and _crawled_from(spark, full) == base:
            spark.sql(f"MSCK REPAIR TABLE {full}")
        spark.catalog.refreshTable(full)
        actions.append((name, loc, "updated" if added else "unchanged", len(inferred.fields)))
    keep = {_table_name(prefix, ds).lower() for ds in found}
    for t in spark.catalog.listTables(database):
        if t.tableType == "TEMPORARY" or t.name in keep or not t.name.startswith(prefix.lower()):
            continue
        if _crawled_from(spark, f"{database}.`{t.name}`") == base:
            spark.sql(f"DROP TABLE IF EXISTS {database}.`{t.name}`")
            actions.append((t.name, None, "dropped", 0))
    return spark.createDataFrame(
        actions, "table_name string, location string, action string, columns int")
