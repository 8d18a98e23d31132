"""Catalog table sinks: CTAS, positional insert of new keys, report tables, drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def ctas(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create (or replace) ``table`` from a query; every column must be named."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def project_ctas(df: DataFrame, columns: Sequence[str], table: str,
                 path: str | None = None) -> DataFrame:
    """A table holding the named columns of ``df``, replaced on every run."""
    return ctas(df.select(*columns), table, path)


def create_report_table(spark: SparkSession, name: str, schema: str,
                        location: str | None = None) -> None:
    """Create the table if it does not exist yet (types as declared)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{where}")


def insert_new_keys(df: DataFrame, table: str, keys: Sequence[str],
                    sort_keys: Sequence[str] = ()) -> None:
    """Insert only rows whose ``keys`` are not in ``table`` yet (positional insert).

    Re-running with the same input inserts nothing.  The distinct keys of the
    table are small for a report keyed by period, and Catalyst broadcasts them
    only when their measured size is under the broadcast threshold.
    """
    spark = df.sparkSession
    present = spark.table(table).select(*keys).distinct()
    new = df.join(present, list(keys), "left_anti").select(*df.columns)
    if sort_keys:
        new = new.repartition(*keys).sortWithinPartitions(*sort_keys)
    new.write.insertInto(table)


def cleanup(spark: SparkSession, tables: Sequence[str]) -> list[str]:
    """Drop the given tables if they exist; returns what remains of them."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    return [t for t in tables if spark.catalog.tableExists(t)]

