"""Checks on catalog sales before they are loaded into reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.sales import report_database
from millrace.session import job_dir, prepare
from millrace.sinks.tables import cleanup
from millrace.sources.catalog import external_table
from millrace.tables import SCHEMAS, read_table

#: Columns that all lines of an order share, so that a missing value can be taken from the others.
ORDER_COLUMNS = ("cs_sold_date_sk", "cs_warehouse_sk")


def complete_orders(sales: DataFrame) -> DataFrame:
    """Distinct lines, with missing order data taken from the order's other lines if these agree.

    Only orders that can be completed are joined, one row each.
    """
    def agreed(column: str) -> Column:
        return F.when(F.count_if(F.col(column).isNull()) > 0,
                      F.when(F.min(column) == F.max(column), F.min(column))).alias(f"_{column}")

    found = sales.groupBy("cs_order_number").agg(*[agreed(c) for c in ORDER_COLUMNS]).where(
        F.coalesce(*[f"_{c}" for c in ORDER_COLUMNS]).isNotNull())
    return sales.distinct().join(found, "cs_order_number", "left").select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in ORDER_COLUMNS else F.col(c) for c in sales.columns])


def check_sales(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Completed lines with ``reason``: why a report can't use the line, empty if it can."""
    days = dates.select(F.col("d_date_sk").alias("_day")).distinct()
    lines = complete_orders(sales)
    day = F.col("cs_sold_date_sk")
    return lines.join(days, day == F.col("_day"), "left").withColumn("reason", F.concat_ws(
        ", ", F.when(day.isNull(), "no sale date"), F.when(day.isNotNull() & F.col("_day").isNull(), "unknown sale date"),
        F.when(F.col("cs_quantity").isNull(), "no quantity"), F.when(F.col("cs_sales_price").isNull(), "no price"))
    ).drop("_day")


CHECKED_SALES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM catalog_sales),
o AS (SELECT cs_order_number AS o, CASE WHEN count(DISTINCT cs_sold_date_sk) = 1 THEN any_value(cs_sold_date_sk) END AS d,
             CASE WHEN count(DISTINCT cs_warehouse_sk) = 1 THEN any_value(cs_warehouse_sk) END AS w
      FROM catalog_sales GROUP BY 1),
c AS (SELECT s.* REPLACE (coalesce(cs_sold_date_sk, d) AS cs_sold_date_sk, coalesce(cs_warehouse_sk, w) AS cs_warehouse_sk)
      FROM s JOIN o ON o.o = s.cs_order_number)
SELECT * FROM c WHERE cs_sold_date_sk IN (SELECT d_date_sk FROM date_dim)
  AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
"""


def write_checked_sales(spark: SparkSession, checked: DataFrame, database: str, path: str) -> tuple[str, str]:
    """Write usable and unusable lines in one pass; returns the tables over them.

    ``catalog_sales_checked`` has the columns of catalog sales, ``catalog_sales_quarantine`` the reason
    besides. Both are moved to the new files; files of earlier runs stay as they are.
    """
    checked.withColumn("part", F.when(F.col("reason") == "", "usable").otherwise("quarantine")).write.partitionBy(
        "part").parquet(path)
    schema = SCHEMAS["catalog_sales"]
    tables = {"catalog_sales_checked": (schema, "usable"),
              "catalog_sales_quarantine": (f"{schema}, reason string", "quarantine")}
    cleanup(spark, [f"{database}.{name}" for name in tables])
    usable, quarantine = (external_table(spark, name, columns, f"{path}/part={part}", database)
                          for name, (columns, part) in tables.items())
    return usable, quarantine


def run_catalog_sales_check(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Check all sales lines, write both tables, and return the usable lines."""
    prepare(spark)
    checked = check_sales(read_table(spark, root, "catalog_sales"), read_table(spark, root, "date_dim"))
    usable, _ = write_checked_sales(spark, checked, report_database(spark, root, work),
                                    job_dir(spark, "sales_check", work))
    return spark.table(usable)
