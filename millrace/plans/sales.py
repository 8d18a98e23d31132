"""Catalog sales and store returns: quarterly revenue report, return statistics,
warehouse rollup, projections, exports and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import dataset_database, job_dir, prepare
from millrace.sinks.files import csv_export
from millrace.sinks.tables import cleanup, create_report_table, ctas, insert_new_keys, project_ctas
from millrace.tables import SCHEMAS, read_table, table_path

REPORT_SCHEMA = "quarter string, warehouse_num int, revenue decimal(38,2), item_quantity bigint"
PROJECTION_COLUMNS = ("cs_order_number", "cs_item_sk", "cs_sold_date_sk", "cs_warehouse_sk",
                      "cs_quantity", "cs_sales_price", "cs_net_paid", "cs_net_profit_double")


def quarter_revenue(sales: DataFrame, dates: DataFrame, after: str = "2000Q1") -> DataFrame:
    """Revenue and quantity per (quarter, warehouse) for quarters after ``after``.

    Money is summed as decimals (prices are cents) and rounded half up to cents,
    so the result does not depend on the order of addition.  The date dimension
    is joined by key; Catalyst broadcasts it while its size is under the
    broadcast threshold and shuffles otherwise.
    """
    d = dates.select("d_date_sk", "d_quarter_name").filter(F.col("d_quarter_name") > after)
    j = sales.join(d, sales["cs_sold_date_sk"] == d["d_date_sk"])
    amount = (F.col("cs_sales_price").cast("decimal(17,4)")
              * F.col("cs_quantity").cast("decimal(20,0)"))
    return (j.groupBy(F.col("d_quarter_name").alias("quarter"),
                      F.col("cs_warehouse_sk").cast("int").alias("warehouse_num"))
             .agg(F.round(F.sum(amount), 2).cast("decimal(38,2)").alias("revenue"),
                  F.sum("cs_quantity").cast("bigint").alias("item_quantity")))


QUARTER_REVENUE_SQL = """
SELECT d_quarter_name AS quarter, CAST(cs_warehouse_sk AS INTEGER) AS warehouse_num,
       CAST(round(sum(CAST(cs_sales_price AS DECIMAL(17,4)) * CAST(cs_quantity AS DECIMAL(18,0))), 2) AS DECIMAL(38,2)) AS revenue,
       sum(cs_quantity)::BIGINT AS item_quantity
FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk
WHERE d_quarter_name > '2000Q1'
GROUP BY quarter, warehouse_num
"""


def return_stats(returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct returning customers and net loss per (month, year, store)."""
    d = dates.select("d_date_sk", "d_moy", "d_year")
    j = returns.join(d, returns["sr_returned_date_sk"] == d["d_date_sk"])
    return j.groupBy("d_moy", "d_year", "sr_store_sk").agg(
        F.count_distinct("sr_customer_sk").alias("cust_cnt"),
        F.sum("sr_net_loss").cast("decimal(17,2)").alias("net_loss"))


STORE_RETURN_STATS_SQL = """
SELECT d_moy, d_year, sr_store_sk, count(DISTINCT sr_customer_sk)::BIGINT AS cust_cnt,
       CAST(sum(sr_net_loss) AS DECIMAL(17,2)) AS net_loss
FROM store_returns JOIN date_dim ON sr_returned_date_sk = d_date_sk
GROUP BY d_moy, d_year, sr_store_sk
"""


def warehouse_rollup(sales: DataFrame) -> DataFrame:
    """Totals and extremes per warehouse (null warehouse is its own group).

    The hot warehouse is combined map-side by the partial aggregate.
    """
    return sales.groupBy("cs_warehouse_sk").agg(
        F.sum("cs_quantity").cast("bigint").alias("total_quantity"),
        F.sum("cs_sales_price").alias("total_sales_price"),
        F.min("cs_net_profit_double").alias("min_net_profit"),
        F.max("cs_wholesale_cost").alias("max_wholesale_cost"))


WAREHOUSE_ROLLUP_SQL = """
SELECT cs_warehouse_sk, sum(cs_quantity)::BIGINT AS total_quantity,
       sum(cs_sales_price) AS total_sales_price, min(cs_net_profit_double) AS min_net_profit,
       max(cs_wholesale_cost) AS max_wholesale_cost
FROM catalog_sales GROUP BY cs_warehouse_sk
"""


def quarterly_return_rate(sales: DataFrame, returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Per quarter: catalog quantity sold, store quantity returned, their ratio."""
    d = dates.select("d_date_sk", "d_quarter_name")
    sold = (sales.join(d, sales["cs_sold_date_sk"] == d["d_date_sk"])
                 .groupBy(F.col("d_quarter_name").alias("quarter"))
                 .agg(F.sum("cs_quantity").alias("sold")))
    back = (returns.join(d, returns["sr_returned_date_sk"] == d["d_date_sk"])
                   .groupBy(F.col("d_quarter_name").alias("quarter"))
                   .agg(F.sum("sr_return_quantity").alias("returned")))
    j = sold.join(back, "quarter", "full")
    s = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("returned"), F.lit(0)).cast("bigint")
    return j.select("quarter", s.alias("sold"), r.alias("returned"),
                    F.when(s != 0, r.cast("double") / s.cast("double")).alias("return_ratio"))


QUARTERLY_RETURN_RATE_SQL = """
WITH s AS (SELECT d_quarter_name AS quarter, sum(cs_quantity) AS sold
           FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk GROUP BY 1),
r AS (SELECT d_quarter_name AS quarter, sum(sr_return_quantity) AS returned
      FROM store_returns JOIN date_dim ON sr_returned_date_sk = d_date_sk GROUP BY 1)
SELECT coalesce(s.quarter, r.quarter) AS quarter, coalesce(sold, 0)::BIGINT AS sold,
       coalesce(returned, 0)::BIGINT AS returned,
       CASE WHEN coalesce(sold, 0) <> 0 THEN coalesce(returned, 0)::DOUBLE / sold END AS return_ratio
FROM s FULL OUTER JOIN r ON s.quarter = r.quarter
"""


def sales_with_date(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Every sales line with ``date`` = d_date of its sale date key (null if none)."""
    d = dates.select(F.col("d_date_sk").alias("_dsk"), F.col("d_date").alias("date"))
    j = sales.join(d, sales["cs_sold_date_sk"] == d["_dsk"], "left")
    return j.select("date", *sales.columns)


SALES_CSV_EXPORT_SQL = """
SELECT d_date AS date, s.* FROM catalog_sales s LEFT JOIN date_dim ON cs_sold_date_sk = d_date_sk
"""


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export back with declared types; ``date`` comes from folders."""
    schema = SCHEMAS["catalog_sales"] + ", date date"
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select("date", *[c for c in df.columns if c != "date"])


def report_database(spark: SparkSession, root: str, work: str | None = None) -> str:
    """The database holding the report tables of the data set under ``root``."""
    return dataset_database(spark, root, "reports", work)


# ---------------------------------------------------------------- runners

def run_quarter_revenue_report(spark: SparkSession, root: str, after: str = "2000Q1",
                               work: str | None = None) -> DataFrame:
    """Create the report table if absent, load only quarters not in it yet (sorted
    by quarter and warehouse), then drop the job's temporary table."""
    prepare(spark)
    db = report_database(spark, root, work)
    report, stage = f"{db}.quarter_revenue_report", f"{db}.quarter_revenue_stage"
    create_report_table(spark, report, REPORT_SCHEMA)
    loaded = spark.table(report).select(F.col("quarter").alias("d_quarter_name")).distinct()
    days = read_table(spark, root, "date_dim").join(loaded, "d_quarter_name", "left_anti")
    fresh = quarter_revenue(read_table(spark, root, "catalog_sales"), days, after)
    ctas(fresh, stage)
    insert_new_keys(spark.table(stage), report, ["quarter"], sort_keys=["quarter", "warehouse_num"])
    cleanup(spark, [stage])
    return spark.table(report)


def run_store_return_stats(spark: SparkSession, root: str,
                           work: str | None = None) -> DataFrame:
    """Rebuild the store return statistics table (create or replace)."""
    prepare(spark)
    db = report_database(spark, root, work)
    stats = return_stats(read_table(spark, root, "store_returns"),
                         read_table(spark, root, "date_dim"))
    return ctas(stats, f"{db}.store_return_stats")


def run_warehouse_rollup(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    prepare(spark)
    db = report_database(spark, root, work)
    return ctas(warehouse_rollup(read_table(spark, root, "catalog_sales")),
                f"{db}.warehouse_rollup")


def run_catalog_sales_projection(spark: SparkSession, root: str,
                                 work: str | None = None) -> DataFrame:
    prepare(spark)
    db = report_database(spark, root, work)
    return project_ctas(read_table(spark, root, "catalog_sales"), list(PROJECTION_COLUMNS),
                        f"{db}.catalog_sales_projection")


def run_quarterly_return_rate(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return quarterly_return_rate(read_table(spark, root, "catalog_sales"),
                                 read_table(spark, root, "store_returns"),
                                 read_table(spark, root, "date_dim"))


def run_sales_csv_export(spark: SparkSession, root: str, files: int = 1,
                         work: str | None = None) -> DataFrame:
    """Append the sales lines as CSV by sale date and read the export back."""
    prepare(spark)
    out = job_dir(spark, "sales_csv", work) + "/csv"
    rows = sales_with_date(read_table(spark, root, "catalog_sales"),
                           read_table(spark, root, "date_dim"))
    csv_export(rows, out, ["date"], files)
    return read_sales_csv(spark, out)


def run_external_sales_table(spark: SparkSession, root: str,
                             work: str | None = None) -> DataFrame:
    """Declare an external table over the sales files and count lines per date key."""
    from millrace.sources.catalog import external_table

    prepare(spark)
    db = report_database(spark, root, work)
    name = external_table(spark, "catalog_sales_ext", SCHEMAS["catalog_sales"],
                          table_path(root, "catalog_sales"), database=db)
    return (spark.table(name).groupBy("cs_sold_date_sk")
                 .agg(F.count(F.lit(1)).alias("lines")))


EXTERNAL_SALES_TABLE_SQL = """
SELECT cs_sold_date_sk, count(*)::BIGINT AS lines FROM catalog_sales GROUP BY cs_sold_date_sk
"""

CATALOG_SALES_PROJECTION_SQL = """
SELECT cs_order_number, cs_item_sk, cs_sold_date_sk, cs_warehouse_sk, cs_quantity,
       cs_sales_price, cs_net_paid, cs_net_profit_double FROM catalog_sales
"""


def run_quarterly_pipeline(spark: SparkSession, root: str, after: str = "2000Q1",
                           work: str | None = None) -> dict[str, DataFrame]:
    """The quarterly reporting steps in their fixed order: report table created if
    absent, store return statistics rebuilt, new quarters loaded, temporary tables
    dropped.  Returns both report tables."""
    returns = run_store_return_stats(spark, root, work)
    report = run_quarter_revenue_report(spark, root, after, work)
    return {"store_return_stats": returns, "quarter_revenue_report": report}
