"""Catalog sales checked before they are loaded."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import sales_check as sc
from millrace.tables import column_names, read_table, schema_of
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    assert_same(sc.run_catalog_sales_check(spark, root, str(tmp_path)), root, sc.CHECKED_SALES_SQL)
    again = sc.run_catalog_sales_check(spark, root, str(tmp_path))
    quarantine = spark.table(f"{sc.report_database(spark, root, str(tmp_path))}.catalog_sales_quarantine")
    assert again.columns == column_names("catalog_sales") and quarantine.where("reason = ''").isEmpty()
    assert again.count() + quarantine.count() == read_table(spark, root, "catalog_sales").distinct().count()


def sales(spark, rows):
    """Sales lines from (order, item, date, warehouse, quantity, price); all other columns are null."""
    given = ["cs_order_number", "cs_item_sk", "cs_sold_date_sk", "cs_warehouse_sk", "cs_quantity", "cs_sales_price"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if 'price' in c else 'bigint'}" for c in given))
    return df.select(*[F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema_of("catalog_sales")])


def test_completion_and_reasons(spark, tmp_path):
    lines = sales(spark, [
        (1, 1, 10, 5, 1, 1.0), (1, 1, 10, 5, 1, 1.0), (1, 2, None, None, 1, 1.0), (1, 1, None, 5, 1, 1.0),
        (2, 1, 10, 5, 1, 1.0), (2, 2, 11, 5, 1, 1.0), (2, 3, None, None, 1, 1.0),
        (3, 1, None, None, None, None), (4, 1, 99, None, 1, 1.0), (4, 2, None, None, 1, None)])
    dates = spark.createDataFrame([(10,), (11,), (11,)], "d_date_sk bigint")
    checked = sc.check_sales(lines, dates)
    got = sorted((r.cs_order_number, r.cs_item_sk, r.cs_sold_date_sk, r.cs_warehouse_sk, r.reason) for r in checked.collect())
    # The two lines of order 1 that become equal by completion both stay.
    assert got == [
        (1, 1, 10, 5, ""), (1, 1, 10, 5, ""), (1, 2, 10, 5, ""),
        (2, 1, 10, 5, ""), (2, 2, 11, 5, ""), (2, 3, None, 5, "no sale date"),
        (3, 1, None, None, "no sale date, no quantity, no price"),
        (4, 1, 99, None, "unknown sale date"), (4, 2, 99, None, "unknown sale date, no price")]
    spark.sql("CREATE DATABASE IF NOT EXISTS sales_check_unit")
    for name, part, counts in (("all", checked, (5, 4)), ("none", checked.limit(0), (0, 0)),
                               ("bad", checked.where("reason <> ''"), (0, 4))):
        tables = sc.write_checked_sales(spark, part, "sales_check_unit", f"{tmp_path}/{name}")
        assert tuple(spark.table(t).count() for t in tables) == counts
