"""Sales, returns and comment markup reports against independent SQL."""

import datetime as dt

import pytest

from millrace.plans import danmu as dm
from millrace.plans import sales as sa
from tests.oracle import assert_same

CASES = [
    (sa.run_store_return_stats, sa.STORE_RETURN_STATS_SQL),
    (sa.run_warehouse_rollup, sa.WAREHOUSE_ROLLUP_SQL),
    (sa.run_catalog_sales_projection, sa.CATALOG_SALES_PROJECTION_SQL),
    (sa.run_quarterly_return_rate, sa.QUARTERLY_RETURN_RATE_SQL),
    (sa.run_sales_csv_export, sa.SALES_CSV_EXPORT_SQL),
    (sa.run_external_sales_table, sa.EXTERNAL_SALES_TABLE_SQL),
    (dm.run_danmu_markup_clean, dm.DANMU_MARKUP_CLEAN_SQL),
    (dm.run_danmu_density_per_minute, dm.DANMU_DENSITY_PER_MINUTE_SQL),
    (dm.run_danmu_distinct_senders, dm.DANMU_DISTINCT_SENDERS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarter_report_rerun_adds_nothing(spark, request, folder):
    root = request.getfixturevalue(folder)
    first = sa.run_quarter_revenue_report(spark, root)
    assert_same(first, root, sa.QUARTER_REVENUE_SQL)
    again = sa.run_quarter_revenue_report(spark, root)
    assert_same(again, root, sa.QUARTER_REVENUE_SQL)
    db = sa.report_database(spark, root)
    assert not spark.catalog.tableExists(f"{db}.quarter_revenue_stage")


MORE = [
    (dm.run_danmu_text_per_video, dm.DANMU_TEXT_PER_VIDEO_SQL),
    (dm.run_danmu_top_comments, dm.DANMU_TOP_COMMENTS_SQL),
    (dm.run_channel_keywords, dm.CHANNEL_KEYWORDS_SQL),
]


@pytest.mark.parametrize("run,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_more_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_quarterly_pipeline_order_and_rerun(spark, sf001):
    first = sa.run_quarterly_pipeline(spark, sf001)
    n = first["quarter_revenue_report"].count()
    again = sa.run_quarterly_pipeline(spark, sf001)
    assert again["quarter_revenue_report"].count() == n
    assert_same(again["store_return_stats"], sf001, sa.STORE_RETURN_STATS_SQL)


def test_keywords_of_made_up_comments(spark):
    def doc(i, mid, bv, *comments):
        xml = "<s></source>" + "".join(f'<d p="1">{c}</d>' for c in comments) + "</i>"
        return i, i, bv, mid, dt.datetime(2026, 3, i), xml

    docs = spark.createDataFrame([
        doc(1, "a", "v1", "old words"), doc(2, "a", "v1", "GG gg &amp;lt; 好好好", "go"), doc(3, "b", "v2", "gg x"),
        doc(4, "c", "v3", "!", "好")], "fetch_id bigint, cid bigint, bv string, mid string, fetched_at timestamp, xml string")
    got = [tuple(r) for r in dm.channel_keywords(docs).orderBy("mid", "rank").collect()]
    assert got == [("a", 1, "好好", 2, 1, 1.386294), ("a", 2, "go", 1, 1, 0.693147), ("a", 3, "lt", 1, 1, 0.693147)]
