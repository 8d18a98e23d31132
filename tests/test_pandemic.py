"""Case totals and crawls of mixed raw files."""

import pytest

from millrace.plans import pandemic
from millrace.sources.catalog import crawl_register
from tests.oracle import assert_same

CASES = [(pandemic.run_monthly_totals, pandemic.MONTHLY_TOTALS_SQL),
         (pandemic.run_quarterly_totals, pandemic.QUARTERLY_TOTALS_SQL)]


@pytest.mark.parametrize("run,sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(run(spark, root), root, sql) > 0


REPORTS = "report_id bigint, country_code string, district_id bigint, date string, cases bigint, deaths bigint, year int"
ROWS = [(1, "XAA", 1, "2021-01-30", 5, None, 2021), (2, "XAA", 1, "2021-02-01", -2, None, 2021),
        (3, "XAB", 2, "2022-12-31", None, 4, 2022), (4, None, 2, "2022-12-31", 9, 9, 2022),
        (5, "xaa", 2, "2022-12-31", 9, 9, 2022)]


@pytest.mark.parametrize("lookup", ["csv", "json"])
def test_workflow_registers_and_totals_raw_files(spark, tmp_path, lookup):
    raw, db = f"{tmp_path}/raw", f"pandemic_unit_{lookup}"
    reports = spark.createDataFrame(ROWS, REPORTS).write.partitionBy("year").mode("append")
    reports.option("header", True).csv(f"{raw}/case_reports")
    reports.json(f"{raw}/case_reports")
    spark.createDataFrame([("XAA", "Velmora"), ("XAB", "Tormora")], "country_code string, country string").write \
        .option("header", True).format(lookup).save(f"{raw}/country_codes")
    for _ in range(2):
        got = pandemic.pandemic_workflow(spark, raw, db, f"{tmp_path}/totals")
        assert spark.table(f"{db}.case_reports").count() == len(ROWS)
        assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {db}.case_reports").collect()] == [
            "year=2021", "year=2022"]
        assert sorted((r.period_type, r.country, str(r.period_start), r.cases, r.deaths) for r in got.collect()) == [
            ("MONTHLY", "Tormora", "2022-12-01", None, 4), ("MONTHLY", "Velmora", "2021-01-01", 5, None),
            ("MONTHLY", "Velmora", "2021-02-01", -2, None), ("QUARTERLY", "Tormora", "2022-10-01", None, 4),
            ("QUARTERLY", "Velmora", "2021-01-01", 3, None)]


def test_exclusion_of_one_data_set_inside_it(spark, tmp_path):
    rows = spark.range(4)
    for name in ("a", "b"):
        rows.write.json(f"{tmp_path}/lake/{name}")
        rows.write.parquet(f"{tmp_path}/lake/{name}/copy")
    crawl_register(spark, f"{tmp_path}/lake/a", "crawl_inside", exclude=["copy/*"])
    with pytest.raises(ValueError, match="b holds files of several formats"):
        crawl_register(spark, f"{tmp_path}/lake", "crawl_inside", exclude={"a": ["**/copy/**"]})
    rows.write.mode("append").json(f"{tmp_path}/lake/b/copy")
    with pytest.raises(ValueError, match="ending"):
        crawl_register(spark, f"{tmp_path}/lake", "crawl_inside", exclude={
            "a": ["**copy**"], "b": ["**copy**"]})
