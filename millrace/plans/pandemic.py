"""Pandemic case and death totals per country, from the tables or from raw files as delivered."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import prepare
from millrace.sinks.tables import ctas
from millrace.sources.catalog import crawl_register
from millrace.tables import read_table

# Files to leave out of each raw data set: the cases come with a copy in another format.
RAW_EXCLUSIONS = {"case_reports": ["**json**"]}


def period_totals(reports: DataFrame, countries: DataFrame, period: str) -> DataFrame:
    """Cases and deaths per country and calendar ``period`` ('month' or 'quarter').

    Reports count for the country that the lookup names for their code; reports with other
    codes or none are left out. Corrections are negative and count; a sum without any number is null.
    """
    if period not in ("month", "quarter"):
        raise ValueError("period must be 'month' or 'quarter'")
    start = F.date_trunc(period, F.col("date").cast("timestamp")).cast("date").alias("period_start")
    # Sum before the join: a large country is one row per task and period then.
    sums = [F.sum(F.col(c).cast("bigint")).alias(c) for c in ("cases", "deaths")]
    return (reports.groupBy("country_code", start).agg(*sums)
                   .join(countries.select("country_code", "country"), "country_code")
                   .select("country_code", "country", "period_start", "cases", "deaths"))


def monthly_and_quarterly_totals(reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Both kinds of totals in one table; the quarters are summed from the months."""
    months = period_totals(reports, countries, "month").withColumn("date", F.col("period_start"))
    quarters = period_totals(months, countries, "quarter")
    columns = ["country_code", "country", "period_start", "cases", "deaths"]
    return months.select(F.lit("MONTHLY").alias("period_type"), *columns).unionByName(
        quarters.select(F.lit("QUARTERLY").alias("period_type"), *columns))


def pandemic_workflow(spark: SparkSession, raw: str, database: str, out: str,
                      exclude: Mapping[str, Sequence[str]] = RAW_EXCLUSIONS) -> DataFrame:
    """Register the raw data sets under ``raw``, total them, and register the totals.

    Both data sets may be CSV or JSON. The totals are written to ``out``, by period type, as the
    table period_totals, which a second run replaces.
    """
    crawl_register(spark, raw, database, exclude=exclude)
    reports, countries = spark.table(f"{database}.case_reports"), spark.table(f"{database}.country_codes")
    return ctas(monthly_and_quarterly_totals(reports, countries), f"{database}.period_totals", out)


# ---------------------------------------------------------------- runners

def _run(spark: SparkSession, root: str, period: str) -> DataFrame:
    prepare(spark)
    return period_totals(*(read_table(spark, root, n) for n in ("case_reports", "country_codes")), period)


def run_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "month")


def run_quarterly_totals(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "quarter")


def _totals_sql(period: str) -> str:
    return f"""
SELECT country_code, country, date_trunc('{period}', date)::DATE AS period_start,
       sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
FROM case_reports JOIN country_codes USING (country_code) GROUP BY 1, 2, 3
"""


MONTHLY_TOTALS_SQL, QUARTERLY_TOTALS_SQL = _totals_sql("month"), _totals_sql("quarter")
PERIOD_TOTALS_SQL = f"""
SELECT 'MONTHLY' AS period_type, * FROM ({MONTHLY_TOTALS_SQL})
UNION ALL SELECT 'QUARTERLY', * FROM ({QUARTERLY_TOTALS_SQL})
"""
