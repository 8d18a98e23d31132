"""Expected total views of every video on the coming days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import parse_crawl_time
from millrace.session import prepare
from millrace.tables import read_table

AS_OF, DAYS = "2026-05-01 00:00:00", 31
#: Days added to an age before its logarithm is taken, so that the first hours don't outweigh the rest.
AGE_OFFSET = 0.1
#: How much spread in age (variance of its logarithm, times crawls) a video needs before its own
#: growth outweighs the growth that all videos share.
SHARED_WEIGHT = 0.01


def _log_age(created: Column, at: Column) -> Column:
    days = (F.unix_seconds(at) - F.unix_seconds(created)) / 86_400.0
    return F.log(F.when(days > 0, days).when(days.isNotNull(), 0.0) + AGE_OFFSET)


def video_view_forecast(crawls: DataFrame, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    """One row per video and day: its views as last crawled before ``as_of``, and those to expect.

    Views grow with the logarithm of a video's age: fast at first, then ever more slowly. Each video
    gets its own line through its crawls. One with few crawls, or crawls close together, says little
    about its growth, so the growth relative to views that all videos share is mixed in. A video
    without a valid publication time keeps its last views. All sums are taken before the
    shuffle, so a video crawled very often costs no more than others.
    """
    now = F.lit(as_of).cast("timestamp")
    rows = crawls.select("bv", "views", "crawl_date", parse_crawl_time("crawl_date").alias("at"),
                         parse_crawl_time("created_date").alias("created")).where(
        F.col("views").isNotNull() & (F.col("at") < now))
    age, views = _log_age(F.col("created"), F.col("at")), F.col("views").cast("double")
    fits = rows.groupBy("bv").agg(
        F.max(F.struct("crawl_date", "views"))["views"].alias("last_views"), F.min("created").alias("created"),
        F.regr_avgx(views, age).alias("age"), F.regr_avgy(views, age).alias("level"),
        F.regr_sxx(views, age).alias("spread"), F.regr_sxy(views, age).alias("rise"))
    shared = fits.where("level > 0").agg(F.sum(F.col("rise") / F.col("level")) / F.nullif(F.sum("spread"), F.lit(0.0)))
    prior = F.coalesce(shared.scalar(), F.lit(0.0)) * F.col("level")
    growth = (F.col("rise") + SHARED_WEIGHT * prior) / (F.col("spread") + SHARED_WEIGHT)
    coming = F.sequence(F.to_date(now), F.date_add(F.to_date(now), days - 1))
    noon = F.col("day").cast("timestamp") + F.expr("INTERVAL 12 HOURS")
    expected = F.col("level") + F.col("growth") * (_log_age(F.col("created"), noon) - F.col("age"))
    return fits.withColumn("growth", F.greatest(growth, F.lit(0.0))).withColumn("day", F.explode(coming)).select(
        "bv", "day", "last_views",
        F.greatest(F.coalesce(expected, F.col("last_views").cast("double")), F.lit(0.0)).alias("forecast_views"))


def forecast_errors(forecast: DataFrame, crawls: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row: the mean relative error of the forecast and of the last views, over later crawls."""
    at = parse_crawl_time("crawl_date")
    later = crawls.where((at >= F.lit(as_of).cast("timestamp")) & (F.col("views") > 0)).select(
        "bv", F.to_date(at).alias("day"), "views")

    def error(guess: str) -> Column:
        return F.avg(F.abs(F.col(guess) - F.col("views")) / F.col("views"))

    return later.join(forecast, ["bv", "day"]).agg(
        F.count(F.lit(1)).alias("crawls"), error("forecast_views").alias("forecast_error"),
        error("last_views").alias("last_views_error"))


def run_video_view_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    prepare(spark)
    return video_view_forecast(read_table(spark, root, "video_crawls"), as_of)
