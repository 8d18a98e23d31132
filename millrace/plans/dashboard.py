"""Daily dashboard of channels: followers, videos and views as last known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import crawl_day
from millrace.session import dataset_database, prepare
from millrace.sinks.tables import ctas
from millrace.tables import read_table


def _video_changes(videos: DataFrame) -> DataFrame:
    """Per channel and day: videos first seen, and what all its videos' views have grown by.

    A video belongs to the smallest channel id that its rows name.
    """
    seen = F.when(F.col("views").isNotNull(), F.struct("crawl_date", "views"))
    days = videos.groupBy("bv", "day").agg(F.max(seen)["views"].alias("views"), F.min("mid").alias("mid"))
    history = Window.partitionBy("bv").orderBy("day")
    before = F.last("views", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    changes = days.select(
        F.min("mid").over(Window.partitionBy("bv")).alias("mid"), "day",
        (F.row_number().over(history) == 1).cast("bigint").alias("videos"),
        (F.col("views") - F.coalesce(before, F.lit(0))).alias("views"))
    return changes.groupBy("mid", "day").agg(F.sum("videos").alias("videos"), F.sum("views").alias("views"))


def channel_dashboard(crawls: DataFrame, videos: DataFrame) -> DataFrame:
    """One row per channel and crawl day, from the channel's first one to the last of all.

    Each source is reduced to changes per channel and day. Running sums over these give the
    values, and each change covers the crawl days up to the next one. Rows without a valid crawl
    time are left out. The distinct crawl days (some hundreds a year) go through the driver.
    """
    crawls, videos = (t.withColumn("day", crawl_day("crawl_date")).where("day IS NOT NULL") for t in (crawls, videos))
    days = [r.day for r in crawls.select("day").union(videos.select("day")).distinct().orderBy("day").collect()]
    known = F.when(F.col("follower").isNotNull(), F.struct("crawl_date", "follower"))
    none = F.lit(None).cast("bigint")
    parts = [
        crawls.groupBy("mid", "day").agg(F.max(known)["follower"].alias("follower")).select(
            "mid", "day", "follower", none.alias("videos"), none.alias("views"), F.lit(True).alias("own")),
        videos.select("mid", "day").distinct().select(
            "mid", "day", none.alias("follower"), none.alias("videos"), none.alias("views"), F.lit(True).alias("own")),
        _video_changes(videos).select("mid", "day", none.alias("follower"), "videos", "views", F.lit(False).alias("own"))]
    changes = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("mid", "day").agg(
        F.max("follower").alias("follower"), F.sum("videos").alias("videos"), F.sum("views").alias("views"),
        F.max("own").alias("own"))
    order = Window.partitionBy("mid").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "mid", "day", F.lead("day").over(order).alias("next"), F.max("own").over(so_far).alias("begun"),
        F.last("follower", ignorenulls=True).over(so_far).alias("follower"),
        F.coalesce(F.sum("videos").over(so_far), F.lit(0)).alias("videos"), F.sum("views").over(so_far).alias("views"))
    covered = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda d: (d >= F.col("day")) & (
        F.col("next").isNull() | (d < F.col("next"))))
    return states.where("begun").select("mid", F.explode(covered).alias("day"), "follower", "videos", "views")


CHANNEL_DASHBOARD_SQL = """
WITH c AS (SELECT mid, follower, try_strptime(crawl_date, '%Y-%m-%d %H:%M:%S') AS t FROM channel_crawls),
v AS (SELECT mid, bv, views, try_strptime(crawl_date, '%Y-%m-%d %H:%M:%S') AS t FROM video_crawls),
seen AS (SELECT mid, t::DATE AS day FROM c WHERE t IS NOT NULL UNION SELECT mid, t::DATE FROM v WHERE t IS NOT NULL),
grid AS (SELECT m.mid, d.day FROM (SELECT mid, min(day) AS first FROM seen GROUP BY 1) AS m
         JOIN (SELECT DISTINCT day FROM seen) AS d ON d.day >= m.first),
f AS (SELECT g.mid, g.day, arg_max(follower, (t, follower)) AS follower
      FROM grid AS g JOIN c ON c.mid = g.mid AND c.t::DATE <= g.day AND follower IS NOT NULL GROUP BY 1, 2),
o AS (SELECT bv, min(mid) AS mid FROM v WHERE t IS NOT NULL GROUP BY 1),
b AS (SELECT g.mid, g.day, v.bv, arg_max(views, (t, views)) FILTER (WHERE views IS NOT NULL) AS views
      FROM grid AS g JOIN o ON o.mid = g.mid JOIN v ON v.bv = o.bv AND v.t::DATE <= g.day GROUP BY 1, 2, 3),
s AS (SELECT mid, day, count(*) AS videos, sum(views) AS views FROM b GROUP BY 1, 2)
SELECT mid, day, follower, coalesce(videos, 0)::BIGINT AS videos, views::BIGINT AS views
FROM grid LEFT JOIN f USING (mid, day) LEFT JOIN s USING (mid, day)
"""


def run_channel_dashboard(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the dashboard table, in place of the one of an earlier run."""
    prepare(spark)
    board = channel_dashboard(read_table(spark, root, "channel_crawls"), read_table(spark, root, "video_crawls"))
    return ctas(board, f"{dataset_database(spark, root, 'dashboard', work)}.channel_daily")
