"""Video crawl reports: latest snapshot, first sighting, gains, regressions, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import crawl_day, parse_crawl_time
from millrace.operators.latest import earliest_per_key, latest_per_key, top_k_per_key
from millrace.operators.shares import with_scalar
from millrace.session import job_dir, prepare
from millrace.sinks.files import json_emit
from millrace.sinks.merge import merge_by_key, read_merged
from millrace.tables import read_table, schema_of

VIDEO_COLUMNS = ("mid", "owner", "title", "bv", "created_date", "crawl_date", "duration",
                 "views", "favorites", "likes", "dislike", "coins", "cid", "danmu_count",
                 "year")
# Order that picks a video's latest crawl row.
LATEST_VIDEO_ORDER = ("crawl_date", "views", "likes", "danmu_count")


def latest_video_rows(videos: DataFrame) -> DataFrame:
    """Latest crawl row per video (all columns but year) plus crawl_count."""
    cols = [c for c in VIDEO_COLUMNS if c not in ("bv", "year")]
    latest = latest_per_key(videos, ["bv"], list(LATEST_VIDEO_ORDER), cols,
                            extra=[F.count(F.lit(1)).alias("crawl_count")])
    return latest.select(
        "bv", "mid", "owner", "title", "created_date", "crawl_date", "duration", "views",
        "favorites", "likes", "dislike", "coins", "cid", "danmu_count", "crawl_count")


VIDEO_LATEST_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY bv ORDER BY crawl_date DESC, views DESC NULLS LAST,
            likes DESC NULLS LAST, danmu_count DESC NULLS LAST, mid DESC NULLS LAST,
            owner DESC NULLS LAST, title DESC NULLS LAST, created_date DESC NULLS LAST,
            duration DESC NULLS LAST, favorites DESC NULLS LAST, dislike DESC NULLS LAST,
            coins DESC NULLS LAST, cid DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY bv) AS crawl_count
  FROM video_crawls)
SELECT bv, mid, owner, title, created_date, crawl_date, duration, views, favorites, likes,
       dislike, coins, cid, danmu_count, crawl_count FROM r WHERE rn = 1
"""


def video_engagement_by_channel(videos: DataFrame) -> DataFrame:
    """Per channel: like, coin and favorite rates of its videos at their latest crawl."""
    latest = latest_video_rows(videos).filter(F.col("views") > 0)
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    agg = latest.groupBy("mid").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"),
        F.sum(z("likes")).alias("likes"), F.sum(z("coins")).alias("coins"),
        F.sum(z("favorites")).alias("favorites"))
    def rate(c):
        return F.col(c).cast("double") / F.col("views").cast("double")

    return agg.select("mid", "videos", F.col("views").cast("bigint"),
                      rate("likes").alias("like_rate"), rate("coins").alias("coin_rate"),
                      rate("favorites").alias("favorite_rate"))


VIDEO_ENGAGEMENT_BY_CHANNEL_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY bv ORDER BY crawl_date DESC, views DESC NULLS LAST,
            likes DESC NULLS LAST, danmu_count DESC NULLS LAST, mid DESC NULLS LAST,
            owner DESC NULLS LAST, title DESC NULLS LAST, created_date DESC NULLS LAST,
            duration DESC NULLS LAST, favorites DESC NULLS LAST, dislike DESC NULLS LAST,
            coins DESC NULLS LAST, cid DESC NULLS LAST) AS rn FROM video_crawls),
l AS (SELECT * FROM r WHERE rn = 1 AND views > 0)
SELECT mid, count(*)::BIGINT AS videos, sum(views)::BIGINT AS views,
       sum(coalesce(likes, 0))::DOUBLE / sum(views)::DOUBLE AS like_rate,
       sum(coalesce(coins, 0))::DOUBLE / sum(views)::DOUBLE AS coin_rate,
       sum(coalesce(favorites, 0))::DOUBLE / sum(views)::DOUBLE AS favorite_rate
FROM l GROUP BY mid
"""


def channel_views_quantiles(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of latest video views per channel.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy),
    merged across tasks, so a hot channel costs no more memory than a cold one.
    """
    latest = latest_video_rows(videos).filter(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (latest.groupBy("mid").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                  .select("mid", "n", F.col("q")[0].cast("bigint").alias("p50"),
                          F.col("q")[1].cast("bigint").alias("p90")))


def video_first_seen(videos: DataFrame) -> DataFrame:
    """When each video was first crawled, its age then, and its counts at that crawl."""
    first = earliest_per_key(videos, ["bv"], ["crawl_date", "views"],
                             ["crawl_date", "views", "mid", "created_date", "danmu_count"])
    secs = (F.unix_timestamp(parse_crawl_time("crawl_date"))
            - F.unix_timestamp(parse_crawl_time("created_date")))
    return first.select("bv", "mid", F.col("crawl_date").alias("first_crawl"),
                        F.floor(secs / 3600).cast("bigint").alias("age_hours"),
                        "views", "danmu_count")


VIDEO_FIRST_SEEN_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY bv ORDER BY crawl_date, views NULLS FIRST,
            mid, created_date, danmu_count NULLS FIRST) AS rn FROM video_crawls)
SELECT bv, mid, crawl_date AS first_crawl,
       floor(epoch(strptime(crawl_date, '%Y-%m-%d %H:%M:%S') - strptime(created_date, '%Y-%m-%d %H:%M:%S')) / 3600)::BIGINT AS age_hours,
       views, danmu_count
FROM r WHERE rn = 1
"""


def top_videos_per_channel(videos: DataFrame, k: int = 80) -> DataFrame:
    """Newest ``k`` videos of each channel by publication time."""
    latest = latest_per_key(videos, ["bv"], ["crawl_date", "title"],
                            ["mid", "created_date", "title"])
    ranked = top_k_per_key(latest, ["mid"], [F.desc("created_date"), F.asc("bv")], k)
    return ranked.select("mid", "bv", "created_date", "title", F.col("rank").cast("int"))


TOP_VIDEOS_PER_CHANNEL_SQL = """
WITH l AS (
  SELECT bv, mid, created_date, title, row_number() OVER (PARTITION BY bv ORDER BY crawl_date DESC,
         title DESC NULLS LAST, mid DESC NULLS LAST, created_date DESC NULLS LAST) AS rn
  FROM video_crawls),
v AS (SELECT * FROM l WHERE rn = 1),
k AS (SELECT mid, bv, created_date, title,
             row_number() OVER (PARTITION BY mid ORDER BY created_date DESC, bv) AS rank FROM v)
SELECT mid, bv, created_date, title, rank::INTEGER AS rank FROM k WHERE rank <= 80
"""


def _video_mid(videos: DataFrame) -> DataFrame:
    return videos.filter(F.col("mid").isNotNull()).groupBy("bv").agg(F.min("mid").alias("mid"))


def video_daily_view_gain(videos: DataFrame) -> DataFrame:
    """Per channel and day, views gained since the previous day each video was seen.

    A video whose rows name several channels counts for the smallest, whether or not these
    rows have views.
    """
    by_video = Window.partitionBy("bv")
    per_day = (videos.groupBy("bv", crawl_day("crawl_date").alias("day"))
                     .agg(F.max("views").alias("day_views"), F.min("mid").alias("day_mid"))
                     .withColumn("mid", F.min("day_mid").over(by_video))
                     .filter(F.col("day").isNotNull() & F.col("day_views").isNotNull()))
    gains = per_day.select("bv", "day", "mid", (
        F.col("day_views") - F.lag("day_views").over(by_video.orderBy("day"))).alias("gain"))
    return (gains.filter(F.col("gain").isNotNull())
                 .groupBy("mid", "day")
                 .agg(F.sum("gain").cast("bigint").alias("total_gain"),
                      F.count(F.lit(1)).alias("videos")))


VIDEO_DAILY_VIEW_GAIN_SQL = """
WITH d AS (
  SELECT bv, CAST(substr(crawl_date, 1, 10) AS DATE) AS day, max(views) AS day_views
  FROM video_crawls WHERE views IS NOT NULL GROUP BY bv, day),
m AS (SELECT bv, min(mid) AS mid FROM video_crawls GROUP BY bv),
g AS (SELECT bv, day, mid, day_views - lag(day_views) OVER (PARTITION BY bv ORDER BY day) AS gain
      FROM d JOIN m USING (bv))
SELECT mid, day, sum(gain)::BIGINT AS total_gain, count(*)::BIGINT AS videos
FROM g WHERE gain IS NOT NULL GROUP BY mid, day
"""


def channel_upload_calendar(videos: DataFrame) -> DataFrame:
    """Per channel and month, distinct videos published, first and last publication."""
    per_video = (videos.groupBy("bv")
                       .agg(F.min("created_date").alias("published"), F.min("mid").alias("mid"))
                       .filter(F.col("published").isNotNull() & F.col("mid").isNotNull()))
    return (per_video.withColumn("month", F.substring("published", 1, 7))
                     .groupBy("mid", "month")
                     .agg(F.count(F.lit(1)).alias("videos"),
                          F.min("published").alias("first_published"),
                          F.max("published").alias("last_published")))


CHANNEL_UPLOAD_CALENDAR_SQL = """
WITH v AS (SELECT bv, min(created_date) AS published, min(mid) AS mid FROM video_crawls GROUP BY bv)
SELECT mid, substr(published, 1, 7) AS month, count(*)::BIGINT AS videos,
       min(published) AS first_published, max(published) AS last_published
FROM v WHERE published IS NOT NULL AND mid IS NOT NULL GROUP BY mid, month
"""


def video_counter_regressions(videos: DataFrame) -> DataFrame:
    """Consecutive crawl pairs of a video where the view count went down."""
    per_time = (videos.filter(F.col("views").isNotNull())
                      .groupBy("bv", "crawl_date")
                      .agg(F.max("views").alias("views"), F.min("mid").alias("t_mid")))
    by_video = Window.partitionBy("bv")
    w = by_video.orderBy("crawl_date")
    pairs = per_time.select(
        "bv", F.min("t_mid").over(by_video).alias("mid"),
        F.lag("crawl_date").over(w).alias("prev_crawl_date"), "crawl_date",
        F.lag("views").over(w).alias("prev_views"), "views")
    return (pairs.filter(F.col("views") < F.col("prev_views"))
                 .withColumn("fall", F.col("prev_views") - F.col("views")))


VIDEO_COUNTER_REGRESSIONS_SQL = """
WITH t AS (SELECT bv, crawl_date, max(views) AS views, min(mid) AS t_mid
           FROM video_crawls WHERE views IS NOT NULL GROUP BY bv, crawl_date),
p AS (SELECT bv, min(t_mid) OVER (PARTITION BY bv) AS mid,
             lag(crawl_date) OVER w AS prev_crawl_date, crawl_date,
             lag(views) OVER w AS prev_views, views
      FROM t WINDOW w AS (PARTITION BY bv ORDER BY crawl_date))
SELECT bv, mid, prev_crawl_date, crawl_date, prev_views, views, prev_views - views AS fall
FROM p WHERE views < prev_views
"""


def hot_key_skew_profile(videos: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels holding more than ``min_share`` of all crawl rows."""
    per = videos.groupBy("mid").agg(F.count(F.lit(1)).alias("rows"))
    total = videos.agg(F.count(F.lit(1)).alias("_total"))
    joined = with_scalar(per, total)
    return (joined.filter(F.col("rows") > F.col("_total") * F.lit(min_share))
                  .select("mid", "rows",
                          (F.col("rows") / F.col("_total").cast("double")).alias("share")))


HOT_KEY_SKEW_PROFILE_SQL = """
WITH p AS (SELECT mid, count(*) AS rows FROM video_crawls GROUP BY mid),
t AS (SELECT count(*) AS total FROM video_crawls)
SELECT mid, rows::BIGINT AS rows, rows::DOUBLE / total AS share FROM p, t WHERE rows > total * 0.01
"""


def distinct_videos_daily(videos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, approximate distinct videos and channels per crawl day (HyperLogLog++)."""
    return (videos.withColumn("day", crawl_day("crawl_date"))
                  .groupBy("day")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.approx_count_distinct("bv", rsd).alias("videos"),
                       F.approx_count_distinct("mid", rsd).alias("channels")))


# ---------------------------------------------------------------- runners

def _videos(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "video_crawls")


def run_video_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return latest_video_rows(_videos(spark, root))


def run_video_engagement_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return video_engagement_by_channel(_videos(spark, root))


def run_channel_views_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return channel_views_quantiles(_videos(spark, root))


def run_video_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return video_first_seen(_videos(spark, root))


def run_top_videos_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return top_videos_per_channel(_videos(spark, root))


def run_video_daily_view_gain(spark: SparkSession, root: str) -> DataFrame:
    return video_daily_view_gain(_videos(spark, root))


def run_channel_upload_calendar(spark: SparkSession, root: str) -> DataFrame:
    return channel_upload_calendar(_videos(spark, root))


def run_video_counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    return video_counter_regressions(_videos(spark, root))


def run_hot_key_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    return hot_key_skew_profile(_videos(spark, root))


def run_distinct_videos_daily(spark: SparkSession, root: str) -> DataFrame:
    return distinct_videos_daily(_videos(spark, root))


def video_record_lines(spark: SparkSession, path: str, key: str = "bv") -> DataFrame:
    """Read emitted JSON lines back as (key, json)."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias("key"),
                        F.col("value").alias("json"))


def run_video_record_emit(spark: SparkSession, root: str, partitions: int | None = None,
                          work: str | None = None) -> DataFrame:
    """Re-emit every crawl record as a JSON line keyed by video id; lines of one
    video share one file.  Returns the emitted lines read back."""
    videos = _videos(spark, root)
    out = job_dir(spark, "video_record_emit", work) + "/lines"
    json_emit(videos.select(*VIDEO_COLUMNS), out, "bv", partitions)
    return video_record_lines(spark, out)


# Order that keeps one row per (bv, crawl_date) in the merged table.
MERGE_ORDER = ("views", "likes", "danmu_count")
MERGE_COLUMNS = ("bv", "crawl_date", "mid", "owner", "title", "created_date", "duration", "views",
                 "favorites", "likes", "dislike", "coins", "cid", "danmu_count", "year")


def merge_video_batch(spark: SparkSession, batch: DataFrame, path: str, staging: str,
                      buckets: int | None = None) -> None:
    """Upsert crawled rows into the table keyed by (bv, crawl_date)."""
    merge_by_key(spark, batch.select(*MERGE_COLUMNS), path, ["bv", "crawl_date"],
                 list(MERGE_ORDER), staging, buckets)


def read_video_merge(spark: SparkSession, path: str) -> DataFrame:
    schema = schema_of("video_crawls")
    ordered = T.StructType([schema[c] for c in MERGE_COLUMNS])
    return read_merged(spark, path, ordered).select(*MERGE_COLUMNS)


def run_video_stats_dedup_merge(spark: SparkSession, root: str,
                                work: str | None = None) -> DataFrame:
    """Load the crawl table into the merged table and return it: one row per video and
    crawl, however often a batch is loaded."""
    videos = _videos(spark, root)
    base = job_dir(spark, "video_merge", work)
    merge_video_batch(spark, videos, f"{base}/table", f"{base}/staging")
    return read_video_merge(spark, f"{base}/table")


VIDEO_STATS_DEDUP_MERGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY bv, crawl_date ORDER BY views DESC NULLS LAST,
            likes DESC NULLS LAST, danmu_count DESC NULLS LAST, mid DESC NULLS LAST,
            owner DESC NULLS LAST, title DESC NULLS LAST, created_date DESC NULLS LAST,
            duration DESC NULLS LAST, favorites DESC NULLS LAST, dislike DESC NULLS LAST,
            coins DESC NULLS LAST, cid DESC NULLS LAST, year DESC NULLS LAST) AS rn FROM video_crawls)
SELECT bv, crawl_date, mid, owner, title, created_date, duration, views, favorites, likes, dislike,
       coins, cid, danmu_count, year FROM r WHERE rn = 1
"""


VIDEO_STATS_CLEAN_SQL = """
SELECT mid, owner, title, bv, created_date, crawl_date, duration, views, favorites, likes, dislike,
       coins, cid, danmu_count, year FROM video_crawls
"""

CRAWL_RECORD_LANDING_SQL = """
SELECT mid, owner, title, bv, created_date, crawl_date, duration, views, favorites, likes, dislike,
       coins, cid, danmu_count, year, substr(crawl_date, 1, 10) AS dt,
       TRY_CAST(substr(crawl_date, 12, 2) AS INTEGER) AS hr FROM video_crawls
"""
