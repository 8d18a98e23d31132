"""Channel crawl reports: latest snapshot, tags, follower history, landing checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import CRAWL_FORMAT, CRAWL_PATTERN, crawl_day
from millrace.operators.cells import cells_to_map, latest_cells
from millrace.operators.latest import latest_per_key
from millrace.operators.tags import tag_pivot
from millrace.session import job_dir, prepare
from millrace.sinks.files import write_snapshot
from millrace.tables import read_table

# Order that picks a channel's latest crawl row.
LATEST_CHANNEL_ORDER = ("crawl_date", "follower", "video_counts")
DAILY_COLUMNS = ("crawl_date", "follower", "following", "mid", "video_counts")
# Categories pivoted into the latest snapshot: name in the data, column label.
SNAPSHOT_CATEGORIES = {"游戏": "game", "生活": "life", "知识": "knowledge", "美食": "food",
                       "音乐": "music", "纪录片": "documentary"}


def latest_channel_rows(crawls: DataFrame, columns=None) -> DataFrame:
    """Latest crawl row per channel: greatest crawl_date, then follower, then
    video_counts (nulls lowest)."""
    return latest_per_key(crawls, ["mid"], list(LATEST_CHANNEL_ORDER), columns)


def category_channel_counts(crawls: DataFrame) -> DataFrame:
    """Per tag category: channels listing it in their latest crawl, summed counts."""
    latest = latest_channel_rows(crawls, ["tag"])
    maps = latest.select("mid", F.explode("tag").alias("m"))
    entries = maps.select("mid", F.explode("m").alias("category", "cnt"))
    per_channel = entries.groupBy("mid", "category").agg(F.max("cnt").alias("cnt"))
    return per_channel.groupBy("category").agg(
        F.count(F.lit(1)).alias("channels"), F.sum("cnt").cast("bigint").alias("videos"))


CATEGORY_CHANNEL_COUNTS_SQL = """
WITH ranked AS (
  SELECT mid, tag, row_number() OVER (PARTITION BY mid ORDER BY crawl_date DESC,
         follower DESC NULLS LAST, video_counts DESC NULLS LAST) AS rn
  FROM channel_crawls),
maps AS (SELECT mid, unnest(tag) AS m FROM ranked WHERE rn = 1),
entries AS (SELECT mid, unnest(map_keys(m)) AS category, unnest(map_values(m)) AS cnt FROM maps),
per AS (SELECT mid, category, max(cnt) AS cnt FROM entries GROUP BY mid, category)
SELECT category, count(*)::BIGINT AS channels, sum(cnt)::BIGINT AS videos
FROM per GROUP BY category
"""


def channel_video_reconciliation(crawls: DataFrame, videos: DataFrame) -> DataFrame:
    """Reported video count of the latest crawl against distinct videos seen."""
    reported = latest_channel_rows(crawls, ["video_counts"]).withColumnRenamed(
        "video_counts", "reported")
    seen = videos.groupBy("mid").agg(F.count_distinct("bv").alias("seen"))
    joined = reported.join(seen, "mid", "full")
    seen_n = F.coalesce(F.col("seen"), F.lit(0)).cast("bigint")
    return joined.select("mid", F.col("reported").cast("bigint"), seen_n.alias("seen"),
                         (F.col("reported") - seen_n).alias("missing"))


CHANNEL_VIDEO_RECONCILIATION_SQL = """
WITH ranked AS (
  SELECT mid, video_counts, row_number() OVER (PARTITION BY mid ORDER BY crawl_date DESC,
         follower DESC NULLS LAST, video_counts DESC NULLS LAST) AS rn
  FROM channel_crawls),
rep AS (SELECT mid, video_counts AS reported FROM ranked WHERE rn = 1),
seen AS (SELECT mid, count(DISTINCT bv) AS seen FROM video_crawls GROUP BY mid)
SELECT coalesce(rep.mid, seen.mid) AS mid, reported::BIGINT AS reported,
       coalesce(seen.seen, 0)::BIGINT AS seen, (reported - coalesce(seen.seen, 0))::BIGINT AS missing
FROM rep FULL OUTER JOIN seen ON rep.mid = seen.mid
"""


def latest_known_follower(crawls: DataFrame) -> DataFrame:
    """Most recent non-null follower count per channel and the crawl it comes from."""
    known = F.when(F.col("follower").isNotNull(),
                   F.struct(F.col("crawl_date").alias("c"), F.col("follower").alias("f")))
    return (crawls.groupBy("mid").agg(F.max(known).alias("k"))
                  .select("mid", F.col("k.f").alias("follower"),
                          F.col("k.c").alias("as_of_crawl")))


LATEST_KNOWN_FOLLOWER_SQL = """
WITH k AS (
  SELECT mid, max(crawl_date) FILTER (WHERE follower IS NOT NULL) AS c FROM channel_crawls GROUP BY mid)
SELECT k.mid, (SELECT max(follower) FROM channel_crawls x WHERE x.mid = k.mid AND x.crawl_date = k.c
               AND x.follower IS NOT NULL) AS follower, k.c AS as_of_crawl
FROM k
"""


def channel_follower_growth_top(crawls: DataFrame, top: int = 20) -> DataFrame:
    """Channels with the largest follower gain between their first and last crawl."""
    valid = crawls.filter(F.col("follower").isNotNull())
    first = F.min(F.struct(F.col("crawl_date").alias("c"), (-F.col("follower")).alias("nf")))
    last = F.max(F.struct(F.col("crawl_date").alias("c"), F.col("follower").alias("f")))
    per = (valid.groupBy("mid").agg(first.alias("a"), last.alias("z"))
                .filter(F.col("a.c") < F.col("z.c"))
                .select("mid", (-F.col("a.nf")).alias("first_follower"),
                        F.col("z.f").alias("last_follower")))
    per = per.withColumn("gain", F.col("last_follower") - F.col("first_follower"))
    # A global top-k: TakeOrderedAndProject keeps `top` rows per task, then merges.
    best = per.orderBy(F.desc("gain"), F.asc("mid")).limit(top)
    w = Window.orderBy(F.desc("gain"), F.asc("mid"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "mid",
                       "first_follower", "last_follower", "gain")


CHANNEL_FOLLOWER_GROWTH_TOP_SQL = """
WITH v AS (SELECT * FROM channel_crawls WHERE follower IS NOT NULL),
b AS (SELECT mid, min(crawl_date) AS c0, max(crawl_date) AS c1 FROM v GROUP BY mid HAVING min(crawl_date) < max(crawl_date)),
g AS (SELECT b.mid,
        (SELECT max(follower) FROM v WHERE v.mid = b.mid AND v.crawl_date = b.c0) AS first_follower,
        (SELECT max(follower) FROM v WHERE v.mid = b.mid AND v.crawl_date = b.c1) AS last_follower
      FROM b)
SELECT row_number() OVER (ORDER BY last_follower - first_follower DESC, mid)::INTEGER AS rank,
       mid, first_follower, last_follower, last_follower - first_follower AS gain
FROM g ORDER BY rank LIMIT 20
"""


def channel_follower_daily_change(crawls: DataFrame) -> DataFrame:
    """Follower count at each day's last crawl and its change from the previous day."""
    valid = crawls.filter(F.col("follower").isNotNull()).withColumn("day", crawl_day("crawl_date"))
    close = F.max(F.struct(F.col("crawl_date").alias("c"), F.col("follower").alias("f")))
    daily = (valid.filter(F.col("day").isNotNull()).groupBy("mid", "day")
                  .agg(close.alias("k")).select("mid", "day", F.col("k.f").alias("close_follower")))
    w = Window.partitionBy("mid").orderBy("day")
    return daily.select("mid", "day", "close_follower",
                        F.lag("day").over(w).alias("prev_day"),
                        (F.col("close_follower") - F.lag("close_follower").over(w)).alias("change"))


CHANNEL_FOLLOWER_DAILY_CHANGE_SQL = """
WITH v AS (SELECT mid, CAST(substr(crawl_date, 1, 10) AS DATE) AS day, crawl_date, follower
           FROM channel_crawls WHERE follower IS NOT NULL),
last AS (SELECT mid, day, max(crawl_date) AS c FROM v GROUP BY mid, day),
d AS (SELECT l.mid, l.day, max(v.follower) AS close_follower FROM last l JOIN v
        ON v.mid = l.mid AND v.day = l.day AND v.crawl_date = l.c GROUP BY l.mid, l.day)
SELECT mid, day, close_follower, lag(day) OVER w AS prev_day,
       close_follower - lag(close_follower) OVER w AS change
FROM d WINDOW w AS (PARTITION BY mid ORDER BY day)
"""


def channel_tag_cells(crawls: DataFrame) -> DataFrame:
    """Category counts kept as sparse cells; per channel the latest value of every
    category it ever had, as a map."""
    maps = crawls.filter(F.size("tag") > 0).select(
        "mid", "crawl_date", F.explode("tag").alias("m"))
    cells = maps.select(F.col("mid").alias("row"), F.lit("tag").alias("family"),
                        F.explode("m").alias("qualifier", "value"),
                        F.col("crawl_date").alias("written_at"))
    latest = latest_cells(cells)
    return cells_to_map(latest, out="tags").withColumnRenamed("row", "mid")


def channel_crawl_landing_check(crawls: DataFrame) -> DataFrame:
    """Per landing day: rows, late landings, exact repeats, ties and bad crawl dates."""
    landing = F.make_date("year", "month", "day")
    # Maps cannot be grouped; their entries as arrays of structs can.
    comparable_tag = F.transform("tag", lambda m: F.map_entries(m))
    rows = crawls.select(
        landing.alias("landing_day"), "mid", "crawl_date", "follower", "following",
        "video_counts", comparable_tag.alias("tag_entries"), "year", "month", "day")
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    day_mid = (copies.groupBy("landing_day", "mid", "crawl_date")
                     .agg(F.count(F.lit(1)).alias("versions")))
    by_day_rows = (crawls.select(landing.alias("landing_day"), "crawl_date")
                   .groupBy("landing_day").agg(
                       F.count(F.lit(1)).alias("rows"),
                       F.count_if(~F.coalesce(crawl_day("crawl_date") == F.col("landing_day"),
                                              F.lit(False))).alias("late"),
                       F.count_if(F.try_to_timestamp("crawl_date", F.lit(CRAWL_FORMAT)).isNull()
                                  | ~F.col("crawl_date").rlike(CRAWL_PATTERN)).alias("bad_date")))
    repeated = copies.groupBy("landing_day").agg(
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated"))
    tied = day_mid.groupBy("landing_day").agg(F.count_if(F.col("versions") > 1).alias("tied"))
    out = by_day_rows.join(repeated, "landing_day", "left").join(tied, "landing_day", "left")
    return out.select("landing_day", "rows", "late",
                      F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
                      F.coalesce("tied", F.lit(0)).cast("bigint").alias("tied"), "bad_date")


def daily_delta(crawls: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Distinct channel rows that landed on the day before ``as_of``.

    The landing day comes from the directory columns, so late rows are taken on
    their landing day.  Month and year ends roll back correctly.
    """
    as_of = dt.date.fromisoformat(str(as_of)[:10])
    day = as_of - dt.timedelta(days=1)
    picked = crawls.filter((F.col("year") == day.year) & (F.col("month") == day.month)
                           & (F.col("day") == day.day))
    return picked.select(*DAILY_COLUMNS).distinct()


def write_daily_clean(delta: DataFrame, clean_path: str, as_of: dt.date | str) -> None:
    """Add one day to the clean table, partitioned by day and channel.

    The write replaces the day's folder as a whole, so re-running a day also removes
    channels that the corrected day no longer has.
    """
    as_of = dt.date.fromisoformat(str(as_of)[:10])
    day = (as_of - dt.timedelta(days=1)).isoformat()
    (delta.repartition("mid").write.mode("overwrite").option("partitionOverwriteMode", "static")
          .partitionBy("mid").parquet(f"{clean_path.rstrip('/')}/load_day={day}"))


CLEAN_SCHEMA = ("crawl_date string, follower bigint, following bigint, video_counts bigint, "
                "mid string, load_day date")


def read_daily_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the clean channel table back with mid kept as text."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)


def channel_latest_snapshot(crawls: DataFrame) -> DataFrame:
    """Latest crawl per channel with one column per main category (its count).

    Ties on (crawl_date, follower, video_counts) go to the greater following,
    then the greater tag list text, so the pick is deterministic.
    """
    order = [*LATEST_CHANNEL_ORDER, "following", F.to_json("tag")]
    latest = latest_per_key(crawls, ["mid"], order, ["follower", "video_counts", "crawl_date", "tag"])
    return tag_pivot(latest, "tag", SNAPSHOT_CATEGORIES).drop("tag")


# ---------------------------------------------------------------- runners


def run_channel_latest_snapshot(spark: SparkSession, root: str,
                                work: str | None = None) -> DataFrame:
    """Write the latest channel snapshot as a new Parquet dataset and return it."""
    prepare(spark)
    snap = channel_latest_snapshot(read_table(spark, root, "channel_crawls"))
    out = job_dir(spark, "channel_latest_snapshot", work) + "/snapshot"
    write_snapshot(snap, out)
    return spark.read.schema(snap.schema).parquet(out)


def run_category_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return category_channel_counts(read_table(spark, root, "channel_crawls"))


def run_channel_video_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return channel_video_reconciliation(read_table(spark, root, "channel_crawls"),
                                        read_table(spark, root, "video_crawls"))


def run_latest_known_follower(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return latest_known_follower(read_table(spark, root, "channel_crawls"))


def run_channel_follower_growth_top(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return channel_follower_growth_top(read_table(spark, root, "channel_crawls"))


def run_channel_follower_daily_change(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return channel_follower_daily_change(read_table(spark, root, "channel_crawls"))


def run_channel_tag_cells(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return channel_tag_cells(read_table(spark, root, "channel_crawls"))


def run_channel_crawl_landing_check(spark: SparkSession, root: str,
                                    work: str | None = None) -> DataFrame:
    """Write the landing report beside the clean table and return it."""
    prepare(spark)
    report = channel_crawl_landing_check(read_table(spark, root, "channel_crawls"))
    out = job_dir(spark, "channel_clean", work) + "/landing_report"
    report.write.mode("overwrite").parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def run_channel_stats_daily_clean(spark: SparkSession, root: str,
                                  as_of: str = "2026-04-01",
                                  work: str | None = None) -> DataFrame:
    """Run the daily clean for ``as_of`` and return the rows the day holds."""
    prepare(spark)
    clean = job_dir(spark, "channel_clean", work) + "/clean"
    crawls = read_table(spark, root, "channel_crawls")
    write_daily_clean(daily_delta(crawls, as_of), clean, as_of)
    day = (dt.date.fromisoformat(as_of[:10]) - dt.timedelta(days=1)).isoformat()
    return (read_daily_clean(spark, clean)
            .filter(F.col("load_day") == F.lit(day).cast("date"))
            .select(*DAILY_COLUMNS))


CHANNEL_STATS_DAILY_CLEAN_SQL = """
SELECT DISTINCT crawl_date, follower, following, mid, video_counts FROM channel_crawls
WHERE year = 2026 AND month = 3 AND day = 31
"""


CHANNEL_TAG_CELLS_SQL = """
WITH m AS (SELECT mid, crawl_date, unnest(tag) AS m FROM channel_crawls WHERE len(tag) > 0),
c AS (SELECT mid, crawl_date, unnest(map_keys(m)) AS q, unnest(map_values(m)) AS v FROM m),
l AS (SELECT mid, q, arg_max(v, (crawl_date, v)) AS v FROM c GROUP BY mid, q)
SELECT mid, map_from_entries(list((q, v))) AS tags FROM l GROUP BY mid
"""

CHANNEL_CRAWL_LANDING_CHECK_SQL = r"""
WITH r AS (SELECT make_date(year, month, day) AS landing_day, * FROM channel_crawls),
c AS (SELECT landing_day, mid, crawl_date, follower, following, video_counts, tag, year, month, day,
             count(*) AS copies FROM r GROUP BY ALL),
t AS (SELECT landing_day, mid, crawl_date, count(*) AS versions FROM c GROUP BY ALL),
b AS (SELECT landing_day, count(*) AS rows,
             count(*) FILTER (WHERE NOT coalesce(regexp_full_match(crawl_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND CAST(try_strptime(crawl_date, '%Y-%m-%d %H:%M:%S') AS DATE) = landing_day, false)) AS late,
             count(*) FILTER (WHERE NOT coalesce(regexp_full_match(crawl_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND try_strptime(crawl_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_date
      FROM r GROUP BY landing_day)
SELECT b.landing_day, b.rows::BIGINT AS rows, b.late::BIGINT AS late,
       coalesce((SELECT sum(copies - 1) FROM c WHERE c.landing_day = b.landing_day), 0)::BIGINT AS repeated,
       coalesce((SELECT count(*) FROM t WHERE t.landing_day = b.landing_day AND versions > 1), 0)::BIGINT AS tied,
       b.bad_date::BIGINT AS bad_date
FROM b
"""

CHANNEL_CRAWL_STREAM_DEDUP_SQL = """
SELECT DISTINCT mid, crawl_date, follower, following, video_counts FROM channel_crawls
"""

CHANNEL_LATEST_STREAM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY crawl_date DESC, follower DESC NULLS LAST,
                  video_counts DESC NULLS LAST, following DESC NULLS LAST) AS rn FROM channel_crawls)
SELECT mid, crawl_date, follower, following, video_counts FROM r WHERE rn = 1
"""


CHANNEL_LATEST_SNAPSHOT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY crawl_date DESC, follower DESC NULLS LAST,
                  video_counts DESC NULLS LAST, following DESC NULLS LAST) AS rn FROM channel_crawls)
SELECT mid, follower, video_counts, crawl_date,
       list_max(list_transform(tag, lambda m: m['游戏'])) AS "tag:game",
       list_max(list_transform(tag, lambda m: m['生活'])) AS "tag:life",
       list_max(list_transform(tag, lambda m: m['知识'])) AS "tag:knowledge",
       list_max(list_transform(tag, lambda m: m['美食'])) AS "tag:food",
       list_max(list_transform(tag, lambda m: m['音乐'])) AS "tag:music",
       list_max(list_transform(tag, lambda m: m['纪录片'])) AS "tag:documentary"
FROM r WHERE rn = 1
"""
