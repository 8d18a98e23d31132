"""Comment markup reports: cleaned text, per-video text files, density, senders."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.markup import (
    comment_count, comment_fields, comment_texts, decode_entities, markup_text,
)
from millrace.functions.text import trim_white
from millrace.operators.latest import latest_per_key, top_k_per_key
from millrace.session import job_dir, prepare
from millrace.sinks.objects import with_objects
from millrace.tables import read_table


def danmu_markup_clean(docs: DataFrame) -> DataFrame:
    """One row per fetch: plain comment text (one comment per line) and its count."""
    return docs.select("fetch_id", "cid", "bv", "mid", markup_text("xml").alias("text"),
                       comment_count("xml").alias("comment_count"))


# Same rules written for DuckDB's regular expressions.
DANMU_MARKUP_CLEAN_SQL = r"""
SELECT fetch_id, cid, bv, mid,
  replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(xml,
      '^.*?</source>', '', 's'), '</i>', '', 'g'), '<d\b[^>]*>', '', 'g'), '<d\b[^>]*$', ''),
      '</d>', chr(10)) AS text,
  ((length(xml) - length(replace(xml, '</d>', ''))) // 4)::BIGINT AS comment_count
FROM danmu_xml
"""


def latest_fetch(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest fetch per key: greatest fetched_at, ties by greater fetch_id.

    The fetch is picked on narrow columns, so of each document only the latest is looked at.
    """
    last = docs.groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last"))
    return docs.join(last.select("last.fetch_id"), "fetch_id", "left_semi")


def danmu_text_per_video(docs: DataFrame) -> DataFrame:
    """Latest cleaned comment text per (channel, video)."""
    latest = latest_fetch(docs, ["mid", "bv"])
    return latest.select("mid", "bv", "fetch_id", markup_text("xml").alias("text"),
                         comment_count("xml").alias("comment_count"))


def danmu_density_per_minute(docs: DataFrame) -> DataFrame:
    """Per video (latest fetch), comments per minute of playback."""
    minutes = F.transform(comment_fields("xml"), lambda p: F.floor(
        F.split(p, ",").getItem(0).try_cast("double") / 60).cast("int"))
    return (latest_fetch(docs, ["bv"]).select("bv", F.explode(minutes).alias("minute"))
                  .filter(F.col("minute").isNotNull())
                  .groupBy("bv", "minute").agg(F.count(F.lit(1)).alias("comments")))


# Two Chinese characters side by side (overlapping pairs too), or a run of letters and digits.
PAIRS, RUNS = "(?=([\u4e00-\u9fff]{2}))", "([a-z0-9]{2,})"


def channel_keywords(docs: DataFrame, top: int = 10) -> DataFrame:
    """The terms by which each channel's comments differ most from those of other channels.

    A term's score is its number of occurrences in the latest comments of the channel's videos,
    times the logarithm of the share of channels that don't need it: all channels by those
    with the term. Terms of all channels score 0 and are left out.
    """
    texts = latest_fetch(docs, ["bv"]).select("mid", F.explode(comment_texts("xml")).alias("text"))
    text = F.translate(decode_entities("text"), string.ascii_uppercase, string.ascii_lowercase)
    terms = F.concat(*(F.regexp_extract_all(text, F.lit(p), 1) for p in (PAIRS, RUNS)))
    counts = texts.select("mid", F.explode(terms).alias("term")).groupBy("mid", "term").agg(
        F.count(F.lit(1)).alias("occurrences"))
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("channels"))
    everyone = counts.agg(F.count_distinct("mid").alias("n")).scalar()
    score = F.round(F.col("occurrences") * F.ln(everyone / F.col("channels")), 6)
    scored = counts.join(spread, "term").withColumn("score", score).filter("score > 0")
    ranked = top_k_per_key(scored, ["mid"], [F.desc("score"), F.asc("term")], top)
    return ranked.select("mid", F.col("rank").cast("int").alias("rank"), "term", "occurrences", "channels", "score")


CHANNEL_KEYWORDS_SQL = r"""
WITH d AS (SELECT mid, xml FROM danmu_xml
           QUALIFY row_number() OVER (PARTITION BY bv ORDER BY fetched_at DESC, fetch_id DESC) = 1),
e AS (SELECT mid, unnest(regexp_extract_all(xml, '<d p="([^"]*)">(.*?)</d>', 2, 's')) AS raw FROM d),
c AS (SELECT mid, translate(replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
             '&apos;', chr(39)), '&amp;', '&'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM e),
t AS (SELECT mid, unnest(regexp_extract_all(text, '[a-z0-9]{2,}')) AS term FROM c
      UNION ALL SELECT mid, term FROM (SELECT mid, unnest(list_transform(range(1, length(text)),
                lambda i: substring(text, i, 2))) AS term FROM c)
      WHERE regexp_full_match(term, '[\x{4e00}-\x{9fff}]{2}')),
n AS (SELECT mid, term, count(*) AS occurrences FROM t GROUP BY 1, 2),
s AS (SELECT *, count(*) OVER (PARTITION BY term) AS channels, (SELECT count(DISTINCT mid) FROM n) AS everyone FROM n),
r AS (SELECT *, round(occurrences * ln(everyone / channels), 6) AS score FROM s)
SELECT mid, (row_number() OVER (PARTITION BY mid ORDER BY score DESC, term))::INTEGER AS rank, term,
       occurrences::BIGINT AS occurrences, channels::BIGINT AS channels, score
FROM r WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY score DESC, term) <= 10
"""


DANMU_DENSITY_PER_MINUTE_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY bv ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM danmu_xml),
e AS (SELECT bv, unnest(regexp_extract_all(xml, '<d p="([^"]*)">(.*?)</d>', 1)) AS p FROM r WHERE rn = 1)
SELECT bv, floor(CAST(split_part(p, ',', 1) AS DOUBLE) / 60)::INTEGER AS minute, count(*)::BIGINT AS comments
FROM e GROUP BY bv, minute
"""


def _top_run(sorted_values) -> F.Column:
    """Length of the longest run of equal values in a sorted array (0 when empty)."""
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"),
                    F.lit(0).alias("best"))

    def step(acc, x):
        run = F.when(acc["prev"].eqNullSafe(x), acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), run.alias("run"),
                        F.greatest(acc["best"], run).alias("best"))

    return F.aggregate(sorted_values, init, step, lambda acc: acc["best"])


def danmu_distinct_senders(docs: DataFrame) -> DataFrame:
    """Per video (latest fetch): comments, distinct senders, top sender's comments.

    The counts are computed inside each document's row (sort, then one pass), so
    the latest-fetch pick shuffles three numbers per document, not the markup.
    """
    senders = F.sort_array(F.transform(comment_fields("xml"),
                                       lambda p: F.get(F.split(p, ","), F.lit(6))))
    per_doc = docs.select(
        "bv", "mid", "fetched_at", "fetch_id",
        F.size(senders).cast("bigint").alias("comments"),
        F.size(F.array_distinct(F.filter(senders, lambda x: x.isNotNull()))).cast("bigint")
         .alias("senders"),
        _top_run(F.filter(senders, lambda x: x.isNotNull())).cast("bigint").alias("top_sender_comments"))
    latest = latest_per_key(per_doc, ["bv"], ["fetched_at", "fetch_id"],
                            ["mid", "comments", "senders", "top_sender_comments"])
    return latest.select("bv", "mid", "comments", "senders", "top_sender_comments")


DANMU_DISTINCT_SENDERS_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY bv ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM danmu_xml),
l AS (SELECT bv, mid, regexp_extract_all(xml, '<d p="([^"]*)">(.*?)</d>', 1) AS ps FROM r WHERE rn = 1),
e AS (SELECT bv, split_part(unnest(ps), ',', 7) AS sender FROM l),
s AS (SELECT bv, sender, count(*) AS n FROM e GROUP BY bv, sender)
SELECT l.bv, l.mid, coalesce(sum(s.n), 0)::BIGINT AS comments, count(s.sender)::BIGINT AS senders,
       coalesce(max(s.n), 0)::BIGINT AS top_sender_comments
FROM l LEFT JOIN s ON l.bv = s.bv GROUP BY l.bv, l.mid
"""


def danmu_top_comments(docs: DataFrame, top: int = 50) -> DataFrame:
    """Most repeated comment texts over all fetches, entities decoded and trimmed."""
    texts = docs.select("bv", F.explode(comment_texts("xml")).alias("raw"))
    norm = texts.select("bv", trim_white(decode_entities("raw")).alias("text"))
    per = (norm.filter(F.length("text") > 0).groupBy("text")
               .agg(F.count(F.lit(1)).alias("occurrences"),
                    F.count_distinct("bv").alias("videos")))
    best = per.orderBy(F.desc("occurrences"), F.asc("text")).limit(top)
    w = Window.orderBy(F.desc("occurrences"), F.asc("text"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "text",
                       "occurrences", "videos")


# ---------------------------------------------------------------- runners

def _docs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "danmu_xml")


def run_danmu_markup_clean(spark: SparkSession, root: str) -> DataFrame:
    return danmu_markup_clean(_docs(spark, root))


def run_danmu_text_per_video(spark: SparkSession, root: str,
                             work: str | None = None) -> DataFrame:
    """Write one text object per (mid, bv) and return the rows written."""
    out = job_dir(spark, "danmu_text", work)
    rows = danmu_text_per_video(_docs(spark, root))
    with_objects(rows, f"{out}/text", ["mid", "bv"], "text").write.parquet(f"{out}/rows")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def run_channel_keywords(spark: SparkSession, root: str) -> DataFrame:
    return channel_keywords(_docs(spark, root))


def run_danmu_density_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return danmu_density_per_minute(_docs(spark, root))


def run_danmu_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    return danmu_distinct_senders(_docs(spark, root))


def run_danmu_top_comments(spark: SparkSession, root: str) -> DataFrame:
    return danmu_top_comments(_docs(spark, root))


DANMU_TEXT_PER_VIDEO_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY mid, bv ORDER BY fetched_at DESC, fetch_id DESC) AS rn
           FROM danmu_xml)
SELECT mid, bv, fetch_id,
  replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(xml,
      '^.*?</source>', '', 's'), '</i>', '', 'g'), '<d\b[^>]*>', '', 'g'), '<d\b[^>]*$', ''),
      '</d>', chr(10)) AS text,
  ((length(xml) - length(replace(xml, '</d>', ''))) // 4)::BIGINT AS comment_count
FROM r WHERE rn = 1
"""

DANMU_TOP_COMMENTS_SQL = r"""
WITH e AS (SELECT bv, unnest(regexp_extract_all(xml, '<d p="([^"]*)">(.*?)</d>', 2)) AS raw FROM danmu_xml),
n AS (SELECT bv, regexp_replace(replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'),
             '&quot;', '"'), '&apos;', chr(39)), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS text FROM e),
g AS (SELECT text, count(*) AS occurrences, count(DISTINCT bv) AS videos FROM n WHERE length(text) > 0 GROUP BY text)
SELECT row_number() OVER (ORDER BY occurrences DESC, text)::INTEGER AS rank, text,
       occurrences::BIGINT AS occurrences, videos::BIGINT AS videos
FROM g ORDER BY rank LIMIT 50
"""
