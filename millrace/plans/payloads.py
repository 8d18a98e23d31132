"""Raw API response bodies: health, flattening, channel records, refetch queue.

Bodies are parsed with declared schemas (``from_json``), never inferred.  A body
is usable ("good") when it is a complete JSON object whose code is 0 and whose
data member is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import CRAWL_FORMAT, to_crawl_text
from millrace.functions.fields import json_fields
from millrace.functions.payloads import payload_status
from millrace.session import job_dir, prepare
from millrace.tables import read_table

# Declared body schemas of the three endpoints.
VIEW_BODY = (
    "code bigint, message string, data struct<bvid string, title string, duration bigint, "
    "pubdate bigint, cid bigint, owner struct<mid string, name string>, "
    "stat struct<aid bigint, view bigint, danmaku bigint, reply bigint, favorite bigint, "
    "coin bigint, share bigint, like bigint, dislike bigint>>")
ARC_BODY = (
    "code bigint, data struct<list struct<tlist map<string, struct<tid bigint, count bigint, "
    "name string>>, vlist array<struct<bvid string, created bigint, title string>>>, "
    "page struct<pn bigint, ps bigint, count bigint>>")
RELATION_BODY = (
    "code bigint, data struct<mid string, following bigint, whisper bigint, black bigint, "
    "follower bigint>")


def id_text(body: str | Column, path: str) -> Column:
    """An id that a body holds at ``path`` as a JSON string or as an integer, as text.

    Strings stay unchanged, whatever they look like; integers give their decimal digits without
    sign. Booleans, fractions, lists and objects are no ids and give null.
    """
    value = F.try_variant_get(F.try_parse_json(body), path, "variant")
    kind, text = F.schema_of_variant(value), value.try_cast("string")
    # Integers beyond a bigint are decimals of 19 digits or more.
    integer = kind.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
    return F.when(kind == "STRING", text).when(integer, F.ltrim(text, F.lit("-")))


def with_status(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("status", payload_status("body"))


def api_payload_health(payloads: DataFrame) -> DataFrame:
    """Per endpoint and day: good, error and unparsable bodies, and mislabelled ones
    (HTTP 200 but not good)."""
    s = with_status(payloads)
    st = F.col("status")
    return (s.groupBy("endpoint", F.to_date("fetched_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("payloads"), F.count_if(st == "good").alias("good"),
                  F.count_if(st == "error").alias("errors"),
                  F.count_if(st == "unparsable").alias("unparsable"),
                  F.count_if((F.col("http_status") == 200) & (st != "good")).alias("mislabelled")))


# DuckDB states validity its own way: json_valid plus an object check.
PAYLOAD_STATUS_SQL = """
CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparsable'
     WHEN TRY_CAST(json_extract_string(body, '$.code') AS BIGINT) = 0
          AND json_extract(body, '$.data') IS NOT NULL
          AND json_type(json_extract(body, '$.data')) <> 'NULL' THEN 'good'
     ELSE 'error' END
"""

API_PAYLOAD_HEALTH_SQL = f"""
WITH s AS (SELECT *, {PAYLOAD_STATUS_SQL} AS status FROM api_payloads)
SELECT endpoint, CAST(fetched_at AS DATE) AS day, count(*)::BIGINT AS payloads,
       count(*) FILTER (WHERE status = 'good')::BIGINT AS good,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
       count(*) FILTER (WHERE status = 'unparsable')::BIGINT AS unparsable,
       count(*) FILTER (WHERE http_status = 200 AND status <> 'good')::BIGINT AS mislabelled
FROM s GROUP BY endpoint, day
"""


def _id_sql(path: str) -> str:
    """An id at ``path`` of a body: strings unchanged, integers without sign."""
    return f"""CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN json_extract_string(body, '{path}')
            WHEN json_type(body, '{path}') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
            THEN ltrim(json_extract_string(body, '{path}'), '-') END"""


def flatten_view_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat video records from 'view' bodies, and the quarantined rest.

    Returns (records, quarantine); quarantine holds payload_id and reason.
    """
    views = with_status(payloads.filter(F.col("endpoint") == "view"))
    quarantine = (views.filter(F.col("status") != "good")
                       .select("payload_id", F.col("status").alias("reason")))
    good = views.filter(F.col("status") == "good")
    b = F.from_json("body", VIEW_BODY)
    parsed = good.select("payload_id", "fetched_at", b.alias("b"), id_text("body", "$.data.owner.mid").alias("mid"))
    d = F.col("b.data")
    records = parsed.select(
        "payload_id", "mid", d["owner"]["name"].alias("owner"), d["title"].alias("title"), d["bvid"].alias("bv"),
        F.from_unixtime(d["pubdate"], CRAWL_FORMAT).alias("created_date"),
        to_crawl_text("fetched_at").alias("crawl_date"),
        d["duration"].alias("duration"), d["stat"]["view"].alias("views"),
        d["stat"]["favorite"].alias("favorites"), d["stat"]["like"].alias("likes"),
        d["stat"]["dislike"].alias("dislike"), d["stat"]["coin"].alias("coins"),
        d["cid"].alias("cid"), d["stat"]["danmaku"].alias("danmu_count"))
    return records, quarantine


VIDEO_PAYLOAD_FLATTEN_SQL = f"""
WITH s AS (SELECT *, {PAYLOAD_STATUS_SQL} AS status FROM api_payloads WHERE endpoint = 'view')
SELECT payload_id,
       {_id_sql('$.data.owner.mid')} AS mid,
       json_extract_string(body, '$.data.owner.name') AS owner,
       json_extract_string(body, '$.data.title') AS title,
       json_extract_string(body, '$.data.bvid') AS bv,
       strftime(to_timestamp(TRY_CAST(json_extract(body, '$.data.pubdate') AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_date,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS crawl_date,
       TRY_CAST(json_extract(body, '$.data.duration') AS BIGINT) AS duration,
       TRY_CAST(json_extract(body, '$.data.stat.view') AS BIGINT) AS views,
       TRY_CAST(json_extract(body, '$.data.stat.favorite') AS BIGINT) AS favorites,
       TRY_CAST(json_extract(body, '$.data.stat.like') AS BIGINT) AS likes,
       TRY_CAST(json_extract(body, '$.data.stat.dislike') AS BIGINT) AS dislike,
       TRY_CAST(json_extract(body, '$.data.stat.coin') AS BIGINT) AS coins,
       TRY_CAST(json_extract(body, '$.data.cid') AS BIGINT) AS cid,
       TRY_CAST(json_extract(body, '$.data.stat.danmaku') AS BIGINT) AS danmu_count
FROM s WHERE status = 'good'
"""


def channel_payload_records(payloads: DataFrame) -> DataFrame:
    """Channel records from relation and search bodies: follower figures, or the
    category list as single-key maps ordered by numeric category id."""
    good = with_status(payloads.filter(F.col("endpoint").isin("relation_stat", "arc_search")))
    good = good.filter(F.col("status") == "good")
    crawl_date = F.date_format(F.date_trunc("hour", "fetched_at"), CRAWL_FORMAT)
    rel = F.from_json("body", RELATION_BODY)["data"]
    tlist = F.from_json("body", ARC_BODY)["data"]["list"]["tlist"]
    entries = F.filter(F.map_entries(tlist),
                       lambda e: e["value"].isNotNull() & e["value"]["name"].isNotNull())
    keyed = F.transform(entries, lambda e: F.struct(
        e["key"].try_cast("bigint").alias("k"), e["key"].alias("key"),
        e["value"]["name"].alias("name"), e["value"]["count"].alias("count")))
    tags = F.transform(F.sort_array(keyed), lambda x: F.create_map(x["name"], x["count"]))
    is_rel = F.col("endpoint") == "relation_stat"
    empty = F.array().cast("array<map<string,bigint>>")
    return good.select(
        "payload_id", F.col("request_key").alias("mid"), "endpoint",
        F.when(is_rel, rel["follower"]).alias("follower"),
        F.when(is_rel, rel["following"]).alias("following"),
        crawl_date.alias("crawl_date"),
        F.when(is_rel, F.lit(None).cast("array<map<string,bigint>>"))
         .otherwise(F.coalesce(tags, empty)).alias("tag"))


def relation_mid_resolve(payloads: DataFrame) -> DataFrame:
    """Channel id of relation bodies (number or text) as text, checked against the
    request key."""
    good = with_status(payloads.filter(F.col("endpoint") == "relation_stat"))
    good = good.filter(F.col("status") == "good")
    rel = F.from_json("body", RELATION_BODY)["data"]
    body_mid = id_text("body", "$.data.mid")
    return good.select("payload_id", "request_key", body_mid.alias("body_mid"),
                       rel["follower"].alias("follower"),
                       (body_mid == F.col("request_key")).alias("matches"))


RELATION_MID_RESOLVE_SQL = f"""
WITH s AS (SELECT *, {PAYLOAD_STATUS_SQL} AS status FROM api_payloads WHERE endpoint = 'relation_stat'),
g AS (SELECT payload_id, request_key,
        {_id_sql('$.data.mid')} AS body_mid,
        TRY_CAST(json_extract(body, '$.data.follower') AS BIGINT) AS follower
      FROM s WHERE status = 'good')
SELECT payload_id, request_key, body_mid, follower, body_mid = request_key AS matches FROM g
"""


def payload_refetch_queue(payloads: DataFrame) -> DataFrame:
    """Request keys whose latest fetch failed, with the failures since the last good one.

    Two aggregations and one join, all keyed by (endpoint, request_key): partial
    aggregation absorbs hot keys, and AQE splits a skewed join partition.
    """
    keys = ["endpoint", "request_key"]
    s = with_status(payloads)
    at = F.struct(F.col("fetched_at").alias("t"), F.col("payload_id").alias("id"))
    per = s.groupBy(*keys).agg(
        F.max(F.struct(F.col("fetched_at").alias("t"), F.col("payload_id").alias("id"),
                       "http_status", "status")).alias("last"),
        F.max(F.when(F.col("status") == "good", at)).alias("good"))
    failing = per.filter(F.col("last.status") != "good")
    after = (s.join(failing.select(*keys, "good"), keys)
              .filter((F.col("status") != "good")
                      & (F.col("good").isNull() | (at > F.col("good"))))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("failed_in_row")))
    return failing.join(after, keys).select(
        *keys, F.col("last.id").alias("payload_id"), F.col("last.t").alias("fetched_at"),
        F.col("last.http_status").alias("http_status"), F.col("last.status").alias("reason"),
        "failed_in_row", F.col("good.t").alias("last_good_at"))


PAYLOAD_REFETCH_QUEUE_SQL = f"""
WITH s AS (SELECT *, {PAYLOAD_STATUS_SQL} AS status FROM api_payloads),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint, request_key ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM s),
lg AS (SELECT endpoint, request_key, max(fetched_at) FILTER (WHERE status = 'good') AS last_good_at,
              arg_max(payload_id, (fetched_at, payload_id)) FILTER (WHERE status = 'good') AS last_good_id
       FROM s GROUP BY endpoint, request_key),
f AS (SELECT r.endpoint, r.request_key, r.payload_id, r.fetched_at, r.http_status, r.status AS reason,
             lg.last_good_at, lg.last_good_id
      FROM r JOIN lg USING (endpoint, request_key) WHERE r.rn = 1 AND r.status <> 'good')
SELECT f.endpoint, f.request_key, f.payload_id, f.fetched_at, f.http_status, f.reason,
       (SELECT count(*) FROM s WHERE s.endpoint = f.endpoint AND s.request_key = f.request_key
          AND s.status <> 'good' AND (f.last_good_at IS NULL OR (s.fetched_at, s.payload_id) > (f.last_good_at, f.last_good_id)))::BIGINT AS failed_in_row,
       f.last_good_at
FROM f
"""


def payload_schema_report(payloads: DataFrame) -> DataFrame:
    """Per endpoint, every path in the bodies with each type found there, in how many bodies and when.

    Bodies that aren't one complete JSON value give nothing; error replies count.
    """
    found = payloads.select("endpoint", "fetched_at", F.explode(json_fields("body")).alias("f"))
    return found.groupBy("endpoint", "f.path", "f.type").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))


PAYLOAD_SCHEMA_REPORT_SQL = r"""
WITH b AS MATERIALIZED (SELECT payload_id, endpoint, fetched_at, body FROM api_payloads WHERE json_valid(body)),
f AS (SELECT DISTINCT payload_id, endpoint, fetched_at,
             replace(regexp_replace(fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
             CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type) WHEN type = 'VARCHAR' THEN 'string'
                  WHEN regexp_full_match(atom::VARCHAR, '-?\d+') THEN 'integer' ELSE 'decimal' END AS type
      FROM b, json_tree(b.body))
SELECT endpoint, path, type, count(*)::BIGINT AS payloads, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM f GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- runners

def _payloads(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "api_payloads")


def run_api_payload_health(spark: SparkSession, root: str) -> DataFrame:
    return api_payload_health(_payloads(spark, root))


def run_video_payload_flatten(spark: SparkSession, root: str,
                              work: str | None = None) -> DataFrame:
    """Flatten view bodies; quarantined bodies are written beside the records."""
    records, quarantine = flatten_view_payloads(_payloads(spark, root))
    out = job_dir(spark, "video_payload_flatten", work)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return records


def run_channel_payload_records(spark: SparkSession, root: str) -> DataFrame:
    return channel_payload_records(_payloads(spark, root))


def run_relation_mid_resolve(spark: SparkSession, root: str) -> DataFrame:
    return relation_mid_resolve(_payloads(spark, root))


def run_payload_refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    return payload_refetch_queue(_payloads(spark, root))


def run_payload_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return payload_schema_report(_payloads(spark, root))
