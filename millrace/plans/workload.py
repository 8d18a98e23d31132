"""Warehouse workload reports over the query logs: peak slot concurrency, the hourly
queue report, utilization, spills, cache hits, fingerprints, sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import sql_fingerprint
from millrace.operators.intervals import interval_peaks, split_by_day
from millrace.operators.latest import top_k_per_key
from millrace.operators.sessions import sessionize
from millrace.session import prepare
from millrace.tables import read_table

# End of the reporting window used when none is given: the end of the log span.
DEFAULT_END = "2026-03-15 00:00:00"
WEEK_SECONDS = 604_800


def _micros_to_sec(c) -> F.Column:
    return F.col(c) / F.lit(1_000_000.0)


def interval_peak_concurrency(queries: DataFrame, config: DataFrame, end: str = DEFAULT_END,
                              seconds: int = WEEK_SECONDS, min_class: int = 4,
                              min_user: int = 1) -> DataFrame:
    """Per user service class and hour: the peak slots and queries held at once over
    the ``seconds`` whole-second instants before ``end``, with the configured slots.
    """
    cfg = config.filter(F.col("service_class") > min_class).select(
        "service_class", "num_query_tasks")
    active = (queries.filter((F.col("userid") > min_user) & (F.col("service_class") > min_class))
                     .join(cfg, "service_class"))
    peaks = interval_peaks(active, ["service_class"], "service_class_start_time",
                           "service_class_end_time", "slot_count", end, seconds)
    return (peaks.join(cfg, "service_class")
                 .select("service_class", F.col("bucket_start").alias("exec_hour"),
                         F.col("num_query_tasks").alias("max_wlm_concurrency"),
                         F.col("max_weight").alias("max_service_class_slots"),
                         F.col("max_count").alias("max_queries")))


# Independent form: evaluate the active set at candidate instants only (every
# clipped start and every hour start), where the maximum of an hour must occur.
INTERVAL_PEAK_SQL = f"""
WITH g AS (SELECT (epoch_us(TIMESTAMP '{DEFAULT_END}') // 1000000)::BIGINT AS ge),
q AS (SELECT w.service_class, w.slot_count, c.num_query_tasks,
             ((epoch_us(service_class_start_time) + 999999) // 1000000)::BIGINT AS s,
             ((epoch_us(service_class_end_time) + 999999) // 1000000)::BIGINT AS e
      FROM wlm_queries w JOIN wlm_config c ON w.service_class = c.service_class
      WHERE w.userid > 1 AND w.service_class > 4 AND service_class_end_time IS NOT NULL),
cand AS (
  SELECT DISTINCT service_class, greatest(s, ge - {WEEK_SECONDS}) AS t FROM q, g
  WHERE greatest(s, ge - {WEEK_SECONDS}) < least(e, ge)
  UNION
  SELECT DISTINCT q.service_class, h.t FROM (SELECT DISTINCT service_class FROM q) q, g,
         (SELECT unnest(range((SELECT ge FROM g) - {WEEK_SECONDS}, (SELECT ge FROM g), 3600)) AS t) h),
act AS (SELECT cand.service_class, cand.t, sum(q.slot_count) AS slots, count(*) AS n
        FROM cand JOIN q ON q.service_class = cand.service_class AND q.s <= cand.t AND cand.t < q.e
        GROUP BY cand.service_class, cand.t)
SELECT a.service_class, to_timestamp((t // 3600) * 3600)::TIMESTAMP AS exec_hour,
       any_value(c.num_query_tasks) AS max_wlm_concurrency,
       max(slots)::BIGINT AS max_service_class_slots, max(n)::BIGINT AS max_queries
FROM act a JOIN wlm_config c ON a.service_class = c.service_class
GROUP BY a.service_class, exec_hour
"""

USAGE_MEASURES = ("num_query", "n_ev", "avg_q_sec", "avg_e_sec", "avg_pct_cpu", "max_pct_cpu",
                  "max_spill", "sum_spill_mb", "sum_row_scan", "sum_join_rows",
                  "sum_nl_join_rows", "sum_ret_rows", "sum_spec_mb")


def _day_before(as_of: str) -> str:
    day = dt.datetime.fromisoformat(as_of).date() - dt.timedelta(days=1)
    return f"{day.isoformat()} 00:00:00"


def hourly_usage(queries: DataFrame, metrics: DataFrame, log: DataFrame,
                 as_of: str, min_class: int = 5) -> DataFrame:
    """Per (hour, service class) since the start of the day before ``as_of``:
    completed and evicted counts, waits and resource sums; class 0 holds the
    statements answered from an earlier query's cached result."""
    since = F.lit(_day_before(as_of)).cast("timestamp")
    m = metrics.select("userid", "service_class", "query", "query_cpu_usage_percent",
                       "query_temp_blocks_to_disk", "scan_row_count", "join_row_count",
                       "nested_loop_join_row_count", "return_row_count", "spectrum_scan_size_mb")
    q = (queries.filter((F.col("service_class") > min_class) & (F.col("exec_start_time") >= since))
                .join(m, ["userid", "service_class", "query"], "left"))
    state = F.col("final_state")
    usage = q.groupBy(F.date_trunc("hour", "exec_start_time").cast("timestamp").alias("exec_hour"),
                      "service_class").agg(
        F.count_if(state == "Completed").alias("num_query"),
        F.count_if(state == "Evicted").alias("n_ev"),
        F.avg(_micros_to_sec("total_queue_time")).alias("avg_q_sec"),
        F.avg(_micros_to_sec("total_exec_time")).alias("avg_e_sec"),
        F.avg(F.col("query_cpu_usage_percent").cast("double")).alias("avg_pct_cpu"),
        F.max("query_cpu_usage_percent").cast("decimal(38,2)").alias("max_pct_cpu"),
        F.max("query_temp_blocks_to_disk").cast("bigint").alias("max_spill"),
        F.sum("query_temp_blocks_to_disk").cast("bigint").alias("sum_spill_mb"),
        F.sum("scan_row_count").cast("bigint").alias("sum_row_scan"),
        F.sum("join_row_count").cast("bigint").alias("sum_join_rows"),
        F.sum("nested_loop_join_row_count").cast("bigint").alias("sum_nl_join_rows"),
        F.sum("return_row_count").cast("bigint").alias("sum_ret_rows"),
        F.sum("spectrum_scan_size_mb").cast("bigint").alias("sum_spec_mb"))
    served = log.filter(F.col("source_query").isNotNull() & (F.col("starttime") >= since))
    sm = m.select(F.col("userid").alias("m_userid"), F.col("query").alias("m_query"),
                  "return_row_count")
    cached = served.join(sm, (served["userid"] == sm["m_userid"])
                         & (served["source_query"] == sm["m_query"]), "left")
    zero_d = F.lit(0).cast("double")
    zero_l = F.lit(0).cast("bigint")
    class0 = cached.groupBy(F.date_trunc("hour", "starttime").cast("timestamp").alias("exec_hour")).agg(
        F.count_if(F.col("aborted") == 0).alias("num_query"),
        F.count_if(F.col("aborted") == 1).alias("n_ev"),
        F.avg(_micros_to_sec("elapsed")).alias("avg_e_sec"),
        F.sum("return_row_count").cast("bigint").alias("sum_ret_rows"))
    class0 = class0.select(
        "exec_hour", F.lit(0).alias("service_class"), "num_query", "n_ev",
        zero_d.alias("avg_q_sec"), "avg_e_sec", zero_d.alias("avg_pct_cpu"),
        F.lit(0).cast("decimal(38,2)").alias("max_pct_cpu"), zero_l.alias("max_spill"),
        zero_l.alias("sum_spill_mb"), zero_l.alias("sum_row_scan"), zero_l.alias("sum_join_rows"),
        zero_l.alias("sum_nl_join_rows"), "sum_ret_rows", zero_l.alias("sum_spec_mb"))
    return usage.unionByName(class0)


def hourly_queue_report(usage: DataFrame, peak: DataFrame) -> DataFrame:
    """Usage per (hour, class) with the peak concurrency columns, newest hour first."""
    p = peak.select("exec_hour", "service_class", "max_wlm_concurrency",
                    "max_service_class_slots")
    return (usage.join(p, ["exec_hour", "service_class"], "left")
                 .select("exec_hour", "service_class", *USAGE_MEASURES,
                         F.col("max_wlm_concurrency").cast("int"),
                         F.col("max_service_class_slots").cast("bigint"))
                 .orderBy(F.desc("exec_hour"), F.asc("service_class")))


def class_slot_utilization_daily(queries: DataFrame, config: DataFrame,
                                 min_class: int = 4) -> DataFrame:
    """Per user service class and UTC day: slot-seconds used against configured."""
    cfg = config.select("service_class", "num_query_tasks")
    q = (queries.filter(F.col("service_class_end_time").isNotNull()
                        & (F.col("service_class") > min_class))
                .join(cfg, "service_class"))
    days = split_by_day(q, "service_class_start_time", "service_class_end_time")
    per = days.groupBy("day", "service_class").agg(
        F.sum(F.col("slot_count") * F.col("overlap_sec")).alias("used_slot_sec"),
        F.max("num_query_tasks").alias("slots"))
    cap = (F.col("slots").cast("bigint") * F.lit(86_400)).cast("bigint")
    return per.select("day", "service_class", F.col("used_slot_sec").cast("double"),
                      cap.alias("capacity_slot_sec"),
                      (F.col("used_slot_sec") / cap.cast("double")).alias("utilization"))


CLASS_SLOT_UTILIZATION_SQL = """
WITH q AS (SELECT w.service_class, slot_count, num_query_tasks,
                  epoch_us(service_class_start_time) AS s, epoch_us(service_class_end_time) AS e
           FROM wlm_queries w JOIN wlm_config c ON w.service_class = c.service_class
           WHERE service_class_end_time IS NOT NULL AND w.service_class > 4),
d AS (SELECT q.*, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS di FROM q WHERE e > s),
o AS (SELECT service_class, num_query_tasks, DATE '1970-01-01' + CAST(di AS INTEGER) AS day,
             slot_count * (least(e, (di + 1) * 86400000000) - greatest(s, di * 86400000000)) / 1e6 AS used
      FROM d)
SELECT day, service_class, sum(used)::DOUBLE AS used_slot_sec,
       (max(num_query_tasks) * 86400)::BIGINT AS capacity_slot_sec,
       sum(used) / (max(num_query_tasks) * 86400)::DOUBLE AS utilization
FROM o WHERE used > 0 GROUP BY day, service_class
"""


def class_spill_ratio(metrics: DataFrame) -> DataFrame:
    """Per service class, the percentage of measured queries that spilled to disk."""
    tb = F.col("query_temp_blocks_to_disk")
    per = metrics.groupBy("service_class").agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(tb > 0).alias("spilled"),
        F.count(tb).alias("measured"))
    ratio = (F.col("spilled").cast("decimal(20,3)") / F.col("measured").cast("decimal(20,3)")
             * F.lit(100))
    pct = F.when(F.col("measured") > 0, F.round(ratio, 3)).cast("decimal(38,3)")
    return per.select("service_class", "queries", "spilled", "measured", pct.alias("pct_spilled"))


CLASS_SPILL_RATIO_SQL = """
SELECT service_class, count(*)::BIGINT AS queries,
       count(*) FILTER (WHERE query_temp_blocks_to_disk > 0)::BIGINT AS spilled,
       count(query_temp_blocks_to_disk)::BIGINT AS measured,
       CASE WHEN count(query_temp_blocks_to_disk) > 0 THEN
         CAST(round(100.0 * count(*) FILTER (WHERE query_temp_blocks_to_disk > 0) / count(query_temp_blocks_to_disk), 3) AS DECIMAL(38,3)) END AS pct_spilled
FROM query_metrics GROUP BY service_class
"""


def cache_hit_ratio_daily(log: DataFrame) -> DataFrame:
    """Per day and user: statements and how many were answered from cached results."""
    hit = F.col("source_query").isNotNull()
    per = log.groupBy(F.to_date("starttime").alias("day"), "userid").agg(
        F.count(F.lit(1)).alias("statements"), F.count_if(hit).alias("cached"),
        F.avg(F.when(hit, _micros_to_sec("elapsed"))).alias("avg_cached_sec"))
    return per.select("day", "userid", "statements", "cached",
                      (F.col("cached") / F.col("statements").cast("double")).alias("cached_ratio"),
                      "avg_cached_sec")


CACHE_HIT_RATIO_SQL = """
SELECT CAST(starttime AS DATE) AS day, userid, count(*)::BIGINT AS statements,
       count(source_query)::BIGINT AS cached, count(source_query)::DOUBLE / count(*) AS cached_ratio,
       avg(elapsed / 1e6) FILTER (WHERE source_query IS NOT NULL) AS avg_cached_sec
FROM query_log GROUP BY day, userid
"""


def query_text_fingerprints(log: DataFrame) -> DataFrame:
    """Statements grouped by normalised SQL text: counts, users, time, first seen."""
    return (log.withColumn("fingerprint", sql_fingerprint("substring"))
               .groupBy("fingerprint").agg(
                   F.count(F.lit(1)).alias("statements"),
                   F.count_distinct("userid").alias("users"),
                   (F.sum("elapsed") / F.lit(1_000_000.0)).alias("total_sec"),
                   F.min("starttime").cast("timestamp").alias("first_seen")))


QUERY_TEXT_FINGERPRINTS_SQL = r"""
WITH f AS (SELECT *, trim(regexp_replace(lower(regexp_replace(substring, '/\*.*?\*/', '', 'gs')), '[ \t\n\r\f\v]+', ' ', 'g')) AS fingerprint
           FROM query_log)
SELECT fingerprint, count(*)::BIGINT AS statements, count(DISTINCT userid)::BIGINT AS users,
       sum(elapsed) / 1e6 AS total_sec, min(starttime) AS first_seen
FROM f GROUP BY fingerprint
"""


def evicted_query_hops(queries: DataFrame) -> DataFrame:
    """Queries that visited more than one service class, classes in visit order."""
    visit = F.struct(F.col("service_class_start_time").alias("t"),
                     F.col("service_class").alias("c"), F.col("final_state").alias("s"))
    per = (queries.groupBy("query")
                  .agg(F.min("userid").alias("userid"), F.count(F.lit(1)).alias("visits"),
                       F.sort_array(F.collect_list(visit)).alias("v"),
                       (F.sum("total_queue_time") / F.lit(1_000_000.0)).alias("total_queue_sec"))
                  .filter(F.col("visits") >= 2))
    return per.select("query", "userid", "visits",
                      F.transform("v", lambda x: x["c"]).alias("classes"),
                      F.element_at("v", -1)["s"].alias("final_state"), "total_queue_sec")


EVICTED_QUERY_HOPS_SQL = """
SELECT query, min(userid) AS userid, count(*)::BIGINT AS visits,
       list(service_class ORDER BY service_class_start_time, service_class) AS classes,
       (list(final_state ORDER BY service_class_start_time, service_class))[-1] AS final_state,
       sum(total_queue_time) / 1e6 AS total_queue_sec
FROM wlm_queries GROUP BY query HAVING count(*) >= 2
"""


def longest_queries_daily(queries: DataFrame, k: int = 10) -> DataFrame:
    """Per day and service class, the ``k`` longest-running queries."""
    q = (queries.filter(F.col("total_exec_time").isNotNull())
                .withColumn("day", F.to_date("exec_start_time")))
    ranked = top_k_per_key(q, ["day", "service_class"],
                           [F.desc("total_exec_time"), F.asc("query")], k)
    return ranked.select("day", "service_class", F.col("rank").cast("int"), "query", "userid",
                         _micros_to_sec("total_exec_time").alias("exec_sec"))


LONGEST_QUERIES_SQL = """
WITH r AS (SELECT CAST(exec_start_time AS DATE) AS day, service_class, query, userid, total_exec_time,
                  row_number() OVER (PARTITION BY CAST(exec_start_time AS DATE), service_class
                                     ORDER BY total_exec_time DESC, query) AS rank
           FROM wlm_queries WHERE total_exec_time IS NOT NULL)
SELECT day, service_class, rank::INTEGER AS rank, query, userid, total_exec_time / 1e6 AS exec_sec
FROM r WHERE rank <= 10
"""


def user_queue_wait_daily(queries: DataFrame) -> DataFrame:
    """Per day and user: queries queued, share that waited, average and worst wait."""
    q = queries.filter(F.col("userid") > 1)
    return q.groupBy(F.to_date("queue_start_time").alias("day"), "userid").agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(F.col("total_queue_time") > 0).alias("waited"),
        F.avg(_micros_to_sec("total_queue_time")).alias("avg_wait_sec"),
        (F.max("total_queue_time") / F.lit(1_000_000.0)).alias("max_wait_sec"))


USER_QUEUE_WAIT_SQL = """
SELECT CAST(queue_start_time AS DATE) AS day, userid, count(*)::BIGINT AS queries,
       count(*) FILTER (WHERE total_queue_time > 0)::BIGINT AS waited,
       avg(total_queue_time / 1e6) AS avg_wait_sec, max(total_queue_time) / 1e6 AS max_wait_sec
FROM wlm_queries WHERE userid > 1 GROUP BY day, userid
"""


def exec_time_quantiles(queries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of execution seconds per day and service class."""
    q = queries.filter(F.col("total_exec_time").isNotNull())
    p = F.percentile_approx(_micros_to_sec("total_exec_time"), [0.5, 0.9, 0.99], accuracy)
    per = q.groupBy(F.to_date("exec_start_time").alias("day"), "service_class").agg(
        F.count(F.lit(1)).alias("n"), p.alias("p"))
    return per.select("day", "service_class", "n", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def sessionized_user_activity(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's statements grouped into sessions split by ``gap_minutes`` of silence."""
    s = sessionize(log, ["userid"], "starttime", "endtime", gap_minutes * 60,
                   tie_break=["endtime", "query", "xid", "pid"])
    return s.groupBy("userid", "session_start").agg(
        F.max("endtime").cast("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("source_query").isNotNull()).alias("cached"))


SESSIONIZED_USER_ACTIVITY_SQL = """
WITH o AS (SELECT *, max(endtime) OVER (PARTITION BY userid ORDER BY starttime, endtime, query, xid, pid
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
           FROM query_log),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR starttime > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM o),
s AS (SELECT *, sum(new) OVER (PARTITION BY userid ORDER BY starttime, endtime, query, xid, pid
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT userid, min(starttime) AS session_start, max(endtime) AS session_end,
       count(*)::BIGINT AS statements, count(source_query)::BIGINT AS cached
FROM s GROUP BY userid, sid
"""


# ---------------------------------------------------------------- runners

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def run_interval_peak_concurrency(spark: SparkSession, root: str,
                                  end: str = DEFAULT_END) -> DataFrame:
    return interval_peak_concurrency(_t(spark, root, "wlm_queries"),
                                     _t(spark, root, "wlm_config"), end)


def run_hourly_queue_report(spark: SparkSession, root: str,
                            as_of: str | None = None) -> DataFrame:
    """The report as of a time, by default now: queries since the day before, peaks of a week."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    queries, config = _t(spark, root, "wlm_queries"), _t(spark, root, "wlm_config")
    usage = hourly_usage(queries, _t(spark, root, "query_metrics"),
                         _t(spark, root, "query_log"), as_of)
    return hourly_queue_report(usage, interval_peak_concurrency(queries, config, as_of))


def run_class_slot_utilization_daily(spark: SparkSession, root: str) -> DataFrame:
    return class_slot_utilization_daily(_t(spark, root, "wlm_queries"),
                                        _t(spark, root, "wlm_config"))


def run_class_spill_ratio(spark: SparkSession, root: str) -> DataFrame:
    return class_spill_ratio(_t(spark, root, "query_metrics"))


def run_cache_hit_ratio_daily(spark: SparkSession, root: str) -> DataFrame:
    return cache_hit_ratio_daily(_t(spark, root, "query_log"))


def run_query_text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return query_text_fingerprints(_t(spark, root, "query_log"))


def run_evicted_query_hops(spark: SparkSession, root: str) -> DataFrame:
    return evicted_query_hops(_t(spark, root, "wlm_queries"))


def run_longest_queries_daily(spark: SparkSession, root: str) -> DataFrame:
    return longest_queries_daily(_t(spark, root, "wlm_queries"))


def run_user_queue_wait_daily(spark: SparkSession, root: str) -> DataFrame:
    return user_queue_wait_daily(_t(spark, root, "wlm_queries"))


def run_exec_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return exec_time_quantiles(_t(spark, root, "wlm_queries"))


def run_sessionized_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return sessionized_user_activity(_t(spark, root, "query_log"))


HOURLY_QUEUE_REPORT_SQL = f"""
WITH u AS (
  SELECT date_trunc('hour', exec_start_time) AS exec_hour, w.service_class,
         count(*) FILTER (WHERE final_state = 'Completed')::BIGINT AS num_query,
         count(*) FILTER (WHERE final_state = 'Evicted')::BIGINT AS n_ev,
         avg(total_queue_time / 1e6) AS avg_q_sec, avg(total_exec_time / 1e6) AS avg_e_sec,
         avg(CAST(query_cpu_usage_percent AS DOUBLE)) AS avg_pct_cpu,
         CAST(max(query_cpu_usage_percent) AS DECIMAL(38,2)) AS max_pct_cpu,
         max(query_temp_blocks_to_disk)::BIGINT AS max_spill,
         sum(query_temp_blocks_to_disk)::BIGINT AS sum_spill_mb,
         sum(scan_row_count)::BIGINT AS sum_row_scan, sum(join_row_count)::BIGINT AS sum_join_rows,
         sum(nested_loop_join_row_count)::BIGINT AS sum_nl_join_rows,
         sum(return_row_count)::BIGINT AS sum_ret_rows, sum(spectrum_scan_size_mb)::BIGINT AS sum_spec_mb
  FROM wlm_queries w LEFT JOIN query_metrics m
    ON w.userid = m.userid AND w.service_class = m.service_class AND w.query = m.query
  WHERE w.service_class > 5 AND exec_start_time >= TIMESTAMP '{_day_before(DEFAULT_END)}'
  GROUP BY 1, 2),
c AS (
  SELECT date_trunc('hour', starttime) AS exec_hour, 0 AS service_class,
         count(*) FILTER (WHERE aborted = 0)::BIGINT AS num_query,
         count(*) FILTER (WHERE aborted = 1)::BIGINT AS n_ev, 0.0::DOUBLE AS avg_q_sec,
         avg(elapsed / 1e6) AS avg_e_sec, 0.0::DOUBLE AS avg_pct_cpu,
         CAST(0 AS DECIMAL(38,2)) AS max_pct_cpu, 0::BIGINT AS max_spill, 0::BIGINT AS sum_spill_mb,
         0::BIGINT AS sum_row_scan, 0::BIGINT AS sum_join_rows, 0::BIGINT AS sum_nl_join_rows,
         sum(m.return_row_count)::BIGINT AS sum_ret_rows, 0::BIGINT AS sum_spec_mb
  FROM query_log l LEFT JOIN query_metrics m ON l.userid = m.userid AND l.source_query = m.query
  WHERE l.source_query IS NOT NULL AND starttime >= TIMESTAMP '{_day_before(DEFAULT_END)}'
  GROUP BY 1),
p AS ({INTERVAL_PEAK_SQL}),
a AS (SELECT * FROM u UNION ALL SELECT * FROM c)
SELECT a.*, p.max_wlm_concurrency, p.max_service_class_slots
FROM a LEFT JOIN p ON a.exec_hour = p.exec_hour AND a.service_class = p.service_class
"""
