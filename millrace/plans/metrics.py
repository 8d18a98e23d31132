"""Cluster metric reports: three-period threshold alarms, five-minute rollups,
gaps in series, and arrival lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import epoch_micros
from millrace.operators.periods import consecutive_runs
from millrace.operators.series import with_previous_time
from millrace.session import prepare
from millrace.tables import read_table

SERIES = ("cluster_id", "metric_name")
# Alarm thresholds per metric: a period alarms when its average is above these.
THRESHOLDS = {"CPUUtilization": 95.0, "PercentageDiskSpaceUsed": 85.0}
PERIOD_SECONDS = 300


def threshold_of(metric: Column, thresholds: dict[str, float]) -> Column:
    """The alarm threshold of a metric name, null for metrics that never alarm."""
    out = None
    for name, value in thresholds.items():
        out = (F.when(metric == name, F.lit(value)) if out is None
               else out.when(metric == name, F.lit(value)))
    return out


def period_index(ts, seconds: int = PERIOD_SECONDS) -> Column:
    """Index of the epoch-aligned period of ``seconds`` holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def period_averages(points: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Mean of the non-null values per series and period; periods without a value
    do not exist.  Every row counts, repeats included."""
    return (points.filter(F.col("value").isNotNull())
                  .groupBy(*SERIES, period_index("ts", seconds).alias("period"))
                  .agg(F.avg("value").alias("avg_value")))


def alarm_runs(averages: DataFrame, thresholds: dict[str, float] = THRESHOLDS,
               periods: int = 3, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Periods that end a run of at least ``periods`` consecutive periods, all above
    their metric's threshold (equal is not above; a missing period breaks a run)."""
    thr = threshold_of(F.col("metric_name"), thresholds)
    above = averages.filter(F.col("avg_value") > thr)
    runs = consecutive_runs(above, list(SERIES), "period")
    return (runs.filter(F.col("run_length") >= periods)
                .select(*SERIES,
                        F.timestamp_seconds(F.col("period") * seconds).alias("period_start"),
                        "avg_value", "run_length"))


def alarm_incidents(averages: DataFrame, thresholds: dict[str, float] = THRESHOLDS,
                    periods: int = 3, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Longest runs of at least ``periods`` adjacent periods above their metric's threshold.

    An incident opens when the last period that it takes for an alarm ends.
    """
    above = averages.filter(F.col("avg_value") > threshold_of(F.col("metric_name"), thresholds))
    runs = consecutive_runs(above, list(SERIES), "period")
    first = F.col("period") - F.col("run_length")
    found = runs.groupBy(*SERIES, first.alias("before")).agg(
        F.max("run_length").alias("periods"), F.max("avg_value").alias("peak_avg"))

    def end(period: Column) -> Column:
        return F.timestamp_seconds((period + 1) * seconds)

    return found.filter(F.col("periods") >= periods).select(
        *SERIES, end(F.col("before") + periods).alias("opened_at"),
        end(F.col("before") + F.col("periods")).alias("ended_at"), "periods", "peak_avg")


METRIC_INCIDENTS_SQL = """
WITH p AS (SELECT cluster_id, metric_name, epoch_us(ts) // 300000000 AS idx, avg(value) AS a
           FROM metric_points WHERE value IS NOT NULL GROUP BY 1, 2, 3),
q AS (SELECT *, idx - row_number() OVER (PARTITION BY cluster_id, metric_name ORDER BY idx) AS run
      FROM p WHERE metric_name = 'CPUUtilization' AND a > 95 OR metric_name = 'PercentageDiskSpaceUsed' AND a > 85)
SELECT cluster_id, metric_name, make_timestamp((min(idx) + 3) * 300000000) AS opened_at,
       make_timestamp((max(idx) + 1) * 300000000) AS ended_at, count(*)::INTEGER AS periods, max(a) AS peak_avg
FROM q GROUP BY cluster_id, metric_name, run HAVING count(*) >= 3
"""


def metric_alarm_threshold(points: DataFrame, thresholds: dict[str, float] = THRESHOLDS,
                           periods: int = 3, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Alarm periods of the three-period rule over a batch of metric points."""
    watched = points.filter(F.col("metric_name").isin(list(thresholds)))
    return alarm_runs(period_averages(watched, seconds), thresholds, periods, seconds)


METRIC_ALARM_THRESHOLD_SQL = """
WITH p AS (SELECT cluster_id, metric_name, epoch_us(ts) // 300000000 AS idx, avg(value) AS a
           FROM metric_points WHERE metric_name IN ('CPUUtilization', 'PercentageDiskSpaceUsed')
             AND value IS NOT NULL GROUP BY 1, 2, 3),
q AS (SELECT * FROM p WHERE a > CASE metric_name WHEN 'CPUUtilization' THEN 95 ELSE 85 END),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY cluster_id, metric_name ORDER BY idx) AS grp FROM q),
s AS (SELECT *, row_number() OVER (PARTITION BY cluster_id, metric_name, grp ORDER BY idx) AS run_length FROM r)
SELECT cluster_id, metric_name, make_timestamp(idx * 300000000) AS period_start, a AS avg_value,
       run_length::INTEGER AS run_length
FROM s WHERE run_length >= 3
"""


def metric_five_minute_rollup(points: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per series and five-minute window: distinct samples, valued ones, mean/min/max."""
    distinct = points.distinct()
    per = distinct.groupBy(*SERIES, period_index("ts", seconds).alias("period")).agg(
        F.count(F.lit(1)).alias("samples"), F.count("value").alias("valued"),
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return per.select(*SERIES, F.timestamp_seconds(F.col("period") * seconds).alias("window_start"),
                      "samples", "valued", "avg_value", "min_value", "max_value")


METRIC_FIVE_MINUTE_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM metric_points)
SELECT cluster_id, metric_name, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start,
       count(*)::BIGINT AS samples, count(value)::BIGINT AS valued, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM d GROUP BY 1, 2, 3
"""


def metric_gap_report(points: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Gaps longer than ``max_gap_seconds`` between consecutive samples of a series.

    Consecutive pairs come from day buckets with a carried previous time, so one
    very long series still spreads over many tasks.
    """
    ts = points.select(*SERIES, "ts").distinct()
    pairs = with_previous_time(ts, SERIES, "ts", "gap_start").withColumnRenamed("ts", "gap_end")
    gap = (epoch_micros("gap_end") - epoch_micros("gap_start")) / F.lit(1_000_000.0)
    return (pairs.withColumn("gap_sec", gap).filter(F.col("gap_sec") > max_gap_seconds)
               .select(*SERIES, F.col("gap_start").cast("timestamp"),
                       F.col("gap_end").cast("timestamp"), "gap_sec"))


METRIC_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT cluster_id, metric_name, ts FROM metric_points),
n AS (SELECT cluster_id, metric_name, ts AS gap_start,
             lead(ts) OVER (PARTITION BY cluster_id, metric_name ORDER BY ts) AS gap_end FROM d)
SELECT cluster_id, metric_name, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_sec
FROM n WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 120
"""


def metric_arrival_lateness(points: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per cluster and day: samples, samples later than ``late_seconds``, worst delay."""
    delay = (epoch_micros("received_at") - epoch_micros("ts")) / F.lit(1_000_000.0)
    return (points.withColumn("delay", delay)
                  .groupBy("cluster_id", F.to_date("ts").alias("day"))
                  .agg(F.count(F.lit(1)).alias("samples"),
                       F.count_if(F.col("delay") > late_seconds).alias("late"),
                       F.max("delay").alias("max_delay_sec")))


METRIC_ARRIVAL_LATENESS_SQL = """
SELECT cluster_id, CAST(ts AS DATE) AS day, count(*)::BIGINT AS samples,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600)::BIGINT AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_sec
FROM metric_points GROUP BY 1, 2
"""


# ---------------------------------------------------------------- runners

def _points(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "metric_points")


def run_metric_alarm_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metric_alarm_threshold(_points(spark, root))


def run_metric_five_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    return metric_five_minute_rollup(_points(spark, root))


def run_metric_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return metric_gap_report(_points(spark, root))


def run_metric_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    return metric_arrival_lateness(_points(spark, root))


METRIC_STREAM_DEDUP_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY cluster_id, metric_name, ts
                                        ORDER BY received_at, value IS NULL, value, unit) AS rn
           FROM metric_points)
SELECT cluster_id, metric_name, ts, value, unit, received_at FROM r WHERE rn = 1
"""
