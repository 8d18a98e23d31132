"""Streaming jobs over small drops: restarts, end of input, files per folder."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from millrace.plans import metrics
from millrace.streaming import jobs
from millrace.tables import schema_of
from tests.oracle import assert_same

START = dt.datetime(2026, 3, 1)
SAMPLES = "cluster_id string, metric_name string, ts timestamp, value double, unit string, received_at timestamp"


def drop(df, folder):
    df.coalesce(1).write.mode("append").option("timestampFormat", jobs.JSON_TIMESTAMP_FORMAT).json(f"{folder}/in")


def sample(minute, value, metric="CPUUtilization", cluster="c", late=0):
    ts = START + dt.timedelta(minutes=minute)
    return cluster, metric, ts, value, "Percent", ts + dt.timedelta(minutes=late)


def run(spark, job, folder):
    job(spark, f"{folder}/in", f"{folder}/out", f"{folder}/check")


def test_incident_still_open_at_the_end_of_input(spark, tmp_path):
    first = [sample(m, 99.0) for m in range(0, 15, 5)] + [sample(15, 10.0)]
    second = [sample(600 + m, v) for m, v in [(0, 96.0), (5, 98.0), (6, 97.0), (10, 99.5), (15, 96.0)]]
    third = [sample(616, None), sample(612, 99.5, late=200), sample(620, 95.0, "PercentageDiskSpaceUsed")]
    for part in (first, second, third, []):
        if part:
            drop(spark.createDataFrame(part, SAMPLES), tmp_path)
        run(spark, jobs.high_period_stream, tmp_path)
    closed = metrics.alarm_incidents(jobs.read_high_periods(spark, f"{tmp_path}/out"))
    whole = metrics.alarm_incidents(jobs.read_high_periods(spark, f"{tmp_path}/out", finished=f"{tmp_path}/check"))

    def at(minute):
        return START + dt.timedelta(minutes=minute)

    assert [tuple(r)[2:] for r in closed.collect()] == [(at(15), at(15), 3, 99.0)]
    assert sorted(tuple(r)[2:] for r in whole.collect()) == [
        (at(15), at(15), 3, 99.0), (at(615), at(620), 4, 99.5)]
    alarms = metrics.alarm_runs(jobs.read_high_periods(spark, f"{tmp_path}/out", finished=f"{tmp_path}/check"))
    assert sorted(r.run_length for r in alarms.collect()) == [3, 3, 4]


def test_samples_are_complete_at_the_end_of_input(spark, tmp_path):
    rows = [sample(0, 1.0), sample(0, 2.0, late=3), sample(900, None), sample(901, 4.0)]
    for part in (rows[:1], rows[1:]):
        drop(spark.createDataFrame(part, SAMPLES), tmp_path)
        run(spark, jobs.metric_dedup_stream, tmp_path)
    got = jobs.read_samples(spark, f"{tmp_path}/out", finished=f"{tmp_path}/check").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)
    assert jobs.read_samples(spark, f"{tmp_path}/out").count() == 1


def test_stream_without_input_has_no_state(spark, tmp_path):
    (tmp_path / "in").mkdir()
    run(spark, jobs.high_period_stream, tmp_path)
    assert jobs.open_state(spark, f"{tmp_path}/check") is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incidents_of_a_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    averages = metrics.period_averages(spark.read.parquet(f"{root}/metric_points.parquet"))
    assert_same(metrics.alarm_incidents(averages), root, metrics.METRIC_INCIDENTS_SQL)


def test_latest_channel_state_has_one_row_per_channel(spark, tmp_path):
    rows = spark.range(300).select(
        F.col("id").cast("string").alias("mid"), F.col("id").alias("follower"), F.lit(1).alias("following"),
        F.lit(2).alias("video_counts"), F.lit("2026-03-02 00:00:00").alias("crawl_date"))
    for change in (0, 5, -5):
        day = f"2026-03-0{2 + (change > 0)} 00:00:00"
        drop(rows.withColumn("follower", F.col("follower") + change).withColumn("crawl_date", F.lit(day)), tmp_path)
        run(spark, jobs.channel_latest_stream, tmp_path)
    got = jobs.read_channel_latest(spark, f"{tmp_path}/out").collect()
    assert {(r.mid, r.follower) for r in got} == {(str(i), i + 5) for i in range(300)} and len(got) == 300
    stored = spark.read.parquet(f"{tmp_path}/out/latest").count()
    assert stored == 300


def test_files_follow_the_folders(spark, tmp_path):
    rows = spark.range(4000).select(
        (F.col("id") % 5).cast("string").alias("mid"), F.col("id").cast("string").alias("bv"),
        F.lit("2026-03-02 00:00:00").alias("crawl_date"), F.lit(2026).alias("year"))
    rows.repartition(8).write.json(f"{tmp_path}/in")
    run(spark, jobs.video_stats_clean_stream, tmp_path)
    assert len(glob.glob(f"{tmp_path}/out/mid=*/year=*/*.parquet")) == 5
    got = jobs.read_video_clean(spark, f"{tmp_path}/out")
    assert got.count() == 4000 and got.schema == schema_of("video_crawls")
