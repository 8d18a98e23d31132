"""Operators on hand-made rows, and the approximate reports against exact values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millrace.functions.columns import first_non_null
from millrace.operators.intervals import second_series
from millrace.operators.lineage import lineage_closure
from millrace.operators.sessions import sessionize
from millrace.operators.tags import tag_pivot
from millrace.plans import channels as ch
from millrace.plans import videos as vi
from millrace.plans import workload as wl
from millrace.tables import read_table
from tests.oracle import assert_same


def test_first_non_null(spark):
    df = spark.createDataFrame([([None, None, "a", "b"],), ([None, None],), ([],), (None,)],
                               "a array<string>")
    assert [r.x for r in df.select(first_non_null("a").alias("x")).collect()] == ["a", None, None, None]
    d = spark.createDataFrame([([None, 2.5],)], "a array<double>")
    assert d.select(first_non_null("a").alias("x")).first().x == 2.5


def test_tag_pivot_keeps_untagged(spark):
    rows = [("1", [{"游戏": 3}, {"生活": 1}, {"游戏": 7}]), ("2", []), ("3", None)]
    df = spark.createDataFrame(rows, "mid string, tag array<map<string,bigint>>")
    got = {r.mid: (r["tag:game"], r["tag:life"], r["tag:music"])
           for r in tag_pivot(df, "tag", {"游戏": "game", "生活": "life", "音乐": "music"}).collect()}
    assert got == {"1": (7, 1, None), "2": (None, None, None), "3": (None, None, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_channel_latest_snapshot(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ch.run_channel_latest_snapshot(spark, root), root, ch.CHANNEL_LATEST_SNAPSHOT_SQL)


def test_second_series(spark):
    s = second_series(spark, "2026-03-15 00:00:00", 3600)
    r = s.agg(F.min("dt"), F.max("dt"), F.count("*")).first()
    assert r[0] == dt.datetime(2026, 3, 14, 23, 0, 0) and r[1] == dt.datetime(2026, 3, 14, 23, 59, 59)
    assert r[2] == 3600


def test_lineage_closure_with_cycle(spark):
    edges = spark.createDataFrame([("raw", "clean"), ("clean", "report"), ("report", "raw"),
                                   ("clean", "export")], "src string, dst string")
    got = {(r.src, r.dst): r.depth for r in lineage_closure(edges).collect()}
    assert got[("raw", "report")] == 2 and got[("raw", "export")] == 2
    assert got[("raw", "raw")] == 3 and len(got) == 12
    bounded = lineage_closure(edges, max_depth=1).count()
    assert bounded == 4


def test_sessionize_across_buckets(spark):
    base = dt.datetime(2026, 3, 1, 23, 40)

    def t(m):
        return base + dt.timedelta(minutes=m)

    rows = [(1, t(0), t(10)), (1, t(35), t(50)),          # 25 min gap: same session, crosses midnight
            (1, t(81), t(82)),                             # 31 min after 50: new session
            (1, t(90), t(400)), (1, t(420), t(421)),       # long statement keeps the session open
            (2, t(0), t(1))]
    df = spark.createDataFrame(rows, "u int, s timestamp, e timestamp")
    got = sorted((r.u, r.session_start) for r in sessionize(df, ["u"], "s", "e", 1800).collect())
    assert got == [(1, t(0)), (1, t(0)), (1, t(81)), (1, t(81)), (1, t(81)), (2, t(0))]


def test_distinct_videos_within_five_percent(spark, sf001):
    videos = read_table(spark, sf001, "video_crawls")
    got = {r.day: r for r in vi.distinct_videos_daily(videos).collect()}
    exact = (videos.withColumn("day", F.to_date(F.substring("crawl_date", 1, 10))).groupBy("day")
                   .agg(F.count("*").alias("rows"), F.count_distinct("bv").alias("v"),
                        F.count_distinct("mid").alias("c")).collect())
    for r in exact:
        g = got[r.day]
        assert g.rows == r.rows
        assert abs(g.videos - r.v) <= 0.05 * r.v and abs(g.channels - r.c) <= 0.05 * r.c


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    tol = max(1, 0.01 * n)
    return any(abs(rk - target) <= tol for rk in ranks)


def test_views_quantiles_rank_error(spark, sf001):
    videos = read_table(spark, sf001, "video_crawls")
    latest = vi.latest_video_rows(videos).filter(F.col("views").isNotNull())
    vals = {}
    for r in latest.select("mid", "views").collect():
        vals.setdefault(r.mid, []).append(r.views)
    for r in vi.channel_views_quantiles(videos).collect():
        assert r.n == len(vals[r.mid])
        assert _rank_ok(vals[r.mid], r.p50, 0.5) and _rank_ok(vals[r.mid], r.p90, 0.9)


def test_exec_time_quantiles_rank_error(spark, sf001):
    q = read_table(spark, sf001, "wlm_queries").filter(F.col("total_exec_time").isNotNull())
    vals = {}
    for r in q.select(F.to_date("exec_start_time").alias("d"), "service_class", "total_exec_time").collect():
        vals.setdefault((r.d, r.service_class), []).append(r.total_exec_time / 1e6)
    for r in wl.exec_time_quantiles(q).collect():
        v = vals[(r.day, r.service_class)]
        assert r.n == len(v)
        assert all(_rank_ok(v, x, p) for x, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))


def test_previous_time_across_empty_days(spark):
    from millrace.operators.series import with_previous_time
    base = dt.datetime(2026, 3, 1, 23, 59)
    rows = [("a", base), ("a", base + dt.timedelta(minutes=2)), ("a", base + dt.timedelta(days=3)),
            ("b", base + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sorted((r.k, r.ts, r.prev_ts) for r in with_previous_time(df, ["k"], "ts").collect())
    assert got == [("a", base, None), ("a", base + dt.timedelta(minutes=2), base),
                   ("a", base + dt.timedelta(days=3), base + dt.timedelta(minutes=2)),
                   ("b", base + dt.timedelta(days=1), None)]
