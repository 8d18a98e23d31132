"""Channel and video crawl reports against independent SQL."""

import pytest

from millrace.plans import channels as ch
from millrace.plans import dashboard as da
from millrace.plans import videos as vi
from tests.oracle import assert_same

CASES = [
    (ch.run_category_channel_counts, ch.CATEGORY_CHANNEL_COUNTS_SQL),
    (ch.run_channel_video_reconciliation, ch.CHANNEL_VIDEO_RECONCILIATION_SQL),
    (ch.run_latest_known_follower, ch.LATEST_KNOWN_FOLLOWER_SQL),
    (ch.run_channel_follower_growth_top, ch.CHANNEL_FOLLOWER_GROWTH_TOP_SQL),
    (ch.run_channel_follower_daily_change, ch.CHANNEL_FOLLOWER_DAILY_CHANGE_SQL),
    (vi.run_video_latest_snapshot, vi.VIDEO_LATEST_SNAPSHOT_SQL),
    (vi.run_video_engagement_by_channel, vi.VIDEO_ENGAGEMENT_BY_CHANNEL_SQL),
    (vi.run_video_first_seen, vi.VIDEO_FIRST_SEEN_SQL),
    (vi.run_top_videos_per_channel, vi.TOP_VIDEOS_PER_CHANNEL_SQL),
    (vi.run_video_daily_view_gain, vi.VIDEO_DAILY_VIEW_GAIN_SQL),
    (vi.run_channel_upload_calendar, vi.CHANNEL_UPLOAD_CALENDAR_SQL),
    (vi.run_video_counter_regressions, vi.VIDEO_COUNTER_REGRESSIONS_SQL),
    (da.run_channel_dashboard, da.CHANNEL_DASHBOARD_SQL),
    (vi.run_hot_key_skew_profile, vi.HOT_KEY_SKEW_PROFILE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql) >= 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_clean_is_idempotent(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ch.run_channel_stats_daily_clean(spark, root, "2026-04-01"), root,
                ch.CHANNEL_STATS_DAILY_CLEAN_SQL)


MORE = [
    (ch.run_channel_tag_cells, ch.CHANNEL_TAG_CELLS_SQL),
    (ch.run_channel_crawl_landing_check, ch.CHANNEL_CRAWL_LANDING_CHECK_SQL),
]


@pytest.mark.parametrize("run,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_more_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_dashboard_carries_values_over_days_without_a_crawl(spark):
    def at(day, hour=0):
        return f"2026-03-0{day} {hour:02}:00:00"

    crawls = spark.createDataFrame(
        [("1", 10, at(2)), ("1", None, at(4)), ("1", 7, at(2, 5)), ("2", None, at(3)), ("9", 1, "no time")],
        "mid string, follower bigint, crawl_date string")
    videos = spark.createDataFrame(
        [("3", "x", 5, at(1)), ("1", "x", 9, at(4)), ("1", "x", 8, at(4)), ("1", "y", None, at(2)), ("1", "z", 3, at(3)),
         ("1", "z", 2, at(6)), ("1", "z", 2, at(6))], "mid string, bv string, views bigint, crawl_date string")
    got = [(r.mid, r.day.day, r.follower, r.videos, r.views) for r in
           da.channel_dashboard(crawls, videos).orderBy("mid", "day").collect()]
    assert got == [("1", 2, 7, 2, 5), ("1", 3, 7, 3, 8), ("1", 4, 7, 3, 12), ("1", 6, 7, 3, 11),
                   ("2", 3, None, 0, None), ("2", 4, None, 0, None), ("2", 6, None, 0, None),
                   *(("3", d, None, 0, None) for d in (1, 2, 3, 4, 6))]


def test_view_gain_counts_for_the_smallest_channel(spark):
    # The row that names the smallest channel has no views, or no valid time.
    rows = [("v", "7", 10, "2026-03-01 00:00:00"), ("v", "7", 15, "2026-03-03 00:00:00"), ("v", "2", None, "2026-03-02 00:00:00"),
            ("w", "7", 1, "2026-03-01 00:00:00"), ("w", "7", 2, "2026-03-03 00:00:00"), ("w", "1", 9, "soon")]
    got = vi.video_daily_view_gain(spark.createDataFrame(rows, "bv string, mid string, views bigint, crawl_date string"))
    assert {(r.mid, str(r.day), r.total_gain, r.videos) for r in got.collect()} == {
        ("2", "2026-03-03", 5, 1), ("1", "2026-03-03", 1, 1)}
