"""View forecasts, measured on crawls that they haven't seen."""

import math

import pytest

from millrace.plans.forecast import forecast_errors, run_video_view_forecast, video_view_forecast
from millrace.tables import read_table

SCHEMA = "bv string, views bigint, created_date string, crawl_date string"


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_later_crawls(spark, request, folder):
    root = request.getfixturevalue(folder)
    crawls, forecast = read_table(spark, root, "video_crawls"), run_video_view_forecast(spark, root)
    r = forecast_errors(forecast, crawls).first()
    assert r.crawls > 300 and r.forecast_error <= 0.35 * r.last_views_error
    days = {}
    for row in sorted(forecast.collect()):
        days.setdefault(row.bv, []).append(row)
    for rows in days.values():
        assert len({r.day for r in rows}) == 31 and len(rows) == 31 and len({r.last_views for r in rows}) == 1
        assert rows[0].forecast_views >= 0
        assert all(a.forecast_views <= b.forecast_views for a, b in zip(rows, rows[1:]))


def test_odd_histories(spark):
    born = "2026-04-01 00:00:00"
    rows = [("grows", round(1000 + 500 * math.log(d + 0.1)), born, f"2026-04-{d + 1:02d} 00:00:00") for d in range(1, 29)]
    rows += [("once", 70, born, "2026-04-02 00:00:00"), ("falls", 90, born, "2026-04-03 00:00:00"),
             ("falls", 50, born, "2026-04-20 00:00:00"), ("falls", 40, born, "2026-04-20 00:00:00"),
             ("undated", 8, "soon", "2026-04-03 00:00:00"), ("zero", 0, born, "2026-04-03 00:00:00"),
             ("early", 5, "2026-06-01 00:00:00", "2026-04-03 00:00:00"),
             # Outside the history.
             ("grows", 9_000_000, born, "2026-05-01 00:00:00"), ("grows", 9_000_000, born, "2026-04-31 00:00:00"),
             ("grows", None, born, "2026-04-30 00:00:00"), ("later", 4, born, "2026-05-02 00:00:00")]
    got = {}
    for r in sorted(video_view_forecast(spark.createDataFrame(rows, SCHEMA)).collect()):
        got.setdefault(r.bv, []).append(r)
    assert set(got) == {"grows", "once", "falls", "undated", "zero", "early"}
    assert got["grows"][0].last_views == rows[27][1] and got["falls"][0].last_views == 50
    assert got["grows"][30].forecast_views == pytest.approx(1000 + 500 * math.log(60.6), rel=0.01)
    assert got["once"][30].forecast_views > 70 and got["falls"][30].forecast_views == got["falls"][0].forecast_views
    assert {r.forecast_views for r in got["undated"]} == {8.0} and {r.forecast_views for r in got["zero"]} == {0.0}
    assert video_view_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
