"""Workload log reports against independent SQL."""

import pytest

from millrace.plans import workload as wl
from tests.oracle import assert_same

CASES = [
    (wl.run_interval_peak_concurrency, wl.INTERVAL_PEAK_SQL),
    (wl.run_class_slot_utilization_daily, wl.CLASS_SLOT_UTILIZATION_SQL),
    (wl.run_class_spill_ratio, wl.CLASS_SPILL_RATIO_SQL),
    (wl.run_cache_hit_ratio_daily, wl.CACHE_HIT_RATIO_SQL),
    (wl.run_query_text_fingerprints, wl.QUERY_TEXT_FINGERPRINTS_SQL),
    (wl.run_evicted_query_hops, wl.EVICTED_QUERY_HOPS_SQL),
    (wl.run_longest_queries_daily, wl.LONGEST_QUERIES_SQL),
    (wl.run_user_queue_wait_daily, wl.USER_QUEUE_WAIT_SQL),
    (wl.run_sessionized_user_activity, wl.SESSIONIZED_USER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_queue_report(spark, request, folder):
    root = request.getfixturevalue(folder)
    report = wl.run_hourly_queue_report(spark, root, wl.DEFAULT_END)
    assert_same(report, root, wl.HOURLY_QUEUE_REPORT_SQL)
    keys = [(r.exec_hour, -r.service_class) for r in report.collect()]
    assert keys == sorted(keys, reverse=True)
    # The logs end long before now.
    assert wl.run_hourly_queue_report(spark, root).isEmpty()


def test_interval_sweep_matches_per_second_sampling(spark):
    # Hand-made intervals: across an hour border, a whole hour, zero length,
    # back-to-back, fractional bounds and an open (null) end.
    import datetime as dt

    from millrace.operators.intervals import interval_peaks
    base = dt.datetime(2026, 3, 1, 0, 0, 0)

    def s(sec):
        return base + dt.timedelta(seconds=sec)

    rows = [(1, s(3590), s(3610), 2), (1, s(3600), s(7200), 1), (1, s(100), s(100), 5),
            (1, s(200), s(300), 3), (1, s(300), s(400), 3), (1, s(500.5), s(502.2), 4),
            (1, s(600), None, 9), (2, s(10), s(20), 1)]
    df = spark.createDataFrame(rows, "k int, st timestamp, en timestamp, w int")
    got = {(r.k, r.bucket_start): (r.max_weight, r.max_count)
           for r in interval_peaks(df, ["k"], "st", "en", "w", s(7200), 7200).collect()}
    import math
    want = {}
    for t in range(0, 7200):
        for k in (1, 2):
            act = [w for (kk, a, b, w) in rows if kk == k and b is not None
                   and math.ceil((a - base).total_seconds()) <= t < math.ceil((b - base).total_seconds())]
            if act:
                key = (k, base + dt.timedelta(seconds=(t // 3600) * 3600))
                cur = want.get(key, (0, 0))
                want[key] = (max(cur[0], sum(act)), max(cur[1], len(act)))
    assert got == want
