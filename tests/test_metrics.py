"""Metric reports against independent SQL, and the alarm rule on hand-made rows."""

import datetime as dt

import pytest

from millrace.plans import metrics as me
from tests.oracle import assert_same

CASES = [
    (me.run_metric_alarm_threshold, me.METRIC_ALARM_THRESHOLD_SQL),
    (me.run_metric_five_minute_rollup, me.METRIC_FIVE_MINUTE_ROLLUP_SQL),
    (me.run_metric_gap_report, me.METRIC_GAP_REPORT_SQL),
    (me.run_metric_arrival_lateness, me.METRIC_ARRIVAL_LATENESS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_alarm_rule_edges(spark):
    base = dt.datetime(2026, 3, 1)

    def p(period, value, cluster="c"):
        t = base + dt.timedelta(seconds=300 * period + 7)
        return (cluster, "CPUUtilization", t, value, "Percent", t)

    rows = ([p(i, 95.0, "at") for i in range(4)]                       # equal: no alarm
            + [p(i, 99.0, "two") for i in range(2)]                   # two periods only
            + [p(i, 99.0, "three") for i in range(3)]                 # one alarm
            + [p(i, 99.0, "six") for i in range(6)]                   # four alarms
            + [p(i, 99.0, "gap") for i in (0, 1, 3, 4)]               # a gap breaks the run
            + [p(0, 99.0, "null"), p(1, None, "null"), p(2, 99.0, "null"), p(3, 99.0, "null")])
    df = spark.createDataFrame(rows, "cluster_id string, metric_name string, ts timestamp, "
                                     "value double, unit string, received_at timestamp")
    got = sorted((r.cluster_id, r.run_length) for r in me.metric_alarm_threshold(df).collect())
    assert got == [("six", 3), ("six", 4), ("six", 5), ("six", 6), ("three", 3)]
