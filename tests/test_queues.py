"""Slots held while others waited."""

import datetime as dt
import random

import pytest

from millrace.plans import queues
from tests.oracle import assert_same

SCHEMA = ("service_class int, userid int, query bigint, slot_count int, queue_start_time timestamp, "
          "queue_end_time timestamp, exec_start_time timestamp, exec_end_time timestamp")


def plain_blame(rows):
    out = {}
    rows = [r for r in rows if r[0] > 4 and r[1] > 1]
    for w in rows:
        for h in rows:
            if w[0] == h[0] and w[2] != h[2] and w[4] < w[5] and h[7] is not None and h[6] < h[7]:
                both = (min(w[5], h[7]) - max(w[4], h[6])) // dt.timedelta(microseconds=1)
                if both > 0:
                    total = out.setdefault((w[0], w[1], h[1]), [0, set()])
                    total[0] += both * h[3]
                    total[1].add(w[2])
    return {k: (micros / 1e6, len(waiting)) for k, (micros, waiting) in out.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(queues.run_queue_wait_blame(spark, root), root, queues.QUEUE_WAIT_BLAME_SQL)


@pytest.mark.parametrize("stretch", [600, 7])
def test_busy_queues(spark, stretch):
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 1)

    def span(longest):
        # Whole seconds, so that many spans touch; some end where they start, or before.
        a = rng.randrange(1500)
        return start + dt.timedelta(seconds=a), start + dt.timedelta(
            seconds=a + rng.randrange(-3, longest), microseconds=rng.choice([0, 0, 1, 250_000]))

    rows = []
    for _ in range(400):
        held = span(300)
        rows.append((rng.choice([4, 5, 5, 5, 6]), rng.randrange(1, 7), rng.randrange(150), rng.randrange(4),
                     *span(40), held[0], rng.choice([held[1]] * 9 + [None])))
    got = queues.queue_wait_blame(spark.createDataFrame(rows, SCHEMA), stretch_seconds=stretch).collect()
    want = plain_blame(rows)
    assert len(want) == 50 and {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    assert queues.queue_wait_blame(spark.createDataFrame([], SCHEMA)).count() == 0
