"""Spread of faulty data along table writes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.before import latest_before
from millrace.plans import impact
from tests.oracle import assert_same

DAY = dt.datetime(2026, 3, 5)
SCHEMA = "source_table string, target_table string, written_at timestamp"


def hour(h):
    return DAY + dt.timedelta(hours=h)


def plain_impact(rows):
    """Writes in the order of time, each looking at the last state of its sources."""
    writes = {}
    for source, target, at in rows:
        writes.setdefault((at, target), set()).add(source)
    built, state, history = {t for _, t in writes}, {}, []
    for at in sorted({at for at, _ in writes}):
        new = {}
        for (when, target), sources in writes.items():
            if when == at:
                new[target] = sum(state.get(s, False) if s in built else hour(0) <= at < hour(24) for s in sources)
        history += [(t, at, n) for t, n in new.items()]
        state |= {t: n > 0 for t, n in new.items()}
    return {(t, at, n, min((b for u, b, m in history if u == t and b > at and m == 0), default=None))
            for t, at, n in history if n}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same(impact.run_faulty_landing_impact(spark, root), root, impact.FAULTY_LANDING_IMPACT_SQL) > 0


def test_chains_circles_and_tables_built_on_themselves(spark):
    rows = [("raw", "a", hour(-1)), ("raw", "a", hour(1)), ("raw", "a", hour(24)), ("a", "b", hour(1)), ("a", "c", hour(2))]
    # One table keeps building on itself, two on each other, and a chain passes 30 tables.
    rows += [("sum", "sum", hour(h)) for h in range(3, 80)] + [("a", "sum", hour(5)), ("b", "sum", hour(60))]
    rows += [("x", "y", hour(h)) for h in range(4, 40, 2)] + [("y", "x", hour(h)) for h in range(5, 40, 2)]
    rows += [("c", "x", hour(3)), ("c", "k0", hour(3))] + [(f"k{i}", f"k{i + 1}", hour(4 + i)) for i in range(30)]
    rng = random.Random(4)
    rows += [(f"r{rng.randrange(12)}", f"r{rng.randrange(3, 12)}", hour(rng.randrange(-5, 60))) for _ in range(250)]
    got = impact.faulty_landing_impact(spark.createDataFrame(rows + rows[:40], SCHEMA))
    want = plain_impact(rows)
    assert len(want) > 150 and {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert impact.faulty_landing_impact(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("own", [False, True])
def test_latest_before_in_small_buckets(spark, own):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randrange(-50, 50), rng.random() < 0.3) for _ in range(120)]
    got = latest_before(spark.createDataFrame(rows, "k string, at bigint, m boolean"), "k", "at",
                        F.col("m"), "out", own, bucket=7).collect()
    want = [(k, at, m, max((b for j, b, n in rows if j == k and n and (b < at or own and b == at)), default=None))
            for k, at, m in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
