"""Where faulty data went: writes that took it over, and when each table was repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.before import latest_before
from millrace.operators.lineage import STEPS_PER_ROUND, lineage_cutter
from millrace.session import prepare
from millrace.tables import read_table

FAULT_START, FAULT_END = "2026-03-05 00:00:00", "2026-03-06 00:00:00"


def _reads(writes: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each source of each write.

    ``landed_fault`` tells whether it was a landed table in the fault time; ``read_at`` is the write
    of the source that was read. ``run`` and ``read_run`` are the runs of the two writes: a run
    begins with a write that doesn't read the table's own last state, and goes on while writes do.
    """
    reads = writes.select(F.col("target_table").alias("table_name"), F.unix_micros("written_at").alias("at"),
                          F.col("source_table").alias("source")).distinct()
    written = reads.select("table_name", "at").distinct()
    both = reads.select(F.col("source").alias("name"), "at", F.col("table_name").alias("reader")).unionByName(
        written.select(F.col("table_name").alias("name"), "at"), allowMissingColumns=True)
    seen = latest_before(both, "name", "at", F.col("reader").isNull(), "read_at").where("reader IS NOT NULL").select(
        F.col("reader").alias("table_name"), "at", F.col("name").alias("source"), "read_at")
    own = seen.groupBy("table_name", "at").agg(
        F.max((F.col("source") == F.col("table_name")) & F.col("read_at").isNotNull()).alias("goes_on"))
    runs = latest_before(own, "table_name", "at", ~F.col("goes_on"), "run", with_own=True).drop("goes_on")
    read_runs = runs.select(F.col("table_name").alias("source"), F.col("at").alias("read_at"),
                            F.col("run").alias("read_run"))
    built = written.select(F.col("table_name").alias("source"), F.lit(True).alias("built")).distinct()
    low, high = (F.unix_micros(F.lit(t).cast("timestamp")) for t in (start, end))
    return (seen.join(runs, ["table_name", "at"]).join(read_runs, ["source", "read_at"], "left")
                .join(built, "source", "left")
                .withColumn("landed_fault", F.col("built").isNull() & (F.col("at") >= low) & (F.col("at") < high))
                .drop("built"))


def faulty_landing_impact(writes: DataFrame, start: str = FAULT_START, end: str = FAULT_END,
                          work: str | None = None) -> DataFrame:
    """Every write that took over faulty data, with its faulty sources and the table's repair.

    Tables that no job writes were faulty from ``start`` until before ``end``. Once a write in a run
    is faulty, so are all later ones of that run. So only the earliest faulty write of each run is
    passed on, until none gets earlier: a table that is built on its own last state for years
    takes one step, and circles end.
    """
    cut = lineage_cutter(writes.sparkSession, "impact", work)
    reads = cut(_reads(writes, start, end), "reads")
    since = cut(reads.where("landed_fault").groupBy("table_name", "run").agg(F.min("at").alias("since")), "round0")
    onward = cut(reads.where("read_run IS NOT NULL AND source <> table_name"), "onward")

    def extent(runs: DataFrame) -> tuple:
        return tuple(runs.agg(F.count(F.lit(1)), F.sum(F.col("since").cast("decimal(38,0)"))).first())

    def sources(runs: DataFrame) -> DataFrame:
        return runs.select(F.col("table_name").alias("source"), F.col("run").alias("read_run"), "since")

    before, now, number = None, extent(since), 0
    while now != before:
        for _ in range(STEPS_PER_ROUND):
            reached = onward.join(sources(since), ["source", "read_run"]).where("since <= read_at").select(
                "table_name", "run", F.col("at").alias("since"))
            since = since.unionByName(reached).groupBy("table_name", "run").agg(F.min("since").alias("since"))
        number += 1
        since = cut(since, f"round{number}")
        before, now = now, extent(since)

    faulty = F.col("landed_fault") | F.coalesce(F.col("since") <= F.col("read_at"), F.lit(False))
    state = reads.join(sources(since), ["source", "read_run"], "left").groupBy("table_name", "at").agg(
        F.count_if(faulty).alias("faulty_sources")).withColumn("back", -F.col("at"))
    mended = latest_before(state, "table_name", "back", F.col("faulty_sources") == 0, "next")
    return mended.where("faulty_sources > 0").select(
        "table_name", F.timestamp_micros("at").alias("written_at"), "faulty_sources",
        F.timestamp_micros(-F.col("next")).alias("repaired_at"))


FAULTY_LANDING_IMPACT_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT target_table AS t, written_at AS ts, source_table AS s FROM table_writes),
w AS (SELECT DISTINCT t, ts FROM r),
e AS (SELECT r.*, (SELECT max(w.ts) FROM w WHERE w.t = r.s AND w.ts < r.ts) AS read_ts,
             r.s NOT IN (SELECT t FROM w) AND r.ts >= TIMESTAMP '{FAULT_START}'
             AND r.ts < TIMESTAMP '{FAULT_END}' AS landed FROM r),
bad(t, ts) AS (SELECT t, ts FROM e WHERE landed
               UNION
               SELECT e.t, e.ts FROM bad JOIN e ON e.s = bad.t AND e.read_ts = bad.ts)
SELECT e.t AS table_name, e.ts AS written_at, count(DISTINCT e.s)::BIGINT AS faulty_sources,
       (SELECT min(w.ts) FROM w WHERE w.t = e.t AND w.ts > e.ts AND (w.t, w.ts) NOT IN (SELECT t, ts FROM bad))
       AS repaired_at
FROM e WHERE landed OR (e.s, e.read_ts) IN (SELECT t, ts FROM bad) GROUP BY e.t, e.ts
"""


def run_faulty_landing_impact(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    prepare(spark)
    return faulty_landing_impact(read_table(spark, root, "table_writes"), work=work)
