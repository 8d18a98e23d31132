"""Who held the slots of a service class while others waited in its queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import epoch_micros
from millrace.session import prepare
from millrace.tables import read_table

#: Spans are compared within stretches of this length.
STRETCH_SECONDS = 600


def _spans(queries: DataFrame, who: str, start: str, end: str) -> DataFrame:
    return queries.select("service_class", F.col("userid").alias(who), "query", "slot_count",
                          epoch_micros(start).alias("start"), epoch_micros(end).alias("end")).where("end > start")


def _cut(spans: DataFrame, length: int) -> DataFrame:
    """A row for each stretch that a span touches, with start and end counted from the stretch's begin."""
    size = F.lit(length)
    stretches = F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size))
    begin = F.col("stretch") * size
    return (spans.withColumn("stretch", F.explode(stretches))
                 .withColumn("start", F.greatest(F.col("start") - begin, F.lit(0)))
                 .withColumn("end", F.least(F.col("end") - begin, size)))


def _marks(*columns: Column) -> Column:
    """Two rows for each span: its start with sign 1 and its end with sign -1."""
    return F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("sign"), *columns),
                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("sign"), *columns)))


def queue_wait_blame(queries: DataFrame, min_class: int = 4, min_user: int = 1,
                     stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Slot-seconds that each user's running queries held while each other user's queries waited.

    Waiting and running queries are never paired. What a user has held up to a moment is a
    running total; a wait is charged the total at its end less the total at its start. So a
    busy stretch costs its waits times the users that ran in it, not times their queries. What a
    query's own rows would charge each other is taken off again.
    """
    rows = queries.where((F.col("userid") > min_user) & (F.col("service_class") > min_class))
    waits = _spans(rows, "waiting_userid", "queue_start_time", "queue_end_time").drop("slot_count")
    holds = _spans(rows, "holding_userid", "exec_start_time", "exec_end_time")
    length = stretch_seconds * 1_000_000
    place = ["service_class", "stretch"]

    held = _cut(holds, length).select(*place, "holding_userid", _marks(F.col("slot_count")).alias("m")).groupBy(
        *place, "holding_userid", "m.at").agg(F.sum("m.sign").alias("spans"),
                                             F.sum(F.col("m.sign") * F.col("m.slot_count")).alias("slots"))
    asked = (_cut(waits, length).join(held.select(*place, "holding_userid").distinct(), place)
             .select(*place, "holding_userid", _marks(F.col("waiting_userid"), F.col("query")).alias("m"))
             .select(*place, "holding_userid", "m.*"))
    so_far = Window.partitionBy(*place, "holding_userid").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)

    def total(weight: str) -> Column:
        """Held up to ``at``: each change counts for the time since. Changes at ``at`` add nothing yet."""
        return F.col("at") * F.sum(weight).over(so_far) - F.sum(F.col(weight) * F.col("at")).over(so_far)

    totals = held.unionByName(asked, allowMissingColumns=True).select(
        "*", total("spans").alias("time"), total("slots").alias("slot_time")).where("sign IS NOT NULL")
    charged = totals.select("service_class", "waiting_userid", "holding_userid", "query",
                            (-F.col("sign") * F.col("time")).alias("time"),
                            (-F.col("sign") * F.col("slot_time")).alias("slot_time"))

    same = waits.alias("w").join(holds.alias("h"), ["service_class", "query"])
    overlap = F.least("w.end", "h.end") - F.greatest("w.start", "h.start")
    own = same.where(overlap > 0).select("service_class", "waiting_userid", "holding_userid", "query",
                                         (-overlap).alias("time"), (-overlap * F.col("slot_count")).alias("slot_time"))
    users = ["service_class", "waiting_userid", "holding_userid"]
    by_query = charged.unionByName(own).groupBy(*users, "query").agg(
        F.sum("time").alias("time"), F.sum("slot_time").alias("slot_time")).where("time > 0")
    return by_query.groupBy(*users).agg(
        (F.sum(F.col("slot_time").cast("decimal(38,0)")).cast("double") / 1e6).alias("blocked_slot_sec"),
        F.count(F.lit(1)).alias("waiting_queries"))


QUEUE_WAIT_BLAME_SQL = """
WITH q AS (SELECT * FROM wlm_queries WHERE userid > 1 AND service_class > 4),
p AS (SELECT w.service_class, w.userid AS waiting_userid, h.userid AS holding_userid, w.query, h.slot_count,
             epoch_us(least(w.queue_end_time, h.exec_end_time))
             - epoch_us(greatest(w.queue_start_time, h.exec_start_time)) AS us
      FROM q AS w JOIN q AS h ON w.service_class = h.service_class AND w.query <> h.query
       AND w.queue_start_time < h.exec_end_time AND h.exec_start_time < w.queue_end_time
      WHERE w.queue_start_time < w.queue_end_time AND h.exec_start_time < h.exec_end_time)
SELECT service_class, waiting_userid, holding_userid, (sum(us * slot_count) / 1e6)::DOUBLE AS blocked_slot_sec,
       count(DISTINCT query)::BIGINT AS waiting_queries
FROM p GROUP BY ALL
"""


def run_queue_wait_blame(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return queue_wait_blame(read_table(spark, root, "wlm_queries"))
