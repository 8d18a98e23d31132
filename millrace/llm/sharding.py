"""Sharding by jump consistent hashing.

A key jumps from shard to shard, each time to a higher one, until the next
jump would leave the range; the jumps depend on the key alone. So no ring
table is needed, and when shards are appended a key either stays or moves to
one of the new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved

#: Jumps tried for every key; the few keys that need more go on after these.
FIRST_JUMPS = 64
ROWS_PER_BUCKET = 2000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; equal keys, null included, share one."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards).cast("long"))
        return F.when(at["next"] < shards, F.struct(
            at["next"].alias("shard"), ahead.cast("long").alias("next"))).otherwise(at)

    begin = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    at = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), begin, jump)
    if shards > FIRST_JUMPS:
        rest = F.sequence(F.lit(FIRST_JUMPS + 1), F.lit(shards))
        at = F.aggregate(F.array(at), begin, lambda _, first: F.when(
            first["next"] < shards, F.aggregate(rest, first, jump)).otherwise(first))
    return at["shard"].cast("int")


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id",
               column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; no shuffle, an existing ``column`` is replaced."""
    return docs.withColumn(column, jump_shard(F.col(key), shards))


def number_slots(rows: DataFrame, group: str = "shard", column: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps; the same rows get the same numbers.

    Groups are split into hash buckets of about ROWS_PER_BUCKET rows, which are
    numbered on their own and then moved by the sizes of the buckets before.
    Equal rows are counted first and dealt out again at the end, so neither a
    large group nor a row that repeats endlessly meets in one task. ``rows``
    should hold only a few narrow columns.
    """
    columns = rows.columns
    per_group = max(1, rows.select(group).distinct().count())
    buckets = max(1, rows.count() // (ROWS_PER_BUCKET * per_group))
    bucket = F.pmod(F.xxhash64(*columns), F.lit(buckets))
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_n")).withColumn("_bucket", bucket)
    sizes = counted.groupBy(group, "_bucket").agg(F.sum("_n").alias("_size"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_bucket").alias("_of"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*columns).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = counted.withColumn("_rank", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
    first = F.col("_offset") + F.col("_rank")
    return placed.select(*columns, F.explode(
        F.sequence(first, first + F.col("_n") - 1)).alias(column))


def run_document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it, and its shard if one more were appended.

    size is the text's UTF-8 bytes plus 1 (a null text has none) and text_crc32
    the checksum of these bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_corpus(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    # Saved, so that the texts are read only once.
    placed = number_slots(saved(shard_rows(rows, shards), "shard-sizes"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
