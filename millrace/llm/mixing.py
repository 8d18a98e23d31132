"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source is taken the same whole number of times, and once
more with the probability that is left over. Who gets the extra copy is drawn by
the cube method: the probabilities move through the null space of the balancing
constraints (token and document totals) until nearly all are 0 or 1. This is done
in blocks of bounded size, then again with the few documents that each block
leaves open, until at most two a source remain, which are rounded so that the
source's tokens come closest to its target.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved, sheltered, small_or_shuffled

BLOCK_UNITS = 2000
#: A document is taken at most so many times.
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words between white space; a null text has none.

    Every word shrinks to one letter, as ``regexp_count`` would hold all words of a text at once.
    """
    letters = F.translate(F.regexp_replace(text, WORD, "x"), " \t\n\v\f\r", "")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weight: Column, most: int = MOST_COPIES) -> DataFrame:
    """(source, units, source_size, target) of each source in ``docs`` (source, size).

    ``weight`` is an expression on position, the source's place by code point from 0 with
    null last. Targets share all sizes by weight; those above ``most`` times their source
    stop there and leave the rest to the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = saved(docs.groupBy("source").agg(F.count("*").alias("units"), F.sum("size").alias("source_size"))
                   .withColumn("position", place).withColumn("weight", weight.cast("double")), "source-totals")
    bound = F.col("source_size") * most
    total, free = totals.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (free or 1)
    while True:
        full = bound <= level * F.col("weight")
        taken, free = totals.agg(F.sum(F.when(full, bound).otherwise(0)),
                                 F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        new = (total - taken) / free if free else level
        if new <= level:
            break
        level = new
    return totals.select("source", "units", "source_size", F.least(
        bound.cast("double"), level * F.col("weight")).alias("target"))


def move(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances after the flight: all but at most two are 0 or 1, and the sums of chance
    and of chance times size are what they were."""
    chance, draws = chance.astype(float), rng.random(len(size) + 1).tolist()
    sizes, out = size.astype(float).tolist(), chance.tolist()
    held: list[int] = []
    for k in range(len(out)):
        if 0 < out[k] < 1:
            held.append(k)
        while len(held) == 3:
            a, b, c = held
            way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(way):
                way = (1.0, -1.0, 0.0)
            ahead = min((1 - out[i]) / w if w > 0 else out[i] / -w for i, w in zip(held, way) if w)
            back = min(out[i] / w if w > 0 else (1 - out[i]) / -w for i, w in zip(held, way) if w)
            step = ahead if draws[k] * (ahead + back) < back else -back
            for i, w in zip(held, way):
                moved = out[i] + step * w
                out[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            held = [i for i in held if 0 < out[i] < 1]
    return np.array(out)


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The last open chances rounded so that the total size changes least."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    ways = [[(i >> k) & 1 for k in range(len(left))] for i in range(1 << len(left))]
    out = chance.copy()
    out[left] = min(ways, key=lambda w: abs(float((size[left] * (np.array(w) - chance[left])).sum())))
    return out


UNITS = "source string, doc string, size bigint, rows bigint, sure bigint, chance double"


def _flight(units: DataFrame, last: bool) -> DataFrame:
    """``units`` with their chances moved, block by block."""
    def fly(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["size", "doc"], ascending=[False, True], kind="stable")
        seed = zlib.crc32(f"{own.source.iloc[0]} {own.block.iloc[0]} {len(own)}".encode())
        size = own["size"].to_numpy()
        chance = move(size, own.chance.to_numpy(), np.random.default_rng(seed))
        return own.assign(chance=land(size, chance) if last else chance).drop(columns="block")

    return units.groupBy("source", "block").applyInPandas(fly, UNITS)


def sampling_plan(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each document is taken: source, doc, size, rows and copies.

    ``docs`` has source, doc (the id as text) and size. Rows that are equal in all three
    count as ``rows``; if only some of them get an extra copy, they make two plan rows.
    The same rows always give the same plan.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    near = F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate)
    extra = F.col("rows") * (F.col("rate") - F.floor("rate"))
    rates = saved(targets.select(F.col("source").alias("of"), "units", near.alias("rate")), "source-rates")
    rates = small_or_shuffled(rates, 100)
    counted = docs.groupBy("source", "doc", "size").agg(F.count("*").alias("rows"))
    units = counted.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc", "size", "rows", F.floor(extra).alias("sure"),
        (extra - F.floor(extra)).alias("chance"), F.ceil(F.col("units") / BLOCK_UNITS).alias("blocks"))
    done, is_open = [], (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        last = (units.agg(F.max("blocks")).first()[0] or 1) <= 1
        block = F.pmod(F.xxhash64("doc", "size"), F.col("blocks"))
        moved = saved(_flight(units.withColumn("block", block).drop("blocks"), last), "sampling-flight")
        done.append(moved.where(~is_open))
        if last:
            break
        left = moved.where(is_open)
        many = saved(left.groupBy(F.col("source").alias("of")).agg(
            F.ceil(F.count("*") / BLOCK_UNITS).alias("blocks")), "open-blocks")
        units = left.join(small_or_shuffled(many, 100), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = done[0]
    for more in done[1:]:
        plan = plan.union(more)
    more = F.col("sure") + F.col("chance").cast("long")
    base = F.floor("rate")
    return plan.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc", "size", F.explode(F.array(
            F.struct(more.alias("rows"), (base + 1).alias("copies")),
            F.struct((F.col("rows") - more).alias("rows"), base.alias("copies")))).alias("part")).select(
        "source", "doc", "size", "part.rows", "part.copies").where("rows > 0")


def mix_sources(docs: DataFrame, weight: Column, doc: str = "doc_id", source: str = "source",
                text: str = "text", most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it (0 to ``most`` times)."""
    keys = [F.col(source).cast("string").alias("_source"), F.col(doc).cast("string").alias("_doc"),
            word_count(text).alias("_size")]
    rows = saved(docs.select(*keys).toDF("source", "doc", "size"), "document-sizes")
    # equal rows of which only some are taken once more are told apart by a number
    plan = saved(sampling_plan(rows, source_targets(rows, weight, most)).groupBy(
        F.col("source").alias("of"), F.col("doc").alias("id"), F.col("size").alias("words")).agg(
        F.min("copies").alias("_least"), F.max("copies").alias("_copies"),
        F.max_by("rows", "copies").alias("_more")), "sampling-plan")

    def repeat(own: DataFrame) -> DataFrame:
        found = own.select("*", *keys).join(plan, F.col("_source").eqNullSafe(F.col("of"))
                                            & F.col("_doc").eqNullSafe(F.col("id")) & (F.col("_size") == F.col("words")))
        number = F.row_number().over(Window.partitionBy("_source", "_doc", "_size").orderBy(F.xxhash64(text)))
        mixed = found.where("_least < _copies").withColumn("_copies", F.when(
            number <= F.col("_more"), F.col("_copies")).otherwise(F.col("_least")))
        return found.where("_least = _copies").union(mixed).where("_copies > 0").withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))

    return sheltered(docs, [doc, source, text], repeat)


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources with the weights 1, 2, 3, 1, ... takes of each document."""
    rows = saved(read_corpus(spark, root, "documents").select(
        "source", "doc_id", word_count().alias("size")), "document-sizes")
    targets = saved(source_targets(rows, F.col("position") % 3 + 1), "source-targets")
    plan = sampling_plan(rows.select("source", F.col("doc_id").cast("string").alias("doc"), "size"), targets)
    of = small_or_shuffled(targets.withColumnRenamed("source", "of"), 100)
    type_of = rows.schema["doc_id"].dataType
    return plan.join(of, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        F.col("doc").cast(type_of).alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
