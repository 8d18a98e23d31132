"""From raw documents to shards of a training corpus.

``STAGES`` names the steps in order. Each gets the documents that the one before
has kept, and its result is written as Parquet before the next one reads it, so a
lost executor never makes a finished step run again. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontaminate import remove_contaminated
from millrace.llm.jaccard import keep_one_of_each
from millrace.llm.mixing import mix_sources
from millrace.llm.perplexity import remove_low_quality
from millrace.llm.sharding import shard_rows
from millrace.llm.store import read_corpus, saved

SHARDS = 8


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike their language."""
    return remove_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 1, 2, 3, 1, ... in words."""
    return mix_sources(docs, F.col("position") % 3 + 1)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data set folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
