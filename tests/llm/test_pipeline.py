"""The corpus pipeline: every stage takes effect, keeps the columns and bears odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.jaccard import keep_one_of_each
from tests.llm.rows import documents, odd_texts, words


def test_one_of_each_group_stays(spark):
    rng = random.Random(1)
    base = words(rng, 200)
    near = " ".join([*base[:199], "other"])
    texts = [None, "", "short", "short", near, " ".join(base), " ".join(base), " ".join(words(rng, 50))]
    docs = documents(spark, texts, extra=True)
    docs = docs.union(docs.where("doc_id = 7")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None)))
    got = keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 1, 2, 4, 7]


@pytest.mark.parametrize("texts", [[], odd_texts() * 2])
def test_stages_bear_odd_rows(spark, tmp_path, texts):
    docs = documents(spark, texts, extra=True)
    spark.createDataFrame([("a", "same text here for all"), (None, None)], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        assert got.count() <= 3 * docs.count()
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert shards.count() == docs.count() and {r.shard for r in shards.collect()} <= set(range(8))
