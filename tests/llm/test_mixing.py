"""Mixing sources: targets, balance, repeatability and odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import mixing
from tests.llm.rows import documents, odd_texts, words


def water_level(sizes, weights, most=3):
    """Targets by bisection."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(most * s, level * w) for s, w in zip(sizes, weights)) < sum(sizes):
            low = level
        else:
            high = level
    return [min(most * s, high * w) for s, w in zip(sizes, weights)]


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(1, 500, 1000), rng.random(1000)
    out = mixing.move(size, chance, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum(), abs=1e-3)
    assert (out * size).sum() == pytest.approx((chance * size).sum(), abs=1e-2)


@pytest.mark.parametrize("block", [2000, 20])
def test_targets_are_met(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", block)
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), s) for i, s in enumerate(
        ["a"] * 400 + ["b"] * 60 + ["c"] * 3 + [None] * 200 + ["é"] * 90)]
    rows += [(5, "again and again", "a")] * 40 + [(None, None, "a"), (None, "", "empty")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = mixing.run_source_mix(spark, str(tmp_path))
    first = sorted(map(tuple, got.collect()), key=str)
    assert first == sorted(map(tuple, mixing.run_source_mix(spark, str(tmp_path)).collect()), key=str)
    assert sorted((str(r[0]), r[1]) for r in first) == sorted((str(i), len((t or "").split())) for i, t, _ in rows)
    assert all(r[4] <= 3 * r[1] for r in first)
    sources = ["a", "b", "c", "empty", "é", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == x) for x in sources]
    targets = water_level(sizes, [1, 2, 3, 1, 2, 3])
    for size, target in zip(sizes, targets):
        own = [r for r in first if r[2] == size]
        assert own[0][3] == pytest.approx(target)
        assert sum(r[4] for r in own) == pytest.approx(target, abs=60)


def test_rows_are_repeated_as_planned(spark):
    docs = documents(spark, odd_texts() * 3, extra=True)
    got = mixing.mix_sources(docs, F.lit(1))
    assert got.columns == docs.columns
    assert max(r["count"] for r in got.groupBy("doc_id").count().collect()) <= 3


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, []), F.lit(1)).count() == 0


def test_word_count(spark):
    texts = [None, "", " \t\n", "a", " a\u00a0b\tc\x0b\x0cd\r\n", "x$1 \\ \x00 \u00e9\U0001f600 x", "a b " * 5000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.n for r in rows.select("i", mixing.word_count().alias("n")).collect()}
    assert got == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
