"""Benchmark decontamination, quality rules, languages and sharding against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import decontaminate, languages, perplexity, sharding
from tests.llm.rows import documents, odd_texts, words


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def benchmark_case(seed=2):
    rng = random.Random(seed)
    items = [(f"i{k}", " ".join(words(rng, n))) for k, n in enumerate([1, 4, 12, 13, 14, 30, 60, 30])]
    items += [("null", None), ("", "w1, w2! W3"), (None, "é ü ö"), ("i3", items[5][1]), ("blank", " . ")]
    texts = odd_texts()[:-2] + ["É ü ö", "é ü ö", "w1 W2-w3"]
    for _ in range(150):
        body = words(rng, rng.randrange(1, 120))
        for _ in range(rng.randrange(3)):
            piece = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(body) + 1)
            body[at:at] = piece[rng.randrange(4):] if rng.random() < 0.4 else piece
        texts.append(rng.choice([" ", ", ", "\n"]).join(body).title())
    return items, texts


@pytest.mark.parametrize("block", [200_000, 40])
def test_contamination_equals_search(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(decontaminate.benchmark_hits, "__defaults__", (13, block, "text"))
    items, texts = benchmark_case()
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    windows = {}
    for name, text in items:
        found = alnum_words(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i: i + 13]), set()).add(name or "")
    got = {r.doc_id: r for r in decontaminate.run_benchmark_contamination(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        found, hit, names = alnum_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if own := windows.get(tuple(found[k: k + size])):
                    hit |= set(range(k, k + size))
                    names |= own
        want = (len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(),
                bool(hit) and 20 * len(hit) >= len(found))
        assert tuple(got[i])[1:] == want, text


def test_benchmark_words_are_cut_out(spark):
    item = " ".join(f"q{i}" for i in range(15))
    docs = documents(spark, [f"before {item} after", None, "clean"], extra=True)
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    got = decontaminate.remove_spans(docs, bench)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["before  after", None, "clean"]


def counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(found[i: i + 3]) for i in range(len(found) - 2))
    again = {k for i in range(len(found) - 2) if seen[tuple(found[i: i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines, before = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            before += line in lines
            lines.add(line)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), before, len(again),
            len(found) < 50 or 2 * len(again) > len(found))


def test_quality_counts_equal_plain_python(spark, tmp_path):
    rng, texts = random.Random(3), odd_texts() + ["a\n\na\n a\na \r\n\na", "\n\n", "x\ny\nx", "# * $ %&|<> é"]
    for _ in range(200):
        lines = [" ".join(words(rng, rng.randrange(1, 9), 12)) for _ in range(6)]
        texts.append(rng.choice(["\n", " \n", "\n\n"]).join(rng.choice(lines) for _ in range(rng.randrange(1, 30))))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in perplexity.run_document_quality(spark, str(tmp_path)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) \
            == counts(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    grams, n = np.unique(rng.integers(0, [2, 3, 30, 30, 30, 30], (300_000, 6)) ** 2, axis=0, return_counts=True)
    model = perplexity.KneserNey.of_counts(list(grams.T), n)
    contexts = rng.integers(0, [2, 4, 32, 32, 32], (20_000, 5)) ** 2
    # the last of the 31 symbols stands for all that were never seen
    every = [*np.repeat(contexts, 31, axis=0).T, np.tile(np.arange(31) ** 2, len(contexts))]
    sums = (2.0 ** -model.bits(every)).reshape(-1, 31).sum(axis=1)
    assert np.abs(sums - 1).max() < 0.01


@pytest.mark.parametrize("first", [0x430, 0x4E00])
def test_random_letters_of_a_script_read_unlike_its_words(spark, first):
    rng = random.Random(6)
    letters = [chr(first + i) for i in range(30)]
    known = ["".join(rng.choice(letters) for _ in range(6)) for _ in range(300)]
    clean = [" ".join(rng.choice(known) for _ in range(200)) for _ in range(60)]
    # made-up junk: the same letters in random order
    junk = [" ".join("".join(rng.sample(letters, 6)) for _ in range(200)) for _ in range(6)]
    docs = documents(spark, clean + junk).withColumn("lang", F.lit("xx"))
    kept = {r.doc_id for r in perplexity.remove_low_quality(docs).collect()}
    assert kept == set(range(60))


def test_languages_of_unseen_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = languages.run_document_languages(spark, root).join(
        spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    unseen = got.where("held_out AND lang IS NOT NULL AND length(text) > 200")
    right = unseen.where("lang = lang_pred").count()
    assert right >= 0.97 * unseen.count() > 100


def test_languages_of_odd_texts(spark):
    docs = documents(spark, odd_texts() + ["12 34", "..."], extra=True)
    got = languages.identify(docs, languages.fit(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in got] == [not re.search(r"[^\W\d_]", r.text or "") for r in got]
    assert all(0 <= r.score <= 1 for r in got)
    none = languages.identify(docs, languages.fit(docs.where("false")))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_shards(spark, tmp_path):
    texts = odd_texts() * 40
    docs = documents(spark, texts)
    docs.union(docs.where("doc_id < 9")).union(docs.where("doc_id < 5").withColumn("doc_id", F.lit(None))) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.run_document_shards(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 14
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    for r in rows:
        assert r.grown_shard in (r.shard, 8)
        if r.doc_id is not None:
            raw = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


@pytest.mark.parametrize("shards", [1, 2, 63, 200])
def test_added_shard_takes_its_share(spark, shards):
    keys = spark.range(20_000).select(sharding.jump_shard(F.col("id"), shards).alias("a"),
                                      sharding.jump_shard(F.col("id"), shards + 1).alias("b")).collect()
    moved = [r for r in keys if r.a != r.b]
    assert all(r.b == shards for r in moved)
    assert len(moved) == pytest.approx(20_000 / (shards + 1), rel=0.35)
    assert max(Counter(r.a for r in keys).values()) < 20_000 / shards * 1.6


def test_empty_tables(spark):
    docs = documents(spark, [])
    bench = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.remove_contaminated(docs, bench).count() == 0
    assert perplexity.remove_low_quality(docs).count() == 0
    assert sharding.number_slots(sharding.shard_rows(docs.select("doc_id"), 8)).count() == 0


def test_bands_reject_junk_and_keep_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = perplexity.run_document_quality(spark, root).join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("NOT base_failed")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("double")).alias("share")).collect()}
    assert share[1] > 0.998 and share[0] < 0.45


def test_languages_with_few_documents_have_their_own_median(spark):
    rng = random.Random(4)
    letters = {"en": "etaoin", "xx": "bcdfghjklmnpqrstvwz", "yy": "aku"}
    spelt = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(200))
    sizes = {"en": 150, "xx": 40, "yy": 10}
    docs = spark.createDataFrame([(spelt(lang), lang) for lang, n in sizes.items() for _ in range(n)],
                                 "text string, lang string")
    kept = perplexity.remove_low_quality(docs).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in kept} == sizes
