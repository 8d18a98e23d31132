"""Repeated passages against a count of every window."""

import random
from collections import Counter

from millrace.llm import repeats
from tests.llm.rows import documents, odd_texts, words


def brute(texts, window):
    """(n_removed, n_spans, kept bytes) of each text."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i: i + window] for r in raws for i in range(len(r) - window + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - window + 1):
            if seen[r[i: i + window]] > 1:
                gone[i: i + window] = b"\1" * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return out


def texts_with_passages(seed=4):
    rng = random.Random(seed)
    passages = [" ".join(words(rng, n)) for n in (30, 60, 75, 80, 90, 200)]
    out = odd_texts()[:-2] + ["ab" * 900, "é" * 700, "z" * 401, "q" * 400]
    for i in range(120):
        parts = [" ".join(words(rng, rng.randrange(1, 150)))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 2)
            parts += [p[cut:] if rng.random() < 0.5 else p, " ".join(words(rng, rng.randrange(80)))]
        out.append("".join(parts))
    return out + out[20:30]


def test_digest_equals_window_count(spark, tmp_path):
    import hashlib

    texts = texts_with_passages()
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeats.run_repeated_passages(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, (removed, spans, kept) in enumerate(brute(texts, 400)):
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len((texts[i] or "").encode()), removed, spans, hashlib.sha256(kept).hexdigest()), i


def test_texts_keep_the_rest(spark):
    texts = texts_with_passages(9)
    docs = documents(spark, texts, extra=True)
    got = repeats.remove_repeats(docs, window=100)
    assert got.columns == docs.columns
    want = [kept.decode(errors="ignore") for _, _, kept in brute(texts, 100)]
    assert [r.text for r in got.orderBy("doc_id").collect()] == want


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
