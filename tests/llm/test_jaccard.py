"""The n-gram Jaccard join against comparing every pair."""

import random
import re

import pytest

from millrace.llm import jaccard
from tests.llm.rows import documents, odd_texts, words


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i: i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def brute(texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def copies(seed=1):
    """Texts of many sizes with copies that differ in one to a tenth of their words."""
    rng, out = random.Random(seed), odd_texts()[:-2]
    for size in (1, 2, 3, 5, 8, 12, 13, 20, 35, 60, 100, 250):
        for _ in range(4):
            base = words(rng, size)
            out.append(" ".join(base))
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randint(0, size // 25 + 1)):
                    copy[rng.randrange(size)] = f"new{rng.randrange(9)}"
                out.append(" ".join(copy) + rng.choice(["", " more", ""]))
    return out


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("part", [2000, 7])
def test_components_equal_all_pairs(spark, monkeypatch, n, percent, part):
    monkeypatch.setattr(jaccard, "PART_DOCS", part)
    monkeypatch.setattr(jaccard, "PIVOTS", 2)
    texts = copies()
    got = jaccard.link_documents(documents(spark, texts, extra=True), n, percent / 100)
    assert sorted(map(tuple, got.collect())) == brute(texts, n, percent)


def test_large_group_of_copies_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PART_DOCS", 20)
    monkeypatch.setattr(jaccard, "PIVOTS", 3)
    rng = random.Random(3)
    base, texts = words(rng, 80), []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(80)] = f"n{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    got = jaccard.link_documents(documents(spark, texts), 3, 0.8)
    assert sorted(map(tuple, got.collect())) == brute(texts, 3, 80)


def test_empty_table(spark):
    assert jaccard.link_documents(documents(spark, [])).count() == 0


def test_shared_name_for_every_similar_pair():
    """Sets at exactly the threshold always share a name."""
    import numpy as np

    rng = np.random.default_rng(2)
    for size in [*range(1, 60), 200, 999]:
        for _ in range(20):
            same = -(-size * 8 // 10)
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            b = np.concatenate([a[:same], rng.integers(0, 1 << 63, (10 * same - 8 * size) // 8,
                                                       dtype=np.uint64)])
            assert set(jaccard.signatures(a, 0.8)) & set(jaccard.signatures(b, 0.8))


def test_set_keys_do_not_depend_on_the_texts_around():
    """Empty sets stand first, last and between others; equal sets have equal keys."""
    import pyarrow as pa

    texts = [None, "a b c d", "", " ", "d e f", "A b  c d", "one", ""]
    sets = jaccard.ngram_sets(pa.array(texts), 3)
    together = jaccard._keyed(sets)
    assert together["n_shingles"].tolist() == [0, 2, 0, 0, 1, 2, 1, 0]
    keys = together["set_key"].to_pylist()
    assert keys == [jaccard._keyed([s])["set_key"][0].as_py() for s in sets]
    assert [k is None for k in keys] == [True, False, True, True, False, False, False, True]
    assert keys[1] == keys[5] and len({keys[1], keys[4], keys[6]}) == 3


def test_names_stand_for_the_ngrams_behind_their_points():
    """Names are equal exactly where the n-grams that follow their points on the line are."""
    import numpy as np

    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    other = np.concatenate([base[:4900], rng.integers(0, 1 << 63, 100, dtype=np.uint64)])
    lines = [np.sort(jaccard.mix(x + np.uint64(6))) for x in (base, other)]
    names = [jaccard.signatures(x, 0.9) for x in (base, other)]
    points = 14 * len(names[0])
    at = np.arange(points, dtype=np.uint64) * np.uint64((1 << 64) // points)
    first, second = (line[np.searchsorted(line, at) % len(line)].reshape(-1, 14) for line in lines)
    assert ((first == second).all(axis=1) == (names[0] == names[1])).all()
    assert 0 < (names[0] == names[1]).sum() < len(names[0])


def test_null_and_repeated_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "A b c d"), (3, None), (3, None), (None, ""), (5, "x y z"), (5, "p q r")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = jaccard.link_documents(docs, 3, 0.9).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 2, 1), (1, 2, 1), (None, 2, 1), (3, 0, 3), (3, 0, 3), (None, 0, None), (5, 1, 5), (5, 1, 5)], key=str)


def test_only_texts_of_similar_sets_are_cut_into_words_again(spark, monkeypatch):
    """All texts are read for their keys; the search itself reads one text for each set that it compares."""
    rng, cut = random.Random(8), []
    base = words(rng, 60)
    texts = [" ".join(words(rng, 30)) for _ in range(40)] + [" ".join([*base[:-1], x]) for x in "abc"] + [" ".join(base[:-1]) + "  A", None]
    per_chunk = jaccard.per_chunk
    monkeypatch.setattr(jaccard, "per_chunk", lambda df, *a, **b: cut.append(df.count()) or per_chunk(df, *a, **b))
    got = jaccard.link_documents(documents(spark, texts), 3, 0.9)
    assert sorted(map(tuple, got.collect())) == brute(texts, 3, 90)
    assert cut == [45, 3]


def test_loosely_similar_sets_are_not_searched_one_by_one(monkeypatch):
    """Where most sets of a block are candidates but few are linked, lists are merged instead."""
    import numpy as np

    rng, searched = np.random.default_rng(6), []
    base = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.93], rng.integers(0, 1 << 63, 5, dtype=np.uint64)]))
            for _ in range(60)]
    sets += [s[1:] for s in sets[:3]]
    in_lists = jaccard._in_lists
    monkeypatch.setattr(jaccard, "_in_lists", lambda owners, starts, ends, wanted: searched.append(
        len(starts) * len(wanted)) or in_lists(owners, starts, ends, wanted))
    labels = jaccard.link(sets, np.arange(63), 95)
    want = np.arange(63)
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            same = len(np.intersect1d(a, b))
            if 100 * same >= 95 * (len(a) + len(b) - same):
                want[want == max(want[i], want[k])] = min(want[i], want[k])
    assert labels.tolist() == want.tolist() and 40 < len(set(want)) <= 60
    assert 0 < sum(searched) < 4 * sum(map(len, sets))
