"""Fill-in-the-middle texts against a plain version built on regular expressions."""

import hashlib
import random
import re

import numpy as np
import pytest

from millrace.llm import infill
from tests.llm.rows import documents, odd_texts, words

TOKEN = {"words": re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"),
         "lines": re.compile(r"[^\n]*\n|[^\n]+")}


def plainly(key, text, unit="words"):
    """(output, n, form, characters of the prefix, of the middle) of one text."""
    text = text or ""
    units = TOKEN[unit].findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, len(units), "plain", None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", len(units), "spm", len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", len(units), "psm", len(p), len(m)


def test_rank_counts_values():
    rng = np.random.default_rng(3)
    for n in (0, 1, 63, 64, 65, 1000):
        values = rng.integers(0, 6, n).astype(np.uint8)
        matrix = infill.WaveletMatrix(values, infill.CLASS_BITS)
        ends = np.arange(n + 1)
        for v in range(8):
            assert matrix.rank(v, ends).tolist() == [0, *np.cumsum(values == v).tolist()][: n + 1]


@pytest.mark.parametrize("unit", ["words", "lines"])
def test_equals_plain_version(spark, unit):
    rng = random.Random(4)
    marks = [" ", "\n", "\t ", "é", "日本", "😀", "<", "<P", ">", "a", "bc", " ", "\r\n", "\x00"]
    texts = odd_texts() + ["".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(600)]
    texts += ["has <P> mark", "<S>", "a <M>"] * 5 + [" ".join(words(rng, 50)) + "\n"] * 40
    got = infill.fill_in_middle(documents(spark, texts), unit=unit).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.output, r.n, r.form, r.prefix_chars, r.middle_chars) == plainly(r.doc_id, r.text, unit)


def test_text_is_restored(spark):
    docs = documents(spark, odd_texts() * 20)
    got = infill.fill_in_middle(docs)
    back = got.select("text", "form", infill.restored(got.output, got.form).alias("back")).collect()
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in back)


def test_null_keys_clashing_columns_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c", 1, "x"), (None, "a b c", 2, "y"), (3, None, 3, None)],
                                 "doc_id bigint, text string, n int, output string")
    got = infill.fill_in_middle(rows)
    assert got.columns == ["doc_id", "text", "output", "n", "form", "prefix_chars", "middle_chars"]
    assert sorted(r.output for r in got.collect()) == sorted([plainly(None, "a b c")[0]] * 2 + [""])
    assert infill.fill_in_middle(rows.limit(0)).count() == 0


def test_query_over_data_set(spark, sf0001):
    got = {r.doc_id: r for r in infill.run_infilled_documents(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        output, n, form, p, m = plainly(r.doc_id, r.text)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (output, r.text or "")]
        assert tuple(got.pop(r.doc_id))[1:] == (n, form, p, m, *sha)
    assert not got
