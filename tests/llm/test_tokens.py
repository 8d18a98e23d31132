"""Token files: every id is the tokenizer's own, wherever and however it is read."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millrace.llm import tokens
from tests.llm.rows import documents, odd_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(MODEL)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_codes_give_any_number():
    rng = np.random.default_rng(6)
    for n in (0, 1, 64, 5000):
        values = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        codes = tokens.Codes.of(values)
        places = rng.integers(0, max(n, 1), 2 * n)
        assert (codes.take(places) == values[places]).all() and (codes.take(np.arange(n)) == values).all()


def test_pieces_change_no_token(plain):
    rng = random.Random(8)
    marks = [" ", "  ", "\n", "\t", " ", "　", " ", "\x85", "\x1c", "\x00", "a", "don't", "'s", "é",
             "日本", "😀", "12", ",", "...", "<|endoftext|>", "word", "x́", "'", "\n", " ", "-", "S", "ж", "\r"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(12))) for _ in range(20_000)] + [None, "", " "]
    encoder = tokens.Encoder(open(MODEL).read())
    for low in range(0, len(texts), 700):
        part = texts[low: low + 700]
        counts, ids = encoder.encode(pa.array(part, pa.string()), 7)
        ends = np.cumsum(counts)
        assert [ids[e - n: e].tolist() for e, n in zip(ends, counts)] == [plain(t) + [7] for t in part]


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch, plain):
    monkeypatch.setattr(tokens, "READ_TOKENS", 1000)
    docs = documents(spark, odd_texts() * 4, extra=True).repartition(5)
    tokens.write_tokens(docs, f"{tmp_path}/out", open(MODEL).read(), end=3)
    got = sorted(tokens.read_tokens(spark, f"{tmp_path}/out").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == list(range(60))
    at = 0
    for r, text in zip(got, odd_texts() * 4):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens, ids) == (at, len(ids), plain(text) + [3])
        at += len(ids)


def test_file_gives_single_tokens_when_mapped(tmp_path):
    ids = np.arange(0, 400_000, 7, dtype=np.uint32)
    counts = np.array([10, 0, len(ids) - 10])
    (tmp_path / "f").write_bytes(tokens.TokenFile.pack(pa.array([4, None, 9]), counts, ids))
    file = tokens.TokenFile(np.memmap(tmp_path / "f", mode="r"))
    assert file.keys.to_pylist() == [4, None, 9] and file.tokens(np.array([50_000])) == [350_000]
    assert [len(file.document(i)) for i in range(3)] == counts.tolist()
    with pytest.raises(ValueError):
        tokens.TokenFile(b"something else")


def test_null_and_repeated_keys_and_empty_table(spark, tmp_path, plain):
    rows = [(None, "b"), (None, "b"), (5, "x y"), (5, None), (-1, "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    tokens.write_tokens(docs, f"{tmp_path}/a", open(MODEL).read())
    got = tokens.read_tokens(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, -1, 5, 5]
    assert sum(r.n_tokens for r in got) == sum(len(plain(t)) + 1 for _, t in rows)
    tokens.write_tokens(docs.limit(0), f"{tmp_path}/b", open(MODEL).read())
    assert tokens.read_tokens(spark, f"{tmp_path}/b").count() == 0


def test_query_over_data_set(spark, sf0001, plain):
    got = {r.doc_id: tuple(r)[1:] for r in tokens.run_token_files(spark, sf0001).collect()}
    at = 0
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array(plain(r.text) + [0], "<u4")
        assert got.pop(r.doc_id) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not got
