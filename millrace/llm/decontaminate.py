"""Find and remove benchmark text in a training corpus.

Benchmark items are cut into windows of consecutive words. Blocks of at most
``block`` window hashes are broadcast one after the other, and every document
is scanned window by window; hits are verified word by word. The size of a
block bounds what is sent and held, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved, sheltered
from millrace.llm.words import ALNUM, Words, chunks, map_batches, per_chunk, text_arrays

#: Windows held by a task at a time, and bits of the table that a scan asks first.
BLOCK_WINDOWS = 200_000
_FILTER_BITS = 22

HITS = "array<struct<first:bigint,words:int,item:string>>"
WINDOW_SCHEMA = "item string, words int, hash bigint, text string"


def item_windows(benchmark: DataFrame, window: int = 13, item: str = "item_id",
                 text: str = "text") -> DataFrame:
    """Distinct windows of each item: item, words, hash and the normalised words.

    An item with fewer words is one window; an item without words has none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = Words(*text_arrays(part.column("text")), ALNUM)
                raw = words.data.tobytes()
                out: list[list] = [[], [], [], []]
                for i, name in enumerate(part.column("item").to_pylist()):
                    a, b = words.first[i], words.first[i + 1]
                    n = min(window, b - a)
                    for k in range(a, b - n + 1) if n else ():
                        spelt = [raw[words.starts[j]:words.ends[j]] for j in range(k, k + n)]
                        out[0].append(name)
                        out[1].append(n)
                        out[2].append(k)
                        out[3].append(b" ".join(spelt).decode())
                hashes = np.zeros(len(out[2]), dtype=np.int64)
                sizes, at = np.array(out[1], dtype=np.int64), np.array(out[2], dtype=np.int64)
                for n in np.unique(sizes):
                    own = sizes == n
                    hashes[own] = words.shingles(int(n))[0][at[own]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.string()), pa.array(out[1], pa.int32()),
                     pa.array(hashes), pa.array(out[3], pa.string())],
                    names=["item", "words", "hash", "text"])

    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                            F.col(text).alias("text"))
    return map_batches(rows, cut, WINDOW_SCHEMA).distinct()


class _Block:
    """Some windows as sorted hashes behind a bit table, by number of words."""

    def __init__(self, rows: list) -> None:
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.items: dict[tuple[int, int], dict[bytes, list[str]]] = {}
        by: dict[int, set[int]] = {}
        for r in rows:
            by.setdefault(r.words, set()).add(r.hash)
            found = self.items.setdefault((r.words, r.hash), {})
            found.setdefault(r.text.encode(), []).append(r.item)
        for n, hashes in by.items():
            known = np.array(sorted(hashes), dtype=np.int64)
            bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
            bits[known & ((1 << _FILTER_BITS) - 1)] = True
            self.sizes[n] = known, bits

    def scan(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(word, words, items) of each verified occurrence."""
        for n, (known, bits) in self.sizes.items():
            hashes, whole = words.shingles(n)
            hashes = hashes.view(np.int64)
            maybe = np.flatnonzero(bits[hashes & ((1 << _FILTER_BITS) - 1)] & whole)
            for k in maybe[np.isin(hashes[maybe], known)]:
                spelt = b" ".join(words.data[words.starts[j]:words.ends[j]].tobytes()
                                  for j in range(k, k + n))
                if items := self.items[n, int(hashes[k])].get(spelt):
                    yield int(k), n, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                   block: int = BLOCK_WINDOWS, text: str = "text") -> DataFrame:
    """``docs`` with n_words and hits: the places where benchmark windows occur.

    A hit has the number of its first word (from 0), its words and the item. Null texts
    have no words. Columns of ``docs`` with these names are replaced.
    """
    windows = saved(item_windows(benchmark, window), "benchmark-windows")
    spark, total = docs.sparkSession, windows.count()
    out = docs.withColumn("hits", F.array().cast(HITS))
    blocks = -(-total // block) or 1
    for i in range(blocks):
        # By item too: a window that many items share has a row for each of them.
        part = windows.where(F.pmod(F.xxhash64("words", "hash", "item"), F.lit(blocks)) == i)
        held = spark.sparkContext.broadcast(part.collect())

        def look(batch: pa.RecordBatch, held=held) -> dict:
            if getattr(look, "of", None) is not held:
                look.of, look.block = held, _Block(held.value)
            words = Words(*text_arrays(batch.column(text)), ALNUM)
            hits: list = batch.column("hits").to_pylist()
            for k, n, items in look.block.scan(words):
                doc = int(np.searchsorted(words.first, k, side="right")) - 1
                hits[doc] += [{"first": k - int(words.first[doc]), "words": n, "item": x}
                              for x in items]
            return {"n_words": words.counts.astype(np.int64),
                    "hits": pa.array(hits, HITS_ARROW)}

        out = per_chunk(out, text, f"n_words bigint, hits {HITS}", look)
        if i + 1 < blocks:
            out = saved(out, "benchmark-hits")
    return out


HITS_ARROW = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int32()),
                                 ("item", pa.string())]))


def covered_words(hits: str = "hits") -> F.Column:
    """Number of words inside any hit: hits sorted by place, each adding what is new."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(F.array_distinct(F.transform(hits, lambda h: F.struct(h["first"], h["words"])))),
        begin, lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["first"] + h["words"] - F.greatest(
                h["first"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], h["first"] + h["words"]).alias("upto")))["n"]


def judge(found: DataFrame, share: float = 0.05) -> DataFrame:
    """Add n_hit (words inside hits) and contaminated (at least ``share`` of all words hit)."""
    return found.withColumn("n_hit", covered_words()).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """``docs`` without documents of which at least ``share`` is benchmark text."""
    return sheltered(docs, ["text"], lambda own: judge(
        benchmark_hits(own, benchmark), share).where("NOT contaminated"))


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the words of benchmark windows cut out of their texts."""
    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets = text_arrays(batch.column(text))
        words = Words(data, offsets, ALNUM)
        texts = batch.column(text).to_pylist()
        for i, hits in enumerate(batch.column("hits").to_pylist()):
            if not hits:
                continue
            keep = np.ones(offsets[i + 1] - offsets[i], dtype=bool)
            for h in hits:
                a = words.first[i] + h["first"]
                keep[words.starts[a] - offsets[i]: words.ends[a + h["words"] - 1] - offsets[i]] = False
            texts[i] = data[offsets[i]: offsets[i + 1]][keep].tobytes().decode()
        return {text: pa.array(texts, pa.string())}

    return sheltered(docs, [text], lambda own: per_chunk(
        benchmark_hits(own, benchmark, text=text), text, f"{text} string", cut))


def run_benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = judge(benchmark_hits(read_corpus(spark, root, "documents").select("doc_id", "text"),
                                 read_corpus(spark, root, "benchmark")))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated")
