"""Language identification by mixture inference.

Every word gets a likelihood under each language's letter trigrams. Expectation
maximisation then estimates in which proportions a document draws its words
from the languages, and the number of languages is the one with the best
likelihood less a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus
from millrace.llm.words import SPACED, Words, chunks, map_batches, per_chunk, text_arrays

#: Trigrams are counted by a hash of so many bits.
TRIGRAM_BITS = 16
SMOOTHING = 0.5
STEPS = 8
#: Languages counted by a task before it passes its counts on.
HELD_LANGUAGES = 64


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hash of the three bytes that end at each byte."""
    x = data.astype(np.uint32)
    code = x.copy()
    code[1:] |= x[:-1] << np.uint32(8)
    code[2:] |= x[:-2] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)


def _letters(data: np.ndarray, words: Words) -> np.ndarray:
    """Lower-case bytes with everything that is no letter as a space."""
    plain = words.data.copy()
    plain[(plain < 97) | (plain > 122) & (plain < 128)] = 32
    return plain


class Languages:
    """Trigram log-likelihoods of each learned language: names and an array of rows."""

    def __init__(self, names: list[str], counts: np.ndarray) -> None:
        self.names = names
        total = counts.sum(axis=1, keepdims=True) + SMOOTHING * counts.shape[1]
        self.logs = np.log((counts + SMOOTHING) / total).astype(np.float32)


def fit(docs: DataFrame, text: str = "text", label: str = "lang") -> Languages:
    """Count the trigrams of every labelled text; null texts and labels teach nothing."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for name, n in held.items():
                keys = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(keys.astype(np.int32)),
                     pa.array(n[keys])], names=["label", "key", "n"])
            held.clear()

        for batch in batches:
            for part in chunks(batch, text):
                labels = part.column(label)
                for name in pc.unique(labels).to_pylist():
                    own = part.filter(pc.equal(labels, name))
                    data, offsets = text_arrays(own.column(text))
                    codes = _trigrams(_letters(data, Words(data, offsets, SPACED)))
                    n = np.bincount(codes, minlength=1 << TRIGRAM_BITS)
                    held[name] = held[name] + n if name in held else n
                if len(held) > HELD_LANGUAGES:
                    yield from rows()
        yield from rows()

    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    found = map_batches(labelled.select(text, label), count, "label string, key int, n bigint") \
        .groupBy("label", "key").agg(F.sum("n").alias("n")).toArrow()
    labels, keys, n = (found.column(c) for c in ("label", "key", "n"))
    names = sorted(pc.unique(labels).to_pylist())
    counts = np.zeros((len(names), 1 << TRIGRAM_BITS))
    at = pc.index_in(labels, pa.array(names, pa.string())).to_numpy()
    counts[at, keys.to_numpy()] = n.to_numpy()
    return Languages(names, counts)


def _mixture(likely: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(proportion of each language in each document, number of languages selected).

    ``likely`` has a row for each word, ``first`` the first word of each document, all
    of which have words.
    """
    counts = np.diff(np.append(first, len(likely))).astype(np.float32)[:, None]
    share = np.full((len(first), likely.shape[1]), 1 / likely.shape[1], dtype=np.float32)
    for _ in range(STEPS):
        part = likely * np.repeat(share, counts[:, 0].astype(int), axis=0)
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / counts
    order = np.argsort(-share, axis=1, kind="stable")
    sorted_share = np.take_along_axis(share, order, axis=1)
    words = np.repeat(np.arange(len(first)), counts[:, 0].astype(int))
    nested = np.cumsum(np.take_along_axis(likely, order[words], axis=1) * sorted_share[words], axis=1)
    fit_of = np.add.reduceat(np.log(nested + 1e-30), first, axis=0) \
        - counts * np.log(np.cumsum(sorted_share, axis=1))
    penalty = np.arange(likely.shape[1]) * np.log(counts + 1)
    return share, np.argmax(fit_of - penalty, axis=1) + 1


def identify(docs: DataFrame, model: Languages, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, score and languages of each text.

    languages lists the selected languages by falling proportion, lang_pred is the
    first and score its proportion among them. Texts without a letter (null and empty
    ones too) get ``und``, score 0 and no languages, as does every text if nothing
    was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def look(part: pa.RecordBatch) -> dict:
        held, column = sent.value, part.column(text)
        names, logs = held.names, held.logs
        data, offsets = text_arrays(column)
        words = Words(data, offsets, SPACED)
        n = len(offsets) - 1
        lettered = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(
            zero_copy_only=False)
        use = np.flatnonzero(lettered & (words.counts > 0)) if names else np.zeros(0, dtype=int)
        pred, score, found = ["und"] * n, np.zeros(n), [[] for _ in range(n)]
        if len(use):
            codes = _trigrams(_letters(data, words))
            bounds = np.stack([words.starts, np.minimum(words.ends + 1, len(data))], axis=1)
            likely = np.empty((len(words.starts), len(names)), dtype=np.float32)
            for i, row in enumerate(logs):
                sums = np.append(0, np.cumsum(row[codes], dtype=np.float64))
                likely[:, i] = sums[bounds[:, 1]] - sums[bounds[:, 0]]
            likely = np.exp(np.maximum(likely - likely.max(axis=1, keepdims=True), -20) / 2)
            mask = np.repeat(np.isin(np.arange(n), use), words.counts)
            share, many = _mixture(likely[mask], np.append(0, np.cumsum(words.counts[use])[:-1]))
            for k, doc in enumerate(use):
                best = np.argsort(-share[k], kind="stable")[: many[k]]
                found[doc] = [names[i] for i in best]
                pred[doc], score[doc] = names[best[0]], share[k][best[0]] / share[k][best].sum()
        return {"lang_pred": pa.array(pred, pa.string()), "score": np.clip(score, 0, 1),
                "languages": pa.array(found, pa.list_(pa.string()))}

    return per_chunk(docs, text, "lang_pred string, score double, languages array<string>",
                     look, keep)


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model,
                    keep=["doc_id", "held_out"])
