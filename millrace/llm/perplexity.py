"""Quality rules: character n-gram perplexity within bands of the language.

All texts are counted by Spark. A modified Kneser-Ney model is made from the
counts and sent to the tasks as sorted arrays of n-gram hashes with their
probabilities, which grow with the corpus. Letters of all scripts count as they are,
in lower case; digits, white space and two kinds of ASCII marks count as one symbol
each. A run of the same kind of mark or space counts once, so that rows of signs don't
read as easy text.

A text that the model has read would seem easy to it, however random its letters. So
the texts are dealt to two halves by their hash, which keeps copies together, and each
half is judged by what was counted in the other.

Each language has a band around the median of its documents, wider for short ones,
whose mean varies more. What lies outside reads like neither the language nor any
text (too high) or like one phrase over and over (too low).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved, sheltered
from millrace.llm.words import (
    SPACED, HashTable, RangeHash, Words, chunks, map_batches, mix, per_chunk, per_text, text_arrays,
)

ORDER = 5
#: A band reaches so many times as far from the median as the quartiles.
BAND_WIDTH = 6.0
#: The spread of all documents around their languages' medians counts like so many
#: documents of each language, so that a language with few isn't judged by those alone.
COMMON_DOCS = 100
#: Nothing is known of a language without documents, so none of its texts is rejected.
OPEN_BAND = (0.0, np.inf, np.inf)
MIN_WORDS = 50
#: A task merges its counts of n-grams when so many have come together.
MERGE_KEYS = 1_000_000
MAX_REPEAT_SHARE = 0.5


_U = np.uint64
_STEP = _U(0xD6E8FEB86659FD93)
#: Bits of a code point.
_POINT = 21


def _symbol(c: int) -> int:
    """The code point that stands for a character in n-grams."""
    s = chr(c)
    if s.isspace() or c < 32:
        return ord(" ")
    if s.isdecimal():
        return ord("0")
    if c < 128 and not s.isalpha():
        return ord("." if s in ".,;:!?'\"()-" else "#")
    return ord(s.lower()) if len(s.lower()) == 1 else c


_SYMBOLS = np.array([_symbol(c) for c in range(0x20000)] + list(range(0x20000, 1 << _POINT)), dtype=np.int32)
_MARKS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts and their offsets."""
    first = _FIRST_BYTE[data]
    starts = np.flatnonzero(first)
    points = data[starts].astype(np.int32)
    wide = np.flatnonzero(points >= 0xC0)
    lead = points[wide]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x7F >> size)
    for i in (1, 2, 3):
        more = size > i
        value[more] = value[more] << 6 | data[starts[wide[more]] + i] & 0x3F
    points[wide] = value
    return points, np.append(0, np.cumsum(first))[offsets]


def _squeezed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts and their offsets, runs of one kind of mark or space as one."""
    points, offsets = _code_points(data, offsets)
    symbols = _SYMBOLS[points]
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != symbols[:-1]) | (symbols[1:] >= ord("a"))
    keep[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return symbols[keep], np.append(0, np.cumsum(keep))[offsets]


def _hashes(gram: list[np.ndarray]) -> np.ndarray:
    """64-bit hashes of n-grams, given as their halves and each of their symbols."""
    out = np.zeros(len(gram[0]), dtype=_U)
    for part in gram:
        out = out * _STEP + part.astype(_U) + _U(1)
    return mix(out)


def _inside(offsets: np.ndarray) -> np.ndarray:
    """Whether the n-gram at each symbol ends within its text."""
    ok = np.ones(max(0, int(offsets[-1]) - ORDER + 1), dtype=bool)
    for i in range(1, ORDER):
        cut = offsets[1:-1] - i
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok


def _ngrams(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """(half of the text and symbols of every n-gram, n-grams of each text)."""
    data, offsets = text_arrays(column)
    halves = RangeHash(data).of(offsets[:-1], offsets[1:]) & _U(1)
    symbols, offsets = _squeezed(data, offsets)
    at = np.flatnonzero(_inside(offsets)) if len(symbols) >= ORDER else np.zeros(0, dtype=np.int64)
    n = np.maximum(np.diff(offsets) - ORDER + 1, 0)
    return [np.repeat(halves, n), *(symbols[at + i] for i in range(ORDER))], n


def _summed(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted hashes, heads, tails and counts of distinct n-grams from several such."""
    hashes, heads, tails, n = (np.concatenate(x) for x in zip(*counts))
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    own = order[starts]
    return hashes[starts], heads[own], tails[own], np.add.reduceat(n[order], starts) if len(n) else n


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences n of each n-gram in each half of the texts. Each task sums up before the shuffle.

    head has the half and the first two symbols, tail the others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [(np.zeros(0, _U), *np.zeros((3, 0), np.int64))], 0
        for batch in batches:
            for part in chunks(batch, text):
                gram, _ = _ngrams(part.column(text))
                half, a, b, c, d, e = (x.astype(np.int64) for x in gram)
                held.append(_summed([(_hashes(gram), (half << _POINT | a) << _POINT | b,
                                      (c << _POINT | d) << _POINT | e, np.ones(len(a), np.int64))]))
                waiting += len(held[-1][0])
                if waiting > max(MERGE_KEYS, len(held[0][0])):
                    held, waiting = [_summed(held)], 0
        _, *columns = _summed(held)
        for i in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i: i + 100_000]) for x in columns],
                                             names=["head", "tail", "n"])

    rows = map_batches(docs.select(text), count, "head bigint, tail bigint, n bigint")
    return rows.groupBy("head", "tail").agg(F.sum("n").alias("n"))


@dataclass
class KneserNey:
    """Modified Kneser-Ney probabilities of n-grams by order, as bits (-log2).

    levels has for each order, from the lowest, the bits of the n-grams seen and those
    that an n-gram not seen costs after each context, besides its bits in the next lower order.
    """

    levels: list[tuple[HashTable, HashTable]]
    #: Bits of a symbol that was never seen.
    unseen: float
    #: Median bits of each language and how far the band reaches below and above it for
    #: a text of one n-gram.
    bands: dict[str | None, tuple[float, float, float]] = field(default_factory=dict)

    @classmethod
    def of_counts(cls, gram: list[np.ndarray], n: np.ndarray) -> KneserNey:
        """From distinct n-grams of the highest order (half and symbols) and their counts."""
        orders = []
        symbols = len(np.unique(np.concatenate([np.unique(x) for x in gram[1:]]))) + 1
        while len(gram) > 1:
            of = [max(1, int((n == i).sum())) for i in range(1, 5)]
            y = of[0] / (of[0] + 2 * of[1])
            cut = np.clip([i - (i + 1) * y * of[i] / of[i - 1] for i in (1, 2, 3)], 0.05, [0.95, 1.9, 2.9])
            less = cut[np.minimum(n, 3) - 1]
            contexts, inside = np.unique(_hashes(gram[:-1]), return_inverse=True)
            total = np.bincount(inside, n, len(contexts))
            left = np.bincount(inside, less, len(contexts)) / total
            # a lower order counts in how many contexts an n-gram goes on, not how often
            _, first, lower, going_on = np.unique(_hashes([gram[0], *gram[2:]]), return_index=True,
                                                  return_inverse=True, return_counts=True)
            orders.append((_hashes(gram), (n - less) / total[inside], left[inside], lower, contexts, left))
            gram, n = [gram[0][first], *(x[first] for x in gram[2:])], going_on
        levels, below = [], np.full(len(n), 1 / symbols)
        while orders:
            hashes, own, weight, lower, contexts, left = orders.pop()
            below = own + weight * below[lower]
            levels.append((HashTable(hashes, -np.log2(below)), HashTable(contexts, -np.log2(left))))
        return cls(levels, float(np.log2(symbols)))

    def bits(self, gram: list[np.ndarray]) -> np.ndarray:
        """-log2 of the probability of each n-gram's last symbol after the others."""
        out, open_ = np.zeros(len(gram[0])), np.arange(len(gram[0]))
        for seen, after in self.levels[::-1]:
            found, bits = seen.find(_hashes(gram))
            out[open_[found]] += bits[found]
            open_, gram = open_[~found], [x[~found] for x in gram]
            known, bits = after.find(_hashes(gram[:-1]))
            out[open_[known]] += bits[known]
            gram = [gram[0], *gram[2:]]
        out[open_] += self.unseen
        return out


def _mean_bits(column: pa.Array, model: KneserNey) -> tuple[np.ndarray, np.ndarray]:
    """(mean bits a character, n-grams) of each text by the counts of the other half; NaN for
    texts shorter than an n-gram."""
    gram, n = _ngrams(column)
    bits = per_text(model.bits([gram[0] ^ _U(1), *gram[1:]]), np.append(0, np.cumsum(n)))
    return np.where(n > 0, bits / np.maximum(n, 1), np.nan), n


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> KneserNey:
    """Count all texts, make the model and set a band for each language."""
    found = count_ngrams(docs, text).toArrow()
    head, tail, n = (found.column(c).to_numpy() for c in ("head", "tail", "n"))
    point = (1 << _POINT) - 1
    model = KneserNey.of_counts([
        head >> 2 * _POINT, *((x >> i * _POINT & point).astype(np.int32) for x, i in (
            (head, 1), (head, 0), (tail, 2), (tail, 1), (tail, 0)))], n)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> dict:
        bits, n = _mean_bits(part.column(text), sent.value)
        return {"bits": bits, "n": n}

    scored = saved(per_chunk(docs.select(text, F.col(language).alias("of")), text, "bits double, n bigint",
                             score, keep=["of"]).where("n > 0"), "document-bits")
    middles = scored.groupBy(F.col("of").alias("name")).agg(F.percentile_approx("bits", 0.5).alias("mid"))
    off = scored.join(F.broadcast(middles), F.col("of").eqNullSafe(F.col("name"))).select(
        "name", "mid", ((F.col("bits") - F.col("mid")) * F.sqrt("n")).alias("off"))
    quartiles = F.percentile_approx("off", [0.25, 0.75]).alias("q")
    common = off.agg(quartiles).first().q
    for r in off.groupBy("name", "mid").agg(F.count("*").alias("docs"), quartiles).collect():
        low, high = (np.array(r.q) * r.docs + np.array(common) * COMMON_DOCS) / (r.docs + COMMON_DOCS)
        model.bands[r.name] = (r.mid, max(-BAND_WIDTH * low, 0.0), max(BAND_WIDTH * high, 0.0))
    return model


def _repeated(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each hash occurs again in its document, whether it occurred before)."""
    keys = mix(hashes ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, before


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Words, their characters, marks, repeated lines and words in repeated windows of each text."""
    data, offsets = text_arrays(column)
    words = Words(data, offsets, SPACED, lower=False)
    docs = np.arange(len(offsets) - 1)
    hashes, whole = words.shingles(3)
    at = np.flatnonzero(whole)
    again = np.zeros(len(hashes) + 2, dtype=bool)
    again[at] = _repeated(np.repeat(docs, words.counts)[at], hashes[at])[0]
    again[1:] |= again[:-1] | np.append(False, again[:-2])
    ends = np.unique(np.concatenate([np.flatnonzero(data == 10), offsets[1:]]))
    starts = np.append(0, ends[:-1] + (data[np.minimum(ends[:-1], len(data) - 1)] == 10)) \
        if len(data) else ends
    starts = np.maximum.accumulate(starts) if len(starts) else starts
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(offsets, starts, side="right") - 1
    before = _repeated(line_doc, RangeHash(data).of(starts, ends))[1]
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": per_text(SPACED[data] & _FIRST_BYTE[data], offsets),
        "n_symbols": per_text(_MARKS[data], offsets),
        "n_dup_lines": np.bincount(line_doc[before], minlength=len(docs)).astype(np.int64),
        "n_repeat_words": per_text(again[: len(hashes)], words.first),
    }


JUDGED = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, bits double, base_failed boolean, kept boolean")


def judge(docs: DataFrame, model: KneserNey, text: str = "text", language: str = "lang",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts, bits a character, base_failed and kept of each document.

    base_failed: fewer than MIN_WORDS words or more than MAX_REPEAT_SHARE of them in
    repeated 3-word windows. kept: not base_failed and within the band of the language.
    Null texts are empty; a document without a language has the band of such documents.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def look(part: pa.RecordBatch) -> dict:
        held = sent.value
        out = text_counts(part.column(text))
        out["bits"], n = _mean_bits(part.column(text), held)
        middle, below, above = np.array([held.bands.get(x, OPEN_BAND) for x in
                                         part.column(language).to_pylist()]).reshape(-1, 3).T
        off = (out["bits"] - middle) * np.sqrt(n)
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            out["n_repeat_words"] > MAX_REPEAT_SHARE * out["n_words"])
        out["kept"] = ~out["base_failed"] & ~((off < -below) | (off > above))
        return out

    return per_chunk(docs, text, JUDGED, look, None if keep is None else [*keep, language])


def remove_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject."""
    model = fit(docs)
    return sheltered(docs, ["text", "lang"], lambda own: judge(own, model).where("kept"))


def run_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang")
    return judge(docs, fit(docs), keep=["doc_id"]).drop("lang")
