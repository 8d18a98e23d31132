"""Fill-in-the-middle training texts, cut at word or line borders.

A wavelet matrix over the character classes of a batch of texts answers how many
bytes of a class stand before any position. The counts of the classes that end a
unit add up to the number of units before a position, so bisection on these
counts finds both cuts of all texts at once, and the counts of continuation bytes
turn byte positions into characters.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bits import RankedBits
from millrace.llm.store import read_corpus
from millrace.llm.words import SPACED, per_chunk, text_arrays

#: Classes of bytes. A continuation byte is any but the first of a character.
INSIDE, INSIDE_MORE, END, END_MORE, SPACE, LINE_FEED = range(6)
CLASS_BITS = 3
CONTINUATIONS = (INSIDE_MORE, END_MORE)
#: Classes whose bytes are the last of a unit; what follows the last of them is a unit too.
UNITS = {"words": (END, END_MORE), "lines": (LINE_FEED,)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte of some texts, which begin at ``offsets``."""
    word = SPACED[data]
    last = np.ones(len(data), dtype=bool)
    last[:-1] = ~word[1:]
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    spaces = np.where(data == 10, LINE_FEED, SPACE)
    return np.where(word, 2 * last + ((data & 0xC0) == 0x80), spaces).astype(np.uint8)


class WaveletMatrix:
    """Small numbers with rank queries: one bitmap and one directory of counts for each bit."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, RankedBits.of(ones), len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each position."""
        ends = np.append(ends, 0)
        for bit, bitmap, zeros in self.levels:
            ones = bitmap.rank(ends)
            ends = zeros + ones if value >> bit & 1 else ends - ones
        return ends[:-1] - ends[-1]

    def rank_any(self, values: tuple[int, ...], ends: np.ndarray) -> np.ndarray:
        """How many of the numbers before each position are among ``values``."""
        return sum(self.rank(v, ends) for v in values)

    def reach(self, values: tuple[int, ...], counts: np.ndarray, low: np.ndarray,
              high: np.ndarray) -> np.ndarray:
        """The first position from ``low`` on that has ``counts`` of ``values`` before it, or ``high``."""
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.rank_any(values, middle) >= counts
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def _draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2**32 that depend on the key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i: i + 4], "big") for i in (0, 4, 8, 12)]


def _joined(*parts: str | pa.Array) -> pa.Array:
    """Texts made of marks and arrays of pieces."""
    large = [pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")]
    return pc.binary_join_element_wise(*large)


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", unit: str = "words",
                   seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with output, the text to train on, and n, form, prefix_chars and middle_chars.

    n counts the units of the text: words with the white space before them (or lines with
    their line feed), and what is left at the end. Two cuts between units are drawn from
    ``key``. ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of these
    to suffix, prefix, middle (form spm), the others to prefix, suffix, middle (psm), each
    part behind its mark. All other texts stay as they are (plain, no numbers of characters),
    as do empty ones and texts that contain a mark. A null text is empty. Rows with equal
    keys, null ones included, share their draws. Columns with the name of a new one are replaced.
    """
    ends = UNITS[unit]

    def cut(part: pa.RecordBatch) -> dict:
        column = part.column(text).cast(pa.large_string()).fill_null("")
        data, offsets = text_arrays(column)
        first, last = offsets[:-1], offsets[1:]
        classes = byte_classes(data, offsets)
        ranks = WaveletMatrix(classes, CLASS_BITS)
        before = ranks.rank_any(ends, first)
        n = ranks.rank_any(ends, last) - before
        full = last > first
        n[full] += ~np.isin(classes[last[full] - 1], ends)

        draws = np.array([_draws(seed, k) for k in part.column(key).to_pylist()]).reshape(-1, 4)
        units = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
        cuts = ranks.reach(ends, (before[:, None] + units).T.ravel(), np.tile(first, 2), np.tile(last, 2))
        more = ranks.rank_any(CONTINUATIONS, np.concatenate([first, cuts])).reshape(3, -1)
        cuts = cuts.reshape(2, -1)
        chars = np.diff(np.vstack([first, cuts]) - more, axis=0)

        marked = pc.match_substring_regex(column, "|".join([PREFIX, SUFFIX, MIDDLE])).to_numpy(
            zero_copy_only=False)
        plain = ~full | marked | (draws[:, 2] % 100 >= rate)
        spm = draws[:, 3] % 100 < suffix_first
        bounds = np.append(np.vstack([first, cuts]).T.ravel(), len(data))
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        prefix, middle, suffix = (pieces.take(pa.array(np.arange(i, len(pieces), 3))) for i in range(3))
        output = pc.if_else(pa.array(plain), column, pc.if_else(
            pa.array(spm),
            _joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
            _joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
        return {"output": output.cast(pa.string()), "n": n,
                "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                "prefix_chars": pa.array(chars[0], mask=plain),
                "middle_chars": pa.array(chars[1], mask=plain)}

    schema = "output string, n bigint, form string, prefix_chars bigint, middle_chars bigint"
    names = docs.columns if keep is None else keep
    read = docs.select(*dict.fromkeys([*names, key, text]))
    made = per_chunk(read, text, schema, cut)
    return made.select(*(c for c in names if c not in schema.split()), "output", "n", "form",
                       "prefix_chars", "middle_chars")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def run_infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and checksums of every document's fill-in-the-middle text."""
    made = fill_in_middle(read_corpus(spark, root, "documents"), keep=["doc_id"])
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
