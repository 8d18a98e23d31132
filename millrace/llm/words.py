"""Words of Arrow text columns as flat arrays: bounds, hashes and shingles.

Texts arrive in tasks as Arrow batches, whose string columns already are one
run of UTF-8 bytes plus offsets. Everything here works on those arrays, so no
Python object is made per text or word. Hashes depend on the word's bytes
alone and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 200_000
#: Spark hands texts to tasks in batches of about this size; its own default only counts rows.
BATCH_BYTES = "4m"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def _class(separators: set[int]) -> np.ndarray:
    return np.array([b not in separators for b in range(256)])


#: Words are what stands between white space: ``[^\x20\x09-\x0D]+``.
SPACED = _class({0x20, *range(0x09, 0x0E)})
#: Words are digits, letters and all non-ASCII characters.
ALNUM = _class({b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha() and b > 96)})

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class HashTable:
    """Values by 64-bit hash in sorted arrays, with an index of where each prefix begins."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], ~_U(0))
        self.values = np.append(values[order], 0).astype(np.float32)
        bits = max(1, len(hashes).bit_length())
        self.shift = _U(64 - bits)
        self.starts = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=_U) << self.shift).astype(
            np.min_scalar_type(len(hashes)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each hash is there, its value)."""
        at = self.starts[hashes >> self.shift].astype(np.int64)
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return self.hashes[at] == hashes, self.values[at]


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            steps = np.ones((2, size), dtype=_U)
            steps[0, 1:], steps[1, 1:] = _U(_BASE), _U(_BASE_INVERSE)
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up, self.down


_POWERS = Powers()


class RangeHash:
    """Hashes of any byte ranges of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=_U)
        np.cumsum((data.astype(_U) + _U(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Words:
    """The words of some texts: byte bounds, hashes and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray,
                 lower: bool = True) -> None:
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = kind[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        full = offsets[1:] > offsets[:-1]
        before[offsets[:-1][full]] = False
        after[offsets[1:][full] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.hashes = RangeHash(self.data).of(self.starts, self.ends)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash of the n words from each word on, whether they end within its text)."""
        total = len(self.hashes)
        out = np.zeros(total, dtype=_U)
        for i in range(min(n, total)):
            out[: total - i] = out[: total - i] * _U(_STEP) + self.hashes[i:]
        left = np.repeat(self.first[1:], self.counts) - np.arange(total)
        return mix(out + _U(n)), left >= n


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of an Arrow string column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about CHUNK_BYTES of text (a longer text stands alone)."""
    if not batch.num_rows:
        return
    _, offsets = text_arrays(batch.column(text))
    lo = 0
    while lo < batch.num_rows:
        hi = int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), batch.num_rows)
        yield batch.slice(lo, hi - lo)
        lo = hi


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with batches of bounded size, however long the texts are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)


def per_chunk(df: DataFrame, text: str, schema: str | T.StructType,
              work: Callable[[pa.RecordBatch], dict | None], keep: list[str] | None = None
              ) -> DataFrame:
    """Rows of ``df`` (columns ``keep``, all by default) with new columns of ``schema``.

    ``work`` gets a batch of bounded text size and returns one array per new
    column. A column that has the name of a new one is replaced.
    """
    new = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    fields = [df.schema[c] for c in names] + list(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                made = work(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(made[c]) if not isinstance(
                        made[c], pa.Array) else made[c] for c in new.names],
                    names=names + new.names)

    read = df if keep is None else df.select(*dict.fromkeys([*keep, text]))
    return map_batches(read, run, T.StructType(fields))


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets`` (0 for empty texts)."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
