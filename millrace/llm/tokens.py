"""Token files: documents as token ids, any of which can be read on its own.

Ids are split into chunks of eight bits (directly addressable codes). The first
chunks of all ids stand in a row, with a bitmap that tells which ids go on; the second
chunks of those stand in the next row, and so on. The number of ones before an id in
the bitmap is its place in the next row, so a reader finds any token of a mapped file
by a few lookups, without decoding its neighbours.

A file begins with ``MAGIC``, the length of a JSON header as eight bytes (least first) and the
header, which lists the file's arrays as name: [type, offset, length].
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.bits import RankedBits
from millrace.llm.store import read_corpus, small_or_shuffled
from millrace.llm.words import chunks, map_batches, text_arrays
from millrace.session import job_dir
from millrace.sinks.objects import put_object

MAGIC = b"tokens01"
ALIGNED = 64
#: A file is complete once it has so many tokens; a document is never divided.
FILE_TOKENS = 1 << 24
#: Tokens passed on at a time when files are read.
READ_TOKENS = 1 << 19
#: Encoded pieces are remembered up to this length, and so many of them.
PIECE_BYTES, PIECES = 64, 500_000

#: Kinds of bytes by which texts are cut before they are encoded.
OTHER, LETTER, DIGIT, MARK, QUOTE, BLANK = range(6)
KINDS = np.array([
    BLANK if chr(b) in " \t\n\v\f\r" else OTHER if not 32 < b < 127 else QUOTE if chr(b) == "'" else
    LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else MARK for b in range(256)])
#: Whether a new piece begins between two kinds; a quote may go on with letters, as in 's.
BORDERS = np.array([[a != b and OTHER not in (a, b) and a != BLANK and {a, b} != {MARK, QUOTE}
                     and (a, b) != (QUOTE, LETTER) for b in range(6)] for a in range(6)])
#: Kinds that are neither white space nor unknown.
SEEN = np.array([k in (LETTER, DIGIT, MARK, QUOTE) for k in range(6)])
#: After a space, these bytes surely begin no white space.
PLAIN = np.array([b > 32 and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
#: Letters below this one are letters in every version of Unicode in use.
LETTERS_END = "\u0530"
#: The character that stands for each byte in the tokenizer's vocabulary: itself if it can be
#: seen, else the next one from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SHOWN = dict(zip((b for b in range(256) if b not in VISIBLE), range(256, 512)))


class Codes:
    """Numbers below 2**32 as rows of chunks, with random access."""

    def __init__(self, rows: list[tuple[np.ndarray, RankedBits]]) -> None:
        self.rows = rows

    @classmethod
    def of(cls, values: np.ndarray) -> Codes:
        rows = []
        while len(values) or not rows:
            rest = values >> 8
            rows.append((values.astype(np.uint8), RankedBits.of(rest > 0)))
            values = rest[rest > 0]
        return cls(rows)

    def take(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        out, left = np.zeros(len(places), dtype="<u4"), np.arange(len(places))
        for i, (row, more) in enumerate(self.rows):
            out[left] |= row[places].astype(np.uint32) << np.uint32(8 * i)
            on = more.at(places)
            left, places = left[on], more.rank(places[on])
        return out


class TokenFile:
    """A token file in memory or mapped: its documents' keys, bounds and tokens."""

    def __init__(self, data: bytes | memoryview | np.ndarray) -> None:
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(bytes(data[8:16]), "little")
        self.arrays = {name: np.frombuffer(data, dtype, length, offset) for name, (dtype, offset, length)
                       in json.loads(bytes(data[16: 16 + size])).items()}
        self.keys = pa.array(self.arrays["keys"], mask=self.arrays["absent"].astype(bool))
        self.starts = self.arrays["starts"]
        rows = sum(name.startswith("chunks") for name in self.arrays)
        self.codes = Codes([(self.arrays[f"chunks{i}"], RankedBits(
            self.arrays[f"more{i}"], self.arrays[f"before{i}"])) for i in range(rows)])

    @staticmethod
    def pack(keys: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
        """The bytes of a file of documents with so many ``ids`` each."""
        arrays = {"keys": keys.fill_null(0).to_numpy(), "absent": keys.is_null().to_numpy(
            zero_copy_only=False).astype(np.uint8), "starts": np.append(0, np.cumsum(counts))}
        for i, (row, more) in enumerate(Codes.of(ids).rows):
            arrays |= {f"chunks{i}": row, f"more{i}": more.blocks, f"before{i}": more.before}
        room, at, header = ALIGNED * (4 + 2 * len(arrays)), 0, {}
        for name, a in arrays.items():
            header[name] = [a.dtype.str, room + at, len(a)]
            at += -(-a.nbytes // ALIGNED) * ALIGNED
        head = json.dumps(header).encode()
        out = bytearray(room + at)
        out[: 16 + len(head)] = MAGIC + len(head).to_bytes(8, "little") + head
        for name, a in arrays.items():
            out[header[name][1]: header[name][1] + a.nbytes] = memoryview(np.ascontiguousarray(a)).cast("B") \
                if a.nbytes else b""
        return bytes(out)

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The token ids at any places of the file."""
        return self.codes.take(places)

    def document(self, number: int) -> np.ndarray:
        """All token ids of one document."""
        return self.tokens(np.arange(self.starts[number], self.starts[number + 1]))


class Encoder:
    """Token ids of many texts.

    A tokenizer that splits texts into words before it looks for tokens always begins one at
    certain places, for instance at a space followed by something else. Texts are cut
    there, and every distinct piece is encoded once.
    """

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        described = json.loads(model)
        first = described.get("pre_tokenizer") or {}
        self.cuts = not described.get("normalizer") and first.get("type") == "ByteLevel" \
            and first.get("use_regex", True) and not first.get("add_prefix_space")
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def _word(self, piece: str) -> list[int] | None:
        """The ids of a space (or none) and letters, which need no further splitting."""
        if self.cuts and piece.removeprefix(" ").isalpha() and max(piece) < LETTERS_END:
            return [t.id for t in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(SHOWN))]
        return None

    def _look_up(self, pieces: np.ndarray) -> np.ndarray:
        """Number of each piece among the known ones, after encoding those that are new."""
        if len(self.known) > PIECES:
            self._forget()
        numbers = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(numbers < 0)
        new = pieces[unknown].tolist()
        found = [self._word(p) for p in new]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch([new[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        numbers[unknown] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(new, numbers[unknown].tolist()))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return numbers

    def _bounds(self, column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces begin, and the end of the last."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts and len(data):
            # The last space before something else goes with it, other white space doesn't.
            cut[:-2] = (data[:-1] == 32) & PLAIN[data[1:]]
            cut[np.maximum(offsets - 1, 0)] = False
            kind = KINDS[data]
            cut[1:-1] |= BORDERS[kind[:-1], kind[1:]]
            feed = np.flatnonzero(data[1:-1] == 10) + 1
            cut[feed + 1] |= SEEN[kind[feed - 1]] & SEEN[kind[feed + 1]]
            for mark in self.special:
                for i in np.flatnonzero(pc.match_substring(column, mark).fill_null(False)):
                    cut[offsets[i]: offsets[i + 1]] = False
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids); ``end`` follows each text, null ones too."""
        data, offsets = text_arrays(column)
        bounds = self._bounds(column, data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        which = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False))[pieces.indices.to_numpy()]
        starts = self.ends[which]
        sizes = self.ends[which + 1] - starts
        ends = np.append(0, np.cumsum(sizes))
        counts = np.diff(ends[np.searchsorted(bounds, offsets)])
        places = np.arange(ends[-1])
        out = np.full(len(places) + len(column), end, dtype=np.uint32)
        out[places + np.repeat(np.arange(len(column)), counts)] = self.ids[
            places + np.repeat(starts - ends[:-1], sizes)]
        return counts + 1, out


@lru_cache(maxsize=2)
def _encoder(model: str) -> Encoder:
    """The encoder of a worker, which keeps what it knows from task to task."""
    return Encoder(model)


def write_tokens(docs: DataFrame, folder: str, model: str, text: str = "text", key: str = "doc_id",
                 end: int = 0) -> None:
    """Encode whole texts and write token files to ``folder``, in ascending order of ``key``.

    ``model`` is the text of a JSON file of the tokenizers library, and ``key`` an integer
    column. Each document ends with the id ``end``; null and empty texts have nothing else.
    Documents with null keys come first, equal keys stand side by side. Files follow each other
    in the order of their names, which ``folder``/index lists with their tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(sent.value), TaskContext.get().partitionId(), 0
        keys, counts, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:06d}"
            put_object(f"{folder}/files", name, TokenFile.pack(
                pa.concat_arrays(keys), np.concatenate(counts), np.concatenate(ids)))
            return pa.RecordBatch.from_pydict({"file": [name], "tokens": [held]})

        for batch in batches:
            for piece in chunks(batch, text):
                n, found = encoder.encode(piece.column(text), end)
                keys.append(piece.column(key).cast(pa.int64()))
                counts.append(n)
                ids.append(found)
                held += len(found)
                if held >= FILE_TOKENS:
                    yield flush()
                    keys, counts, ids, held, number = [], [], [], 0, number + 1
        if keys:
            yield flush()

    order = [F.col(key), F.xxhash64(text)]
    ordered = docs.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order)
    map_batches(ordered, write, "file string, tokens bigint").write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of token files: ``key``, start, n_tokens and ids.

    start counts the tokens of all documents before, in all files; ids holds four bytes for
    each token, least first.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                file, low = TokenFile(memoryview(content.as_buffer())), 0
                while low < len(file.keys):
                    high = int(np.searchsorted(file.starts, file.starts[low] + READ_TOKENS, side="right")) - 1
                    high = min(max(high, low + 1), len(file.keys))
                    starts = file.starts[low: high + 1]
                    ids = file.tokens(np.arange(starts[0], starts[-1]))
                    yield pa.RecordBatch.from_arrays([
                        file.keys.slice(low, high - low), pa.array([path.rsplit("/", 1)[1]] * (high - low)),
                        pa.array(starts[:-1]), pa.array(np.diff(starts)),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [
                            None, pa.py_buffer((starts - starts[0]) * 4), pa.py_buffer(ids)]).cast(pa.binary())],
                        names=[key, "file", "at", "n_tokens", "ids"])
                    low = high

    index = spark.read.schema("file string, tokens bigint").parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    files = spark.read.format("binaryFile").load(f"{folder}/files").select("path", "content") \
        if index.take(1) else spark.createDataFrame([], "path string, content binary")
    rows = map_batches(files, read, f"`{key}` bigint, file string, at bigint, n_tokens bigint, ids binary")
    return rows.join(small_or_shuffled(starts, 100), "file").select(
        key, (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def run_token_files(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files and list what these hold: place, size and checksum."""
    model = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = job_dir(spark, "token-files")
    write_tokens(read_corpus(spark, root, "documents"), folder, Path(model).read_text())
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
