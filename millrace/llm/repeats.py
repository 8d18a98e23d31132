"""Remove long passages that occur more than once in a corpus, to the byte.

A byte goes if a string of ``window`` bytes that covers it also starts at
another place. Suffixes are sampled instead of sorted in full: every window
names one of its positions, its anchor, by content alone, so equal windows have
equal anchors at the same distance. What is known of anchors is then passed on
to what lies around them, in three steps that each look only at what the last
one left open:

1. anchors whose own bytes occur once can't lie in a repeated window;
2. the windows around a repeated anchor are taken in cells of neighbouring
   windows: what all windows of a cell have in common must repeat for any of
   them to repeat, and if all that they cover repeats, so do they all;
3. the windows of the cells still open are compared one by one.

Each step is a Spark aggregation of short hashes and a join back, so a passage
that stands in a third of all documents is counted in parts, and no group of
copies is ever gathered in one task. Both sides of the joins with repeated cells
and windows grow with the corpus, so these are shuffled at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved, sheltered, small_or_shuffled
from millrace.llm.words import RangeHash, chunks, map_batches, mix, per_chunk, text_arrays

#: Bytes of an anchor, and neighbouring windows in a cell.
ANCHOR, CELL = 64, 24

#: Where a range ends that takes in a whole text; no string of Spark's is longer.
FAR = (1 << 31) - 1

_U = np.uint64


def _anchors(data: np.ndarray, offsets: np.ndarray, hashes: RangeHash, window: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, last window) of each run of windows with one anchor."""
    length = min(ANCHOR, window)
    none = np.zeros(0, dtype=np.int64)
    if len(data) < window:
        return none, none, none
    at = np.arange(len(data) - length + 1)
    order = (hashes.of(at, at + length) >> _U(32) << _U(32)) | at.astype(_U)
    wide = window - length + 1
    padded = np.full(-(-len(order) // wide) * wide, np.iinfo(_U).max, dtype=_U)
    padded[: len(order)] = order
    rows = padded.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - window + 1
    anchor = (np.minimum(behind[:n], ahead[wide - 1: wide - 1 + n]) & _U(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(n, dtype=bool)
    for end in offsets[1:-1]:
        whole[max(0, end - window + 1): end] = False
    windows = np.flatnonzero(whole)
    if not len(windows):
        return none, none, none
    anchor = anchor[windows]
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[new], windows[new], windows[np.append(new[1:], len(windows)) - 1]


RUNS = ("text_key bigint, anchor bigint, at bigint, first bigint, last bigint, cell int, "
        "shared array<bigint>, whole array<bigint>")


def _anchor_hashes(texts: DataFrame, window: int) -> DataFrame:
    """(anchor): the hash of every anchor, as in ``_runs``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_arrays(part.column("text"))
                hashes = RangeHash(data)
                at, _, _ = _anchors(data, offsets, hashes, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.of(at, at + min(ANCHOR, window)).view(np.int64))], names=["anchor"])

    return map_batches(texts.select("text"), cut, "anchor bigint")


def _runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor: the anchor's hash and place, and for each cell
    from ``cell`` on the hash of what its windows share and of all that they cover
    (0 if that doesn't fit in the text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_arrays(part.column("text"))
                hashes = RangeHash(data)
                at, first, last = _anchors(data, offsets, hashes, window)
                doc = np.searchsorted(offsets, at, side="right") - 1
                low, high = (at - last) // CELL, (at - first) // CELL
                many = high - low + 1
                bounds = np.append(0, np.cumsum(many))
                cell = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - low, many)
                begin = np.repeat(at, many) - (cell + 1) * CELL + 1
                end = np.repeat(at, many) - cell * CELL + window
                name = cell.astype(_U)
                fits = (begin >= np.repeat(offsets[doc], many)) & (end <= np.repeat(offsets[doc + 1], many))
                common = mix(hashes.of(begin + CELL - 1, end - CELL + 1) + name)
                cover = np.where(fits, mix(hashes.of(np.where(fits, begin, 0), np.where(fits, end, 0))
                                           + name) | _U(1), _U(0))
                start, lists = offsets[doc], pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key").take(pa.array(doc)),
                     pa.array(hashes.of(at, at + min(ANCHOR, window)).view(np.int64)),
                     pa.array(at - start), pa.array(first - start), pa.array(last - start),
                     pa.array(low.astype(np.int32)),
                     pa.ListArray.from_arrays(lists, pa.array(common.view(np.int64))),
                     pa.ListArray.from_arrays(lists, pa.array(cover.view(np.int64)))],
                    names=["text_key", "anchor", "at", "first", "last", "cell", "shared", "whole"])

    return map_batches(texts, cut, RUNS)


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """(text_key, n, first, hash) of each window that starts in one of the text's ``open`` ranges."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_arrays(part.column("text"))
                ranges = part.column("open")
                bounds = ranges.offsets.to_numpy() - ranges.offsets[0].as_py()
                inner = ranges.flatten()
                low, high = (inner.field(i).to_numpy() for i in (0, 1))
                doc = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                many = high - low + 1
                place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
                doc = np.repeat(doc, many)
                at = place + offsets[doc]
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key").take(pa.array(doc)), part.column("n").take(pa.array(doc)),
                     pa.array(place), pa.array(RangeHash(data).of(at, at + window).view(np.int64))],
                    names=["text_key", "n", "first", "hash"])

    return map_batches(texts, cut, "text_key bigint, n bigint, first bigint, hash bigint")


def repeated_ranges(docs: DataFrame, window: int = 400, text: str = "text") -> DataFrame:
    """(text_key, ranges): the byte ranges of each text that are covered by repeated windows.

    text_key is xxhash64 of the text. Ranges are sorted and apart from each other; that of a
    text that occurs more than once goes from 0 to far beyond its end.
    """
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).where(
        F.octet_length("text") >= window)
    anchors = saved(_anchor_hashes(texts, window).groupBy("anchor").count().where("count > 1")
                    .select("anchor"), "repeated-anchors")
    found = _runs(texts, window).join(small_or_shuffled(anchors, 16), "anchor").groupBy(
        "text_key", "at", "first", "last", "cell").agg(
        F.count("*").alias("n"), F.first("shared").alias("shared"), F.first("whole").alias("whole"))
    cells = found.select("text_key", "n", "at", "first", "last", "cell", F.posexplode(
        F.arrays_zip("shared", "whole")).alias("i", "of")).select(
        "text_key", "n", "at", "first", "last", (F.col("cell") + F.col("i")).alias("cell"),
        "of.shared", "of.whole")
    cells = saved(cells, "window-cells")
    groups = saved(cells.groupBy("shared").agg(
        F.sum("n").alias("_places"), F.min("whole").alias("_low"), F.max("whole").alias("_high"))
        .where("_places > 1").select("shared", (
            (F.col("_low") == F.col("_high")) & (F.col("_low") != 0)).alias("alike")), "repeated-cells")
    near = saved(cells.join(groups.hint("merge"), "shared"), "open-cells")

    last_window = F.col("at") - F.col("cell") * CELL
    first_window = last_window - CELL + 1
    covered = near.where("alike").select("text_key", first_window.alias("low"),
                                         (last_window + window).alias("high"))
    copies = near.where("n > 1").select("text_key").distinct().select(
        "text_key", F.lit(0).cast("long").alias("low"), F.lit(FAR).cast("long").alias("high"))
    ranges = near.where("NOT alike").groupBy("text_key").agg(
        F.max("n").alias("n"), F.collect_list(F.struct(
            F.greatest("first", first_window).alias("low"),
            F.least("last", last_window).alias("high"))).alias("open"))
    ranges = saved(ranges, "open-ranges")
    once = texts.join(small_or_shuffled(ranges.select("text_key"), 16), "text_key", "left_semi") \
        .groupBy("text_key").agg(F.first("text").alias("text"))
    windows = saved(_windows(once.join(ranges, "text_key"), window), "open-windows")
    again = saved(windows.groupBy("hash").agg(F.sum("n").alias("_places")).where("_places > 1")
                  .select("hash"), "repeated-windows")
    single = windows.join(again.hint("merge"), "hash").select(
        "text_key", F.col("first").alias("low"), (F.col("first") + window).alias("high"))
    # a range travels as one number: a list of structs would take four times the space
    span = F.shiftleft("low", 32) + F.col("high")
    return saved(_merged(covered.union(copies).union(single).groupBy("text_key").agg(
        F.collect_list(span).alias("spans"))), "repeated-ranges")


def _merged(found: DataFrame) -> DataFrame:
    """(text_key, ranges) of (text_key, spans): sorted, overlapping and touching ones joined."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            spans = batch.column("spans")
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).to_numpy())
            low, high = spans.flatten().to_numpy() >> 32, spans.flatten().to_numpy() & FAR
            order = np.lexsort((low, text))
            text, low, high = text[order], low[order], high[order]
            first = np.append(True, text[1:] != text[:-1])
            # a text's reach starts anew: ends are ranked so that later texts lie above earlier ones
            rank = np.empty(len(high), dtype=np.int64)
            by_end = np.lexsort((high, text))
            rank[by_end] = np.arange(len(high))
            reach = high[by_end][np.maximum.accumulate(rank)]
            new = np.flatnonzero(first | np.append(True, low[1:] > reach[:-1]))
            ranges = pa.StructArray.from_arrays(
                [pa.array(low[new]), pa.array(reach[np.append(new[1:], len(low)) - 1])], names=["low", "high"])
            bounds = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.ListArray.from_arrays(pa.array(bounds), ranges)],
                names=["text_key", "ranges"])

    return map_batches(found, join, "text_key bigint, ranges array<struct<low: bigint, high: bigint>>")


def _cut(docs: DataFrame, window: int, text: str, schema: str, work, keep: list[str]) -> DataFrame:
    """``docs`` with the columns that ``work`` makes of (bytes, removed ranges) of each text."""
    names = [c.split()[0] for c in schema.split(", ")]

    def look(part: pa.RecordBatch) -> dict:
        data, offsets = text_arrays(part.column(text))
        ranges, out = part.column("ranges"), []
        many = pc.fill_null(pc.list_value_length(ranges), 0).to_numpy()
        flat = ranges.flatten()
        every = np.stack([flat.field(i).to_numpy() for i in (0, 1)], axis=1)
        for i, end in enumerate(np.cumsum(many).tolist()):
            raw, own = data[offsets[i]: offsets[i + 1]], every[end - many[i]: end]
            out.append(work(raw, np.minimum(own, len(raw))))
        return {c: pa.array([o[k] for o in out]) if out else [] for k, c in enumerate(names)}

    found = repeated_ranges(docs, window, text)
    rows = docs.withColumn("text_key", F.xxhash64(text)).join(
        small_or_shuffled(found, 40 + 32 * F.size("ranges")), "text_key", "left")
    return per_chunk(rows, text, schema, look, keep=[*keep, "ranges"]).drop("ranges")


def _kept(raw: np.ndarray, removed: np.ndarray) -> bytes:
    keep = np.ones(len(raw), dtype=bool)
    for a, b in removed:
        keep[a:b] = False
    return raw[keep].tobytes()


def remove_repeats(docs: DataFrame, window: int = 400, text: str = "text") -> DataFrame:
    """``docs`` without the repeated passages of their texts; null texts become empty.

    Bytes of characters that are cut in two are dropped.
    """
    rest = lambda raw, removed: (_kept(raw, removed).decode(errors="ignore"),)
    return sheltered(docs, [text], lambda own: _cut(
        own, window, text, f"{text} string", rest, [c for c in own.columns if c != text]))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands elsewhere too, and the hash of the rest."""
    import hashlib

    def digest(raw: np.ndarray, removed: np.ndarray) -> tuple:
        return (len(raw), int((removed[:, 1] - removed[:, 0]).sum()), len(removed),
                hashlib.sha256(_kept(raw, removed)).hexdigest())

    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return _cut(docs, 400, "text", "n_bytes bigint, n_removed bigint, n_spans bigint, "
                "kept_sha256 string", digest, ["doc_id"])
