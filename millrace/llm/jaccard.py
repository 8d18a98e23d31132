"""N-gram Jaccard join: documents whose sets of word n-grams overlap enough.

Documents are first brought together in blocks. Every set gets names that depend on
its n-grams, so many that two similar sets have one in common (the odds of a miss are
one in ten million for two sets right at the threshold, and less above it). Documents
that share names, directly or through others, make a block; no link leaves its block.

Within a block a T-occurrence search finds the links: every document looks up
its n-grams in inverted lists. Its longest lists are left aside, the short ones
are merged by counting, and what occurs often enough in them is looked for in the long
ones by binary search, which completes the overlap. Documents that are already connected aren't compared
again, which keeps groups of thousands of near copies cheap.

A block too large for one task is split. Each part also gets the same few pivot
documents, which connect the parts of a group of copies. What stays outside the
block's largest component is then compared with all parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.store import join_groups, read_corpus, saved, sheltered, small_or_shuffled
from millrace.llm.words import SPACED, Words, chunks, map_batches, mix, per_chunk, text_arrays

#: Documents and n-grams that a task compares at a time.
PART_DOCS, PART_NGRAMS = 2000, 2_000_000
PIVOTS = 32
#: Names that a set gets, about, and the odds that two sets right at the threshold share none.
NAMES, MISSED = 64, 1e-7
#: Sizes of sets are handled in ranges, each so many times as far as the last.
_SIZE_RANGE = 4
#: Weight of a probe against a merge step when lists are divided into short and long.
_PROBE_WEIGHT = 0.01
#: Candidates that are looked for in the long lists at a time.
PROBED = 64

_U = np.uint64
_NONE = ~_U(0)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which takes six times as long for sets of a few hundred."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def ngram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; fewer than n words count as one n-gram."""
    words = Words(*text_arrays(column), SPACED)
    hashes, _ = words.shingles(n)
    out = []
    for a, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= n:
            out.append(_distinct(hashes[a: a + count - n + 1]))
        else:
            whole = np.zeros(min(count, 1), dtype=_U)
            for h in words.hashes[a: a + count]:
                whole = mix(whole * _U(31) + h)
            out.append(whole)
    return out


def _keyed(sets: list[np.ndarray]) -> dict:
    """n_shingles and set_key of some sets: their sizes and a hash of each, null if it is empty."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    full, keys = sizes > 0, np.zeros(len(sets), dtype=np.int64)
    if full.any():
        flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
        total = np.bitwise_xor.reduceat(mix(flat), starts) + np.add.reduceat(flat, starts)
        keys[full] = mix(total).view(np.int64)
    return {"n_shingles": sizes, "set_key": pa.array(keys, mask=~full)}


def set_keys(docs: DataFrame, n: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (columns ``keep``, all by default) with n_shingles and set_key.

    The key is a hash of the whole set, null if it is empty.
    """
    return per_chunk(docs, text, "n_shingles bigint, set_key bigint",
                     lambda part: _keyed(ngram_sets(part.column(text), n)), keep)


def signatures(ngrams: np.ndarray, threshold: float) -> np.ndarray:
    """Names of the set such that two sets with the threshold's similarity share one.

    The n-grams are placed on a line by their hash, small sets many times. What follows an
    evenly spaced point on it is the same n-gram in two sets as often as their similarity
    says. A name covers as many points as leave odds of MISSED that no name is shared. Sizes
    are handled in ranges; a set close to the end of one is also named as those of the next.
    """
    length = max(1, min(16, int(math.log(1 - MISSED ** (1 / NAMES)) / math.log(min(threshold, 0.99)))))
    names = math.ceil(math.log(MISSED) / math.log(1 - min(threshold, 0.99) ** length))
    points = names * length
    size, out = len(ngrams), []
    weights = _U(0x9E3779B97F4A7C15) ** np.arange(length, dtype=_U)
    first = int(math.log(size, _SIZE_RANGE) + 1e-9)
    last = int(math.log(size / threshold, _SIZE_RANGE) + 1e-6)
    for scale in range(first, last + 1):
        times = -(-2 * points // _SIZE_RANGE ** scale)
        salt = np.arange(times, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(scale)
        line = mix(ngrams + salt[:, None]).ravel()
        # The least n-gram between each point and the next; without one, that of the points behind.
        behind = np.minimum(line // _U((1 << 64) // points), _U(points - 1)).view(np.int64)
        least = np.full(points, _NONE)
        np.minimum.at(least, behind, line)
        found = np.minimum.accumulate(least[::-1])[::-1]
        found[found == _NONE] = found[0]
        number = np.arange(names, dtype=_U) + _U(scale * names)
        out.append(mix(found.reshape(names, length) @ weights + number))
    return np.concatenate(out)


def _shared(keys: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer (key, name) rows that connect the same keys.

    Only the first key with a name keeps it; the others get a name shared with that key alone,
    once for each two keys. So a name that very many sets have doesn't fill one task later.
    """
    by = np.argsort(names, kind="stable")
    keys, names = keys[by], names[by]
    new = np.append(True, names[1:] != names[:-1])[: len(names)]
    hubs = keys[new][np.cumsum(new) - 1]
    pairs = np.unique(np.stack([keys, hubs], axis=1)[~new], axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    own = mix(mix(pairs[:, 0]) + pairs[:, 1])
    return (np.concatenate([keys[new], pairs[:, 0], pairs[:, 1]]),
            np.concatenate([names[new], own, own]))


def _named(docs: DataFrame, n: int, threshold: float, text: str) -> DataFrame:
    """(set_key, name): sets that may be similar are connected by names; equal sets are one."""
    def name(batches):
        seen: set[int] = set()
        for batch in batches:
            keys, names = [np.zeros(0, _U)], [np.zeros(0, _U)]
            for part in chunks(batch, text):
                sets = ngram_sets(part.column(text), n)
                for ngrams, key in zip(sets, _keyed(sets)["set_key"].to_pylist()):
                    if key is not None and key not in seen:
                        seen.add(key)
                        names.append(signatures(ngrams, threshold))
                        keys.append(np.full(len(names[-1]), key, dtype=np.int64).view(_U))
            made = _shared(np.concatenate(keys), np.concatenate(names))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in made],
                                             names=["set_key", "name"])

    return map_batches(docs.select(text), name, "set_key bigint, name bigint")


def _in_lists(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """In how many of some sorted lists, given by their bounds in ``owners``, each number stands."""
    low, high = (np.broadcast_to(x, (len(wanted), len(starts))) for x in (starts, ends - 1))
    for _ in range(int((ends - starts).max(initial=1)).bit_length()):
        middle = (low + high) >> 1
        behind = owners[middle] < wanted[:, None]
        low, high = np.where(behind, np.minimum(middle + 1, high), low), np.where(behind, high, middle)
    return (owners[low] == wanted[:, None]).sum(axis=1)


def link(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Labels after joining those of all sets with a similarity of ``percent`` or more.

    Sets with equal labels count as connected already.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    labels_of = labels[order].copy()
    flat = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    by = np.argsort(flat, kind="stable")
    new = np.append(True, flat[by][1:] != flat[by][:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(flat)))
    which = np.empty(len(flat), dtype=np.int64)
    which[by] = np.cumsum(new) - 1
    owners, begin = owner[by], np.append(0, np.cumsum(sizes))

    def merged(lists: np.ndarray, upto: int) -> np.ndarray:
        """In how many of the lists each set before ``upto`` stands."""
        spans = zip(starts[lists].tolist(), lengths[lists].tolist())
        return np.bincount(np.concatenate([owners[a: a + m] for a, m in spans]), minlength=upto)[:upto]

    for x in range(1, len(order)):
        size = int(sizes[x])
        need = -(-percent * size // 100)
        lists = which[begin[x]: begin[x + 1]]
        long_first = lists[np.argsort(-lengths[lists], kind="stable")]
        longest = int(lengths[long_first[0]])
        aside = min(need - 1, int(need / (_PROBE_WEIGHT * math.log2(longest + 1) + 1)))
        aside, short = long_first[:aside], long_first[aside:]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        counts = merged(short, x)
        shared = -(-percent * (size + sizes[:x]) // (100 + percent))
        found = np.flatnonzero((counts >= shared - len(aside)) & (100 * sizes[:x] >= percent * size)
                               & (labels_of[:x] != labels_of[x]))
        found = found[np.argsort(-counts[found], kind="stable")]
        probed = 1
        while len(found):
            # The best candidate mostly connects x with what the others belong to.
            some, found = found[:probed], found[probed:]
            both = counts[some] + _in_lists(owners, starts[aside], starts[aside] + lengths[aside], some)
            for y in some[both >= shared[some]]:
                a, b = sorted((labels_of[x], labels_of[y]))
                labels_of[labels_of == b] = a
            found = found[labels_of[found] != labels_of[x]]
            if probed == 1:
                # With many candidates left, going through a list can take fewer steps than their searches.
                brief = lengths[aside] < len(found) * np.log2(lengths[aside] + 1)
                if brief.any():
                    counts = counts + merged(aside[brief], x)
                    aside = aside[~brief]
                    found = found[counts[found] >= shared[found] - len(aside)]
            probed = PROBED
    out = np.empty_like(labels_of)
    out[order] = labels_of
    return out


def _linked(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(a, b): each set_key with the smallest label that it is connected with in its group.

    ``rows`` has ``keys``, set_key, label and ngrams (the hashes as bytes).
    """
    def search(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(b, dtype=_U) for b in table.column("ngrams").to_pylist()]
        labels = link(sets, table.column("label").to_numpy(), percent)
        return pa.table({"a": table.column("set_key"), "b": pa.array(labels)})

    return rows.groupBy(*keys).applyInArrow(search, "a bigint, b bigint")


def document_sets(docs: DataFrame, n: int, doc: str, text: str) -> DataFrame:
    """(doc, text_key, n_shingles, set_key) of each row; text_key is a hash of the text as it is."""
    hashed = docs.select(doc, text, F.xxhash64(text).alias("text_key"))
    return saved(set_keys(hashed, n, text, [doc, "text_key"]), "document-sets")


def similar_sets(docs: DataFrame, rows: DataFrame, n: int = 5, threshold: float = 0.8,
                 text: str = "text") -> DataFrame:
    """(set_key, component) of the sets that are linked with a different set.

    ``rows`` are the ``document_sets`` of ``docs``. ``threshold`` counts in whole percent.
    """
    percent = round(100 * threshold)
    alike = Window.partitionBy("name").orderBy("set_key")
    blocks = small_or_shuffled(components(_named(docs, n, threshold, text).select(
        F.col("set_key").alias("a"), F.first("set_key").over(alike).alias("b"))), 16)

    def hashes(part: pa.RecordBatch) -> dict:
        sets = ngram_sets(part.column(text), n)
        return _keyed(sets) | {"ngrams": pa.array([s.tobytes() for s in sets], pa.binary())}

    # One text of each set in a block is enough, and its hash finds it without cutting all texts into words.
    in_block = F.col("set_key") == F.col("node")
    chosen = saved(rows.join(blocks, in_block, "left_semi").groupBy("set_key").agg(
        F.min("text_key").alias("text_key")).select("text_key"), "block-texts")
    texts = docs.select(text).join(small_or_shuffled(chosen, 8), F.xxhash64(text) == F.col("text_key"), "left_semi")
    sets = saved(per_chunk(texts, text, "n_shingles bigint, set_key bigint, ngrams binary", hashes, keep=[])
                 .join(blocks, in_block)
                 .groupBy("set_key").agg(F.first("component").alias("block"),
                                         F.first("n_shingles").alias("size"),
                                         F.first("ngrams").alias("ngrams")), "block-sets")
    parts = sets.groupBy("block").agg(F.count("*").alias("members"), F.ceil(F.greatest(
        F.count("*") / PART_DOCS, F.sum("size") / PART_NGRAMS)).cast("int").alias("parts"))
    large = saved(parts.where("parts > 1"), "large-blocks")
    label = F.col("set_key").alias("label")
    if large.isEmpty():
        links = _linked(sets.select("block", "set_key", label, "ngrams"), ["block"], percent)
        return saved(links.select(F.col("a").alias("set_key"), F.col("b").alias("component")),
                     "similar-sets")

    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    pivot = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("members")) < PIVOTS
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    spread = sets.join(small_or_shuffled(large, 24), "block", "left").withColumn(
        "part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                          .when(pivot, every).otherwise(F.array(own))))
    links = saved(_linked(spread.select("block", "part", "set_key", label, "ngrams"),
                          ["block", "part"], percent), "set-links")
    found = components(links)

    labelled = sets.join(small_or_shuffled(large, 24), "block").join(small_or_shuffled(found, 16), F.col("set_key") == F.col("node"), "left") \
        .withColumn("label", F.coalesce("component", "set_key")).drop("node", "component")
    main = labelled.groupBy("block", "label").count().groupBy("block").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"))
    labelled = saved(labelled.join(small_or_shuffled(saved(main, "main-components"), 16), "block"),
                     "labelled-sets")
    stray = F.col("label") != F.col("main")
    strays = saved(labelled.where(stray).groupBy("block").agg(F.ceil(F.greatest(
        F.count("*") / PART_DOCS, F.sum("size") / PART_NGRAMS)).cast("int").alias("stray_parts")),
        "stray-parts")
    stray_part = F.pmod(F.xxhash64("set_key", F.lit(2)), F.col("stray_parts")).cast("int")
    open_blocks = labelled.join(small_or_shuffled(strays, 16), "block")
    meet = open_blocks.withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("stray_parts") - 1))).union(
        open_blocks.where(stray).withColumn("part", F.explode(every)).withColumn("other", stray_part))
    late = _linked(meet.select("block", "part", "other", "set_key", "label", "ngrams"),
                   ["block", "part", "other"], percent)
    found = components(links.union(late))
    return found.select(F.col("node").alias("set_key"), "component")


def link_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, doc: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc, n_shingles, component_id) of each row: the smallest id reachable by links.

    Equal sets are linked. A text without words (null ones too) has no set and no links.
    """
    rows = document_sets(docs, n, doc, text)
    found = similar_sets(docs, rows, n, threshold, text)
    group = F.coalesce("component", "set_key")
    grouped = saved(rows.join(small_or_shuffled(found, 16), "set_key", "left").select(
        doc, "n_shingles", group.alias("_group")), "document-groups")
    least = grouped.where("_group IS NOT NULL").groupBy("_group").agg(
        F.min(doc).alias("_least"), F.count("*").alias("_n")).where("_n > 1")
    return join_groups(grouped, least, "_group", "_n", 24, "left").select(
        doc, "n_shingles", F.coalesce("_least", doc).alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, threshold: float = 0.8, doc: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of linked ones, that with the smallest id.

    Documents without words are in no group and stay.
    """
    rows = document_sets(docs, n, doc, text)
    found = small_or_shuffled(similar_sets(docs, rows, n, threshold, text), 16)
    grouped = rows.where("set_key IS NOT NULL").join(found, "set_key", "left").withColumn(
        "group", F.coalesce("component", "set_key"))
    counted = saved(grouped.groupBy("group", "set_key", doc).agg(F.count("*").alias("n")), "group-members")
    order = F.struct(F.col(doc).isNull(), F.col(doc).alias("id"), "set_key", "n")
    groups = counted.groupBy("group").agg(F.sum("n").alias("members"), F.min(order).alias("first")).where(
        "members > 1").select("group", "members", F.col("first.id").alias("_id"), F.col("first.set_key").alias("_first"),
                              F.col("first.n").alias("_alike"))
    members = counted.select("group", "set_key").distinct()
    chosen = saved(join_groups(members, groups, "group", "members", 48).select(
        F.col("set_key").alias("_key"), "_id", "_first", "_alike"), "group-choice")

    def keep(own: DataFrame) -> DataFrame:
        judged = set_keys(own, n, text).join(
            small_or_shuffled(chosen, 40), F.col("set_key") == F.col("_key"), "left").where(
            (F.col("_key").isNull()) | (F.col("_key") == F.col("_first")) & F.col(doc).eqNullSafe(F.col("_id")))
        return judged.where("_alike IS NULL OR _alike = 1").union(
            judged.where("_alike > 1").dropDuplicates(["set_key"]))

    return sheltered(docs, [doc, text], keep)


def run_document_links(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(read_corpus(spark, root, "documents"), n=3, threshold=0.9)
