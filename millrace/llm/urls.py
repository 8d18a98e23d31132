"""URL filters: host and path rules, and a character model for all other URLs.

Two variable-order Markov models are learned, one from the URLs that rules allow
and one from those they block. A URL without a rule is judged by the difference
of its log-likelihoods under the two, divided by its length, against a threshold
calibrated on labelled URLs that the models haven't seen. Every context has its own
counts, so the models grow with the labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved
from millrace.llm.words import HashTable, chunks, map_batches, mix, per_chunk, per_text, text_arrays

ORDER = 5
SMOOTHING = 0.5
#: One labelled URL in so many is kept from the models to calibrate the threshold.
HELD_OUT = 5
_BINS = 2000
#: A task merges its counts when so many have come together.
MERGE_KEYS = 1_000_000

_U = np.uint64


def url_host(url: Column) -> Column:
    """What stands after ``://`` up to the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule, or null.

    ``rules`` has host and start of the path with the verdict; a host stands for its
    subdomains too.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules.items(), key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def _keys(data: np.ndarray, offsets: np.ndarray, blocked: np.ndarray | int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 0: keys of each character's context, and of both together.

    A context ends at the start of its text. No two contexts of a verdict share a key.
    """
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    context = np.zeros(len(data), dtype=_U)
    verdict = np.asarray(blocked).astype(_U) << _U(56)
    for order in range(ORDER + 1):
        if order:
            before = np.zeros(len(data), dtype=_U)
            before[order:] = data[:-order] if order < len(data) else before[order:]
            context = context * _U(257) + np.where(place >= order, before + _U(1), _U(0))
        yield mix(context + _U(order << 48) + verdict), \
            mix(context * _U(257) + data + _U((order + 16) << 48) + verdict)


@dataclass
class UrlModel:
    """Counts of contexts and of their next characters by verdict, and the threshold."""

    counts: HashTable
    threshold: float = 0.0

    def ratio(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean log-likelihood difference a character, above 0 for URLs like the allowed ones."""
        chance = np.full((2, len(data)), 1 / 256)
        for blocked in (0, 1):
            for keys in _keys(data, offsets, blocked):
                seen, then = (np.where(*self.counts.find(k), 0) for k in keys)
                chance[blocked] = (then + SMOOTHING * 4 * chance[blocked]) / (seen + SMOOTHING * 4)
        logs = np.log(chance[0]) - np.log(chance[1])
        return per_text(logs, offsets) / np.maximum(np.diff(offsets), 1)


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their counts from several (keys, counts)."""
    keys, n = (np.concatenate(x) for x in zip(*counts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(n[order], starts) if len(n) else n


def _count(urls: DataFrame) -> HashTable:
    """Counts over all of ``urls`` (url, allowed), added up by Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [(np.zeros(0, _U), np.zeros(0, np.int64))], 0
        for batch in batches:
            for part in chunks(batch, "url"):
                data, offsets = text_arrays(part.column("url"))
                blocked = np.repeat(~part.column("allowed").to_numpy(zero_copy_only=False), np.diff(offsets))
                for pair in _keys(data, offsets, blocked):
                    held += [np.unique(keys, return_counts=True) for keys in pair]
                    waiting += len(held[-1][0]) + len(held[-2][0])
                if waiting > max(MERGE_KEYS, len(held[0][0])):
                    held, waiting = [_summed(held)], 0
        keys, n = _summed(held)
        for i in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i: i + 100_000]) for x in (keys.view(np.int64), n)],
                                             names=["key", "n"])

    found = map_batches(urls, count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return HashTable(found.column("key").to_numpy().view(_U), found.column("n").to_numpy())


def _scored(urls: DataFrame, model: UrlModel, keep: list[str]) -> DataFrame:
    sent = urls.sparkSession.sparkContext.broadcast(model)
    return per_chunk(urls, "url", "ratio double", lambda part: {
        "ratio": sent.value.ratio(*text_arrays(part.column("url")))}, keep=keep)


def fit(urls: DataFrame) -> UrlModel:
    """Learn from all of ``urls`` (url, allowed) and set the threshold that separates the
    held-out ones best. Without labelled URLs everything is allowed."""
    held = F.pmod(F.xxhash64("url", F.lit(7)), F.lit(HELD_OUT)) == 0
    model = UrlModel(_count(urls.where(~held)))
    scores = _scored(urls.where(held), model, ["allowed"])
    step = F.greatest(F.lit(0), F.least(F.lit(_BINS), F.floor((F.col("ratio") + 5) * _BINS / 10)))
    bins = np.zeros((2, _BINS + 1))
    for r in scores.groupBy("allowed", step.alias("bin")).count().collect():
        bins[int(r.allowed), r.bin] = r["count"]
    if not bins.sum():
        return UrlModel(model.counts, -np.inf)
    blocked, allowed = (b / max(b.sum(), 1) for b in bins)
    right = np.append(0, np.cumsum(blocked)) + np.append(np.cumsum(allowed[::-1])[::-1], 0)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    model.threshold = float(best[len(best) // 2]) * 10 / _BINS - 5
    return model


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, ratio and verdict (allow or block) of each URL.

    A null URL is judged as an empty one. Existing columns of these names are replaced.
    """
    found = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    found = found.withColumn("_found", match_rule(F.col("host"), F.col("path"), rules))
    labelled = saved(found.where("_found IS NOT NULL AND _found.verdict IS NOT NULL").select(
        F.col(url).alias("url"), (F.col("_found.verdict") == "allow").alias("allowed")), "labelled-urls")
    model = fit(labelled)
    judged = _scored(found.withColumn("url", F.col(url)), model, [
        c for c in found.columns if c != "ratio"])
    verdict = F.when(F.col("ratio") >= F.lit(model.threshold), "allow").otherwise("block")
    return judged.withColumn("rule", F.col("_found.rule")).withColumn(
        "verdict", F.coalesce("_found.verdict", verdict)).drop("_found")


#: The verdict on sites and their sections; the longest fitting rule holds.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}


def run_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
