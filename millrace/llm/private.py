"""Find personal data: candidate spans judged by boosted trees.

Generators propose spans freely: anything like a mail address, an IP address, a
card or a phone number, also written in unusual ways. Strict patterns with checks
(parts of an address, check digits, number of digits) decide which are certain.
Trees boosted on these decisions see only a span's format and context, so they
also recognise spans that stand and look like personal data but miss a check, or
are written in a freer form that no check covers. The threshold of each
kind is calibrated on all candidates of the corpus that the trees haven't seen.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus, saved, sheltered
from millrace.llm.words import chunks, map_batches, per_chunk, per_text, text_arrays

KINDS = ("email", "ip", "card", "phone")
#: The trees of a kind are fitted on a random sample of about so many different candidates at most.
TRAIN_CANDIDATES = 5_000
#: A third of the candidates is kept for calibration, where scores are counted in so many steps.
HELD_OUT, SCORE_STEPS = 3, 1000
ROUNDS, DEPTH, RATE = 40, 3, 0.3
#: A span is added if its kind reaches this precision from its score on, with one more miss assumed.
PRECISION = 0.98

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Freer forms: spelt-out addresses, and numbers in groups without a country code.
_FREE = {
    "email": re.compile(r"(?<![\w.])[\w.+-]{1,64} ?(?:\[at\]|\(at\)|\{at\}) ?[\w-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)) ?[\w-]{2,63})+"),
    "phone": re.compile(r"(?<![0-9+.(/-])(?![0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9]))(?:00[1-9]|\([0-9]{2,5}\) ?|0)[0-9](?:[ ./-]?[0-9]){5,12}(?![0-9.])"),
}
_SPELT_AT = ("at]", "at)", "at}")
_CONTEXT = {
    "email": re.compile(r"mail|contact|write|address", re.I), "ip": re.compile(r"\bip\b|host|server|from|addr", re.I),
    "card": re.compile(r"card|visa|pay|credit|account", re.I), "phone": re.compile(r"tel|phone|call|fax|mobil|ring", re.I)}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap; every character is looked at once or twice."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def candidates(text: str) -> list[tuple[int, int, int, bool | None]]:
    """(kind, start, end, certain) of all proposed spans, in code points.

    certain is None for the freer forms, which have no check that could fail.
    """
    out = []
    if "@" in text:
        out += [(0, a, b, True) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        out.append((1, *m.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                      for p in m[0].split("."))))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 25:
                out.append((2, *m.span(), 16 <= len(digits) <= 19 and luhn(digits)))
    if "+" in text:
        for m in _PHONE.finditer(text):
            out.append((3, *m.span(), 8 <= sum(c.isdigit() for c in m[0]) <= 15))
    for kind, form in _FREE.items():
        if kind != "email" or any(a in text for a in _SPELT_AT):
            # Digits without any break may be all sorts of numbers, unless the words before tell.
            out += [(KINDS.index(kind), *m.span(), None) for m in form.finditer(text)
                    if not m[0].isdigit() or _CONTEXT[kind].search(text, max(0, m.start() - 40), m.start())]
    return out


FEATURES = 13


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Format and context of a span, as small numbers."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 1]
    digits = sum(c.isdigit() for c in span)
    groups = re.findall(r"[0-9]+", span[:80])
    near = before[-1:]
    return [min(digits, 30), min(len(span), 60), min(len(groups), 15), min(max(map(len, groups), default=0), 31),
            min(min(map(len, groups), default=0), 31), int(span[0] == "+"), int("(" in span), min(span.count("."), 15), min(span.count(" "), 15),
            (near.isalnum() << 1) + (near in ".-_/=#"), (after.isalnum() << 1) + (after in "-_/=%"),
            int(bool(_CONTEXT[KINDS[kind]].search(before))), len(set(span[:80])) // 2]


class Trees:
    """Boosted regression trees of fixed depth on small whole-number features."""

    def __init__(self) -> None:
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    @staticmethod
    def _leaves(x: np.ndarray, which: np.ndarray, cut: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), dtype=np.int64)
        for _ in range(DEPTH):
            at = 2 * at + 1 + (x[np.arange(len(x)), which[at]] > cut[at])
        return at - (1 << DEPTH) + 1

    def margin(self, x: np.ndarray) -> np.ndarray:
        return sum((values[self._leaves(x, which, cut)] for which, cut, values in self.trees), np.zeros(len(x)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is personal data."""
        return 1 / (1 + np.exp(-self.margin(x)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        margin = np.zeros(len(x))
        for _ in range(ROUNDS if len(x) else 0):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = y - p, p * (1 - p)
            nodes = (1 << DEPTH) - 1
            which, cut, at = np.zeros(nodes, dtype=np.int64), np.zeros(nodes), np.zeros(len(x), dtype=np.int64)
            for node in range(nodes):
                rows = at == node
                which[node], cut[node] = self._split(x[rows], slope[rows], bend[rows])
                at[rows] = 2 * node + 1 + (x[rows, which[node]] > cut[node])
            leaf = at - nodes
            values = RATE * np.bincount(leaf, slope, 1 << DEPTH) / (np.bincount(leaf, bend, 1 << DEPTH) + 1)
            self.trees.append((which, cut, values))
            margin += values[leaf]
        return self

    @staticmethod
    def _split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float]:
        best = (-1.0, 0, 0.0)
        for k in range(x.shape[1]) if len(x) else ():
            g, h = (np.cumsum(np.bincount(x[:, k], v, 64)) for v in (slope, bend))
            gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1)
            best = max(best, (float(gain.max()), k, float(gain.argmax())))
        return best[1:]


def _texts(part: pa.RecordBatch, text: str) -> Iterator[tuple[int, str]]:
    """Row and text of those that have a digit, an @ or an at in brackets."""
    column = part.column(text)
    data, offsets = text_arrays(column)
    hit = per_text((data == 64) | (data >= 48) & (data <= 57), offsets) > 0
    for at in _SPELT_AT:
        hit |= pc.match_substring(column, at).fill_null(False).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(hit).tolist():
        yield i, column[i].as_py()


@dataclass
class Judge:
    """The trees of each kind, and the score from which on its spans are personal data."""

    trees: list[Trees]
    limits: list[float]

    def score(self, kinds: np.ndarray, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for kind, trees in enumerate(self.trees):
            out[kinds == kind] = trees.score(x[kinds == kind])
        return out


def threshold(certain: np.ndarray, failed: np.ndarray) -> float | None:
    """The lowest step from which on the precision is high enough; None if there is none.

    Both arrays count candidates by rising score. Equal scores stand or fall together, and one more
    miss is assumed, so that a few lucky candidates at the top decide nothing.
    """
    good, bad = (np.cumsum(n[::-1])[::-1] for n in (certain, failed))
    enough = np.flatnonzero(good >= PRECISION * (good + bad + 1))
    return enough[0] / SCORE_STEPS if len(enough) else None


def fit(docs: DataFrame, text: str = "text") -> Judge:
    """Trees of each kind from a bounded sample, and thresholds from all candidates that can fail a check.

    Candidates in equal surroundings count once. A kind of which the corpus has too few for a threshold
    takes the one of all kinds together.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                rows = [(c[0], features(body, *c[:3]), int(c[3]), int.from_bytes(hashlib.blake2b(
                    body[max(0, c[1] - 40): c[2] + 1].encode(), digest_size=7).digest()))
                        for _, body in _texts(part, text) for c in candidates(body) if c[3] is not None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                     pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.int64())],
                    names=["kind", "x", "certain", "hash"])

    proposed = map_batches(docs.select(text), propose, "kind int, x array<int>, certain int, hash bigint")
    known = saved(proposed.groupBy("kind", "certain", "hash").agg(F.min("x").alias("x")), "candidates")
    held = F.col("hash") % HELD_OUT == 0
    sizes = {r["kind"]: r["count"] for r in known.where(~held).groupBy("kind").count().collect()}
    share = F.coalesce(*(F.when(F.col("kind") == k, F.lit(TRAIN_CANDIDATES / n)) for k, n in sizes.items()), F.lit(0.0))
    sample = known.where(~held & (F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) < share * (1 << 30))).orderBy(
        "hash", "certain").select("kind", "x", "certain").toPandas()
    judge = Judge([], [])
    for kind in range(len(KINDS)):
        own = sample[sample.kind == kind]
        judge.trees.append(Trees().fit(np.array(own.x.tolist(), dtype=np.int64).reshape(len(own), FEATURES),
                                       own.certain.to_numpy(dtype=float)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(-1, FEATURES).astype(np.int64)
            steps = (judge.score(kinds, x) * SCORE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("kind"), batch.column("certain"), pa.array(steps)],
                                             names=["kind", "certain", "step"])

    counts = np.zeros((len(KINDS), 2, SCORE_STEPS + 1), dtype=np.int64)
    for r in map_batches(known.where(held), rate, "kind int, certain int, step int").groupBy(
            "kind", "certain", "step").count().collect():
        counts[r["kind"], r["certain"], r["step"]] = r["count"]
    common = threshold(*counts.sum(axis=0)[::-1])
    for own in counts:
        found = threshold(*own[::-1]) if own.sum() * (1 - PRECISION) >= 1 else common
        judge.limits.append(2.0 if found is None else found)
    return judge


SPANS = "array<struct<kind:string,start:bigint,end:bigint,certain:boolean,score:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("certain", pa.bool_()), ("score", pa.float64())]))


def find_private(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with private_spans: certain spans and those that the trees add.

    Spans are in code points, by kind and start. An added span never overlaps a certain
    one, nor a better added one. Null and empty texts have none. An existing column of this name
    is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit(docs, text))

    def look(part: pa.RecordBatch) -> dict:
        judge = sent.value
        out: list[list] = [[] for _ in range(part.num_rows)]
        for i, body in _texts(part, text):
            found = candidates(body)
            if not found:
                continue
            scores = judge.score(np.array([c[0] for c in found]), np.array(
                [features(body, *c[:3]) for c in found], dtype=np.int64)).tolist()
            sure = [(*c, s) for c, s in zip(found, scores) if c[3]]
            taken = sorted((c[1], c[2]) for c in sure)
            extra = sorted(((*c, s) for c, s in zip(found, scores) if not c[3] and s >= judge.limits[c[0]]),
                           key=lambda c: (c[1], -c[4]))
            ends, k = -1, 0
            for c in extra:
                while k < len(taken) and taken[k][1] <= c[1]:
                    k += 1
                if c[1] >= ends and not (k < len(taken) and taken[k][0] < c[2]):
                    sure.append(c)
                    ends = c[2]
            out[i] = [{"kind": KINDS[c[0]], "start": c[1], "end": c[2], "certain": bool(c[3]), "score": c[4]}
                      for c in sorted(sure, key=lambda c: c[:3])]
        return {"private_spans": pa.array(out, _SPANS)}

    return per_chunk(docs, text, f"private_spans {SPANS}", look, keep)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets."""
    def cut(part: pa.RecordBatch) -> dict:
        texts = part.column(text).to_pylist()
        for i, spans in enumerate(part.column("private_spans").to_pylist()):
            pieces, end = [], 0
            for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= end:
                    pieces += [texts[i][end: s["start"]], f"[{s['kind']}]"]
                end = max(end, s["end"])
            if spans:
                texts[i] = "".join(pieces) + texts[i][end:]
        return {text: pa.array(texts, pa.string())}

    return sheltered(docs, [text], lambda own: per_chunk(find_private(own, text), text, f"{text} string", cut))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: certain spans by kind, their hash, and all spans."""
    found = find_private(read_corpus(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    certain = F.filter("private_spans", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("private_spans")).alias("spans"))
