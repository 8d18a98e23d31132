"""Personal data against plain patterns. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from millrace.llm import private
from tests.llm.rows import documents, odd_texts, words

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def certain(text):
    """Strict spans by the plain patterns and checks."""
    out = []
    for kind, pattern in zip(private.KINDS, PATTERNS, strict=True):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) \
                    or kind == "card" and not (16 <= len(digits) <= 19 and private.luhn(digits)) \
                    or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def number(rng, n):
    digits = "".join(rng.choice("0123456789") for _ in range(n - 1))
    return next(digits + d for d in "0123456789" if private.luhn(digits + d))


def texts(seed=3):
    rng, out = random.Random(seed), odd_texts()
    out += ["a@b.com_x@y.org@z.de", "a@b", "@b.com", "x@y.z@", "é@b.com", "1.2.3.4.5.6.7.8.9", "0001.2.3.255 1.2.3.256",
            "+1 (2", "+12345678", "1-2 3-4", "٣٤٥ 😀 a@b.co", "9" * 3000, "a" * 100_000 + "@", "+" + "1 " * 5000]
    pieces = "0123456789@@..--  ++()ab%_é"
    out += ["".join(rng.choice(pieces) for _ in range(rng.randrange(200))) for _ in range(300)]
    for _ in range(200):
        body = words(rng, 40)
        for _ in range(rng.randrange(3)):
            card = number(rng, rng.choice([16, 16, 17, 19]))
            body.insert(rng.randrange(41), rng.choice([
                "card " + card, f"jo.{rng.randrange(99)}@mail.example.com", "call +1 (555) 010-" + str(rng.randrange(1000, 9999)),
                f"10.0.{rng.randrange(300)}.{rng.randrange(300)}", str(rng.randrange(10 ** 9))]))
        out.append(" ".join(body))
    return out


def test_certain_spans_equal_patterns(spark, tmp_path):
    rows = texts()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in private.run_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(rows):
        want, r = certain(text), got[i]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text or "")[:99]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(w.startswith(k) for w in want) for k in private.KINDS]
        spans = [s for s in r.spans.split(",") if s]
        assert set(want) <= set(spans)
        assert spans == sorted(spans, key=lambda s: (private.KINDS.index(s.split(":")[0]), int(s.split(":")[1])))


def test_trees_learn_a_rule():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 20, (4000, private.FEATURES))
    y = ((x[:, 1] > 9) & (x[:, 5] < 7)).astype(float)
    trees = private.Trees().fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.98


def test_equal_scores_share_their_fate():
    certain, failed = np.zeros((2, private.SCORE_STEPS + 1), dtype=int)
    certain[[400, 900]], failed[400] = [500, 3], 1000
    assert private.threshold(certain, failed) is None
    certain[900] = 200
    assert 0.4 < private.threshold(certain, failed) <= 0.9


def added(spark, rows):
    """Rows in which a span without a passed check was found."""
    found = private.find_private(documents(spark, rows)).collect()
    return {r.doc_id for r in found if any(not s.certain for s in r.private_spans)}


def test_failing_numbers_are_not_added(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        digits = number(rng, 16)
        rows.append(f"{' '.join(words(rng, 5))} card {digits if i % 3 else digits[:-1] + str((int(digits[-1]) + 5) % 10)} ok")
    assert not added(spark, rows)
    rows = [r.replace("card", "card no") if i % 2 else r for i, r in enumerate(rows)]
    assert not added(spark, rows[::-1])


def test_freer_forms_are_found(spark):
    rng, rows = random.Random(6), []
    for i in range(3000):
        last = rng.randrange(1000, 9999)
        rows.append(" ".join(words(rng, 6)) + " " + [
            f"call +49 30 555{last}", f"write to jo{last}@example.com", f"jane{last} [at] example [dot] org",
            f"ring (030) 555{last}", f"0171 555 {last} is mine", f"+{last % 90 + 10} 1", f"on 05.03.{2000 + last % 90}",
            f"part {last}.{last}", f"tel 030555{last}", f"id 0030555{last}"][i % 10])
    got = added(spark, rows)
    free = {i for i in range(3000) if i % 10 in (2, 3, 4, 8)}
    assert len(got & free) >= 0.9 * len(free) and not got - free


def test_redaction(spark):
    docs = documents(spark, [None, "", "write to a@b.com or +1 (555) 010-9999 now", "nothing"], extra=True)
    got = private.redact(docs)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == [
        None, "", "write to [email] or [phone] now", "nothing"]


def test_empty_table(spark):
    assert private.redact(documents(spark, [])).count() == 0
