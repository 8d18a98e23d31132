"""URL parts and rules against plain Python, and the model on URLs it hasn't seen."""

import random
import re

import pandas as pd
from pyspark.sql import functions as F

from millrace.llm import urls

ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG", "http://a.org/x?y#z", "http://a.org?x=/es/",
       "x://y://z/w", "http://myorg/", "http://org/", "http://example.org/en/12", "http://example.org/en/2",
       "http://sub.example.org/es/", "http://badexample.org/es/", "http://É.com/fr/ü", "http://a.com/de",
       "http://a.com/de/\nb", "https://a.com/fr/" + "y" * 50_000]


def plain(url):
    """(host, path, rule, verdict) by the rules alone."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [r for r in urls.SITE_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, urls.SITE_RULES.get(rule)


def pages(spark, addresses):
    return spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(addresses)],
                                 "page_id bigint, url string, path string")


def test_rules_equal_plain_python(spark):
    got = urls.filter_urls(pages(spark, ODD), urls.SITE_RULES).orderBy("page_id").collect()
    for r, url in zip(got, ODD, strict=True):
        host, path, rule, verdict = plain(url)
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_model_separates_unseen_urls(spark):
    rng = random.Random(1)
    name = lambda parts: "".join(rng.choice(parts) for _ in range(4))
    good = [f"https://{name(['lib', 'mu', 'se', 'um'])}.net/{name(['art', 'his', 'to', 'ry'])}" for _ in range(600)]
    bad = [f"https://{name(['win', 'xx', 'ca', 'sh'])}.net/{name(['bet', '4u', 'zz', 'q'])}" for _ in range(600)]
    rows = pages(spark, good + bad).withColumn("allowed", F.col("page_id") < 600).select("url", "allowed")
    model = urls.fit(rows.where("url NOT LIKE '%art%' AND url NOT LIKE '%4u%'"))
    unseen = urls._scored(rows.where("url LIKE '%art%' OR url LIKE '%4u%'"), model, ["allowed"]).collect()
    right = sum((r.ratio >= model.threshold) == r.allowed for r in unseen)
    assert right >= 0.97 * len(unseen) > 100


def test_model_grows_with_the_urls(spark):
    rng = random.Random(2)
    name = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=n))
    sections = [[name(6) for _ in range(1500)] for _ in range(2)]
    rows = [(f"{name(20)}/{rng.choice(sections[allowed])}", bool(allowed)) for allowed in (0, 1) for _ in range(30_000)]
    rng.shuffle(rows)
    rows = spark.createDataFrame(pd.DataFrame(rows, columns=["url", "allowed"]))
    seen = F.pmod(F.xxhash64("url"), F.lit(20)) > 0
    model = urls.fit(rows.where(seen))
    unseen = urls._scored(rows.where(~seen), model, ["allowed"]).collect()
    right = sum((r.ratio >= model.threshold) == r.allowed for r in unseen) / len(unseen)
    assert right >= 0.97, right


def test_empty_table(spark):
    assert urls.filter_urls(pages(spark, []), urls.SITE_RULES).count() == 0
