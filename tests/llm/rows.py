"""Small text tables that the tests build, odd rows included."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, extra: bool = False):
    """A documents table of ``texts``; with ``extra``, a column whose name operators use."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], len(t or "")) for i, t in
            enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "1 AS size", "'x' AS component", "2 AS hits", "3 AS set_key") \
        if extra else df


def odd_texts() -> list:
    """Nulls, empty and very short texts, non-ASCII text, repeats and one long text."""
    long = " ".join(words(random.Random(5), 60_000))
    return [None, None, "", "", " \n\t ", "one", "one", "two words", "ÀÉ ßü 日本語 😀", "x" * 5000,
            "a b c a b c a b c a b c", "same text here for all", "same text here for all", long, long + " end"]
