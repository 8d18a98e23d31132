"""Running eigendecompositions and whitening against numpy's direct decomposition."""

import math

import numpy as np
import pytest

from millrace.llm import whitening
from millrace.llm.spectra import Spectrum, add_outer


@pytest.mark.parametrize("values", [
    [0.0] * 6, [0, 0, 1, 1, 1, 5], [1, 1 + 1e-15, 2, 2 + 1e-9, 3, 1e6], [0, 1e-12, 1, 2, 3, 4], [7], [2, 3]])
def test_added_outer_product_gives_eigenpairs(values):
    rng = np.random.default_rng(1)
    values = np.array(values, dtype=float)
    for trial in range(200):
        z = rng.normal(size=len(values)) * 10.0 ** rng.integers(-9, 4, len(values))
        z[rng.random(len(values)) < 0.2] = 0
        got, vectors = add_outer(values, z)
        whole = np.diag(values) + np.outer(z, z)
        size = max(np.abs(whole).max(), 1e-300)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
        assert np.abs(vectors * got @ vectors.T - whole).max() < 1e-13 * size
        assert (np.diff(got) >= 0).all()


def test_spectrum_follows_blocks():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20)) + 5
    rows[:, 3] = rows[:, 4]
    parts = []
    for part in np.split(rows, [1, 5, 300]):
        parts.append(Spectrum(20))
        for block in np.array_split(part, 3):
            parts[-1].add(block)
    whole = parts[0]
    for part in parts[1:]:
        whole.absorb(part.count, part.mean, part.rows())
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert whole.count == 700 and whole.mean == pytest.approx(rows.mean(axis=0))
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - scatter).max() < 1e-12 * np.abs(scatter).max()


def check(rows, embeddings):
    """Compare whitened components with those of a direct decomposition."""
    use = {i: [math.floor(256 * c) for c in v] for i, v in embeddings
           if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fitted = np.array(sorted(set(map(tuple, use.values()))))
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    best = np.argsort(-values)[:4]
    assert len(rows) == 4 * len(embeddings) - 4 * sum(i not in use for i, _ in embeddings)
    signs = {}
    for r in rows:
        k, x = best[r.component - 1], np.array(use[r.vec_id])
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        want = (x - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened) if abs(want) > 1e-3 else 1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-6)


@pytest.mark.parametrize("fan_in", [32, 2])
def test_equals_direct_decomposition(spark, tmp_path, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 12)) * np.geomspace(1, 0.05, 12)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 300 + [None, [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf], [0.0] * 12]
    rows = list(enumerate(vectors))
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(7).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    check(whitening.run_whitened_embeddings(spark, str(tmp_path)).collect(), rows)


def test_query_over_data_set(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    check(whitening.run_whitened_embeddings(spark, sf001).collect(), rows)


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None, []], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0], [3.0, 2.0], [5.0]], 1)])
def test_few_vectors(spark, tmp_path, vectors, components):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.run_whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 2 * components and {r.component for r in got} == set(range(1, components + 1))
    assert sorted(r.whitened for r in got) == pytest.approx([-1, 1][: len(got)])


def test_columns_of_the_table_are_kept(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [0.0, 3.0], None), (3, [4.0, 1.0], "x")],
                                 "count int, v array<double>, whitened string")
    got = whitening.whiten(rows, "v", whitening.fit(rows, "v", 2))
    assert got.columns == ["count", "v", "whitened"]
    made = np.array([r.whitened for r in got.collect()])
    assert made.T @ made / 3 == pytest.approx(np.eye(2), abs=1e-9)
