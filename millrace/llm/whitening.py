"""Whitening of embeddings: uncorrelated components of equal variance.

Every task keeps a running eigendecomposition of the vectors it has seen. A block of
vectors is reduced to as many rows of equal scatter as there are dimensions, each of which
updates the decomposition. The spectra of the tasks are merged by the same updates, a few
in each task, until one is left. Its vectors are the basis for a last pass over
all data (Rayleigh-Ritz), which gives eigenpairs as exact as the numbers allow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.spectra import Spectrum
from millrace.llm.store import read_corpus, saved
from millrace.llm.words import map_batches

#: Spectra merged by one task.
FAN_IN = 32
#: Variance below this share of the largest is rounding, not a component.
NO_VARIANCE = 1e-12
SPECTRUM = "count bigint, mean array<double>, rows array<double>"


@dataclass
class Whitening:
    """Components by falling variance (rows of ``vectors``) of ``count`` vectors."""

    count: int
    mean: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.vectors / np.sqrt(self.variances)[:, None]).T


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _list(values: np.ndarray) -> pa.Array:
    return pa.array([values.ravel()], pa.list_(pa.float64()))


def _spectrum(vectors: DataFrame, column: str, size: int) -> Spectrum:
    """Mean and scatter of all vectors."""
    def out(found: Spectrum) -> Iterator[pa.RecordBatch]:
        if found.count:
            yield pa.RecordBatch.from_arrays([
                pa.array([found.count]), _list(found.mean), _list(found.rows())], names=["count", "mean", "rows"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(size)
        for batch in batches:
            found.add(matrix(batch.column(column), size))
        yield from out(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(size)
        for batch in batches:
            for row in batch.to_pylist():
                found.absorb(row["count"], np.array(row["mean"]), np.reshape(row["rows"], (size, size)))
        yield from out(found)

    parts = saved(map_batches(vectors.select(column), follow, SPECTRUM), "spectra")
    while (left := parts.count()) > 1:
        parts = saved(map_batches(parts.repartition(-(-left // FAN_IN)), merge, SPECTRUM), "spectra")
    last, found = parts.first(), Spectrum(size)
    found.absorb(last["count"], np.array(last["mean"]), np.reshape(last["rows"], (size, size)))
    return found


def second_moments(vectors: DataFrame, column: str, size: int,
                   view: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of what ``view`` makes of the vectors; each task sums its own."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            seen = view(matrix(batch.column(column), size))
            total = total + seen.T @ seen
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["cell", "part"])

    sums = map_batches(vectors.select(column), add, "cell bigint, part double").groupBy("cell").agg(
        F.sum("part").alias("part")).toArrow().sort_by("cell")
    values = sums.column("part").to_numpy()
    return values.reshape(int(len(values) ** 0.5), -1)


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """The first ``components`` directions of ``column``; None without any vector.

    ``vectors`` is read three times and should be a saved table. All vectors must have equal
    length and finite numbers. Directions without variance are left out.
    The driver holds one square matrix with a row for each dimension.
    """
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    size = first[0]
    found = _spectrum(vectors, column, size)
    mean, basis = found.mean, found.vectors
    scatter = second_moments(vectors, column, size, lambda x: (x - mean) @ basis) / found.count
    variances, turned = np.linalg.eigh(scatter)
    best = np.argsort(-variances, kind="stable")[:components]
    best = best[variances[best] > NO_VARIANCE * max(variances.max(), np.finfo(float).tiny)]
    return Whitening(found.count, mean, (basis @ turned[:, best]).T, variances[best], float(variances.sum()))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""
    if not len(model.variances):
        return 0.0
    moments = second_moments(vectors, column, len(model.mean), model.apply) / model.count
    return float(np.abs(moments - np.eye(len(moments))).max())


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with their components, an array; an existing column ``name`` is replaced."""
    kept = [c for c in vectors.columns if c != name]
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            made = held.apply(matrix(batch.column(column), len(held.mean)))
            ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.ListArray.from_arrays(ends, made.ravel())],
                names=[*kept, name])

    return map_batches(vectors.select(*kept), look, T.StructType(
        [vectors.schema[c] for c in kept] + [T.StructField(name, T.ArrayType(T.DoubleType()))]))


def usable(column: str) -> F.Column:
    """Whether a vector exists, has entries and only finite ones."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def run_whitened_embeddings(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """Whitened components of all embeddings, whose entries are first rounded to 1/256.

    Copies of a vector count once in the fit. deviation is the squared distance from the mean,
    times the square of the number of fitted vectors, in exact integers (null beyond a bigint).
    Vectors of another length than most are left out, as are null and non-finite ones.
    """
    rows = read_corpus(spark, root, "embeddings").where(usable("embedding"))
    length = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("embedding") == (length["size"] if length else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos")
    total = F.array(*(F.lit(r["s"]) for r in sums.collect()))

    def square(x: F.Column, s: F.Column) -> F.Column:
        far = F.try_subtract(F.try_multiply(x, F.lit(model.count)), s)
        return F.try_multiply(far, far)

    deviation = F.aggregate(F.zip_with("x", total, square), F.lit(0).cast("bigint"), F.try_add)
    made = whiten(rows.select("vec_id", "x", deviation.alias("deviation")), "x", model)
    explained = F.array(*(F.lit(float(v)) for v in model.variances / (model.total or 1)))
    return made.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(distinct, "x", model)).alias("identity_error"))
