"""Whitening embeddings: centred, turned to their leading principal components, each scaled to unit
variance.

Means and covariances are gathered by Spark over the distinct vectors, so copies don't weigh more;
only the covariance, whose size depends on the number of components alone, is solved on its own."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import spectrum
from tidings.llm.storage import stored
from tidings.llm.vectors import matrix, summed, whole_vectors

LONGEST = np.iinfo(np.int64).max


@dataclass
class Whitening:
    """What `whiten` applies: number and sums of the distinct vectors, falling eigenvalues with
    their unit eigenvectors as rows, each one's share of the variance, and the largest entry of the
    whitened vectors' covariance minus the identity."""

    size: int
    scale: int
    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, in whole numbers."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ self.components.T / np.sqrt(self.values)


def _usual_size(vectors: DataFrame, vector: str) -> int:
    sizes = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    row = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def _covariance(rows: DataFrame, values, width: int, n: int) -> np.ndarray:
    """Covariance of `values(batch)` over all rows; the values must be centred nearly."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = np.hstack([values(batch), np.ones((batch.num_rows, 1))])
        return x.T @ x

    total = summed(rows, products, "double").reshape(width + 1, width + 1) / n
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


def fit(vectors: DataFrame, components: int = 16, scale: int = 64, vector: str = "embedding") -> Whitening:
    """Learns the whitening of vectors whose entries become floor(scale * x).

    Vectors that are null, hold a null, an infinity or a NaN, or have another length than most,
    take no part. Directions without variance give no component, so there may be fewer than asked
    for, and none if fewer than two different vectors are left."""
    size = _usual_size(vectors, vector)
    rows = whole_vectors(vectors.withColumn("_id", F.lit(None)), "_id", vector, scale, size)
    distinct = stored(rows.select("v").distinct(), "distinct_vectors")
    n = distinct.count()
    if not n:
        none = np.zeros(0)
        return Whitening(size, scale, 0, none, none, np.zeros((0, size)), none)
    sums = summed(distinct, lambda batch: matrix(batch.column(0), size).sum(0), "bigint")
    middle = sums // n
    covariance = _covariance(distinct, lambda b: (matrix(b.column(0), size) - middle).astype(float), size, n)
    values, axes = spectrum.leading(covariance, components)
    variance = float(np.trace(covariance))
    found = Whitening(size, scale, n, sums, values, axes, values / variance if len(values) else values)
    if len(values):
        measured = _covariance(distinct, lambda b: found.whitened(matrix(b.column(0), size)), len(values), n)
        found.identity_error = float(np.abs(measured - np.eye(len(values))).max())
    return found


def _squared(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares per row; null where one exceeds a 64-bit integer."""
    if np.abs(centred).max(initial=0) < (2**62 / centred.shape[1]) ** 0.5:
        return pa.array((centred**2).sum(1))
    exact = (centred.astype(object) ** 2).sum(1)
    return pa.array([int(s) if s <= LONGEST else None for s in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """id, deviation (squared distance of n times the vector from the sum of all n distinct ones)
    and the whitened vector of every row that `fit` would use, copies included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), model.size)
            rows = pa.array(list(model.whitened(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _squared(model.centred(x)), rows], names=["id", "deviation", "whitened"]
            )

    rows = whole_vectors(vectors if model.n else vectors.limit(0), vec_id, vector, model.scale, model.size)
    return rows.mapInArrow(run, "id bigint, deviation bigint, whitened array<double>")
