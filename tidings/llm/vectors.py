"""Stored vectors as rows of integers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 2**27


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, scale: int, size: int) -> DataFrame:
    """id and v, the components floor(scale * x) as packed 32-bit integers, of every vector with
    `size` components of which none is null or non-finite."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(np.asarray(batch.column(1).value_lengths().fill_null(-1)) == size))
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            usable = np.isfinite(x).all(1)
            with np.errstate(over="ignore"):
                whole = np.clip(np.floor(scale * x[usable]), -LARGEST, LARGEST).astype("<i4")
            packed = pa.Array.from_buffers(pa.binary(4 * size), len(whole), [None, pa.py_buffer(whole.tobytes())])
            ids = batch.column(0).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, packed.cast(pa.binary())], names=["id", "v"])

    return vectors.select(F.col(vec_id).cast("bigint"), vector).mapInArrow(run, "id bigint, v binary")


def matrix(packed: pa.Array, size: int) -> np.ndarray:
    """The integers of packed vectors, a row each."""
    return np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def summed(table: DataFrame, step: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `step` over all batches, added up in the tasks first; empty for an empty table.

    Its length must not depend on the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = step(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    parts = table.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("place", "x"))
    rows = parts.groupBy("place").agg(F.sum("x").alias("x")).collect()
    return np.array([r.x for r in sorted(rows)])
