"""Exact top-k search by inner product: tiled matrix products with merged top lists.

Queries are read in blocks of a fixed size and every block is multiplied with all vectors.
A task goes through its vectors batch by batch, keeps the best k per query of each tile and
merges them, so it holds one tile of scores at a time; the tasks' short lists then meet in two
rounds. Nothing is approximate: components are turned into integers first, and sums below 2^53
are exact in double precision."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the tasks at once, and scored at once within a task.
BLOCK = 32768
TILE = 256
#: Lists merged at once in the first of the two merging rounds.
FAN_IN = 64
NONE = np.iinfo(np.int64).min
HITS = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """Id and integer components, without vectors that are null or hold a null, an infinity
    or a NaN."""
    usable = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & usable).select(
        F.col(vec_id).cast("bigint").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
    )


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores, ties to the smaller id; columns must be in id order."""
    n = scores.shape[1]
    if n <= k:
        order = np.argsort(-scores, axis=1, kind="stable")
    else:
        # The k-th score splits off what is certainly in; of its equals the first columns follow.
        edge = np.partition(scores, n - k, axis=1)[:, n - k, None]
        above = scores > edge
        level = scores == edge
        room = k - above.sum(1, keepdims=True)
        chosen = above | (level & (np.cumsum(level, axis=1) <= room))
        columns = np.nonzero(chosen)[1].reshape(-1, k)
        inner = np.argsort(-np.take_along_axis(scores, columns, 1), axis=1, kind="stable")
        order = np.take_along_axis(columns, inner, 1)
    return np.take_along_axis(scores, order, 1), ids[order]


def _search(queries, k: int):
    """The task that holds one block of queries against its share of the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, q = queries.value
        top_s = np.full((len(query_ids), 0), NONE)
        top_i = np.full((len(query_ids), 0), NONE)
        for batch in batches:
            same = np.asarray(batch.column(1).value_lengths()) == q.shape[1]
            batch = batch.filter(pa.array(same))
            if not batch.num_rows:
                continue
            ids = np.asarray(batch.column(0))
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], _matrix(batch.column(1), q.shape[1])[order]
            width = min(k, len(ids) + top_s.shape[1])
            new_s, new_i = np.empty((len(q), width), np.int64), np.empty((len(q), width), np.int64)
            for a in range(0, len(q), TILE):
                own = query_ids[a : a + TILE]
                scores = (q[a : a + TILE] @ x.T).astype(np.int64)
                scores[own[:, None] == ids[None, :]] = NONE
                s, i = _best(scores, ids, k)
                s, i = np.hstack([top_s[a : a + TILE], s]), np.hstack([top_i[a : a + TILE], i])
                best = np.lexsort((i, -s.astype(np.float64)), axis=1)[:, :width]
                new_s[a : a + TILE] = np.take_along_axis(s, best, 1)
                new_i[a : a + TILE] = np.take_along_axis(i, best, 1)
            top_s, top_i = new_s, new_i
        found = top_s != NONE
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, found.sum(1))), pa.array(top_i[found]), pa.array(top_s[found])],
            names=["query_id", "vec_id", "score"],
        )

    return run


def _blocks(queries: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of at most `size` queries of one dimension, read one after another."""
    waiting: dict[int, list] = {}
    for row in queries.toLocalIterator(prefetchPartitions=False):
        own = waiting.setdefault(len(row.v), [])
        own.append(row)
        if len(own) == size:
            yield _pack(waiting.pop(len(row.v)))
    for own in waiting.values():
        yield _pack(own)


def _pack(rows: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r.id for r in rows], np.int64), np.array([r.v for r in rows], np.float64)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block: int = BLOCK,
) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank (from 1),
    vec_id, score.

    Components become floor(scale * x). A row never finds itself, ties go to the smaller id, and
    vectors of another dimension than the query's aren't compared with it. Null vectors and
    vectors with null or non-finite components take no part; empty vectors score 0."""
    spark = vectors.sparkSession
    shards = quantised(vectors, vec_id, vector, scale)
    hits = spark.createDataFrame([], HITS)
    for own in _blocks(quantised(queries, vec_id, vector, scale), block):
        hits = hits.unionByName(shards.mapInArrow(_search(spark.sparkContext.broadcast(own), k), HITS))
    order = [F.desc("score"), F.asc("vec_id")]
    near = Window.partitionBy("query_id", "_list").orderBy(*order)
    merged = hits.withColumn("_list", F.pmod(F.spark_partition_id(), F.lit(FAN_IN)))
    merged = merged.withColumn("_r", F.row_number().over(near)).filter(F.col("_r") <= k)
    last = Window.partitionBy("query_id").orderBy(*order)
    return (
        merged.withColumn("rank", F.row_number().over(last))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
