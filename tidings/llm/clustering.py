"""Centroid clustering that looks again only at vectors whose nearest centroid may have changed.

A vector's gap is how much farther its second nearest centroid is than its own. Moving centroids
use gaps up at a known rate, the same for all vectors of a cluster, so each cluster keeps its gaps
in a heap and adds the moves up in one number. A round takes the expired gaps off the top,
compares those vectors with all centroids and leaves the rest untouched.

Vectors lie in blocks, a row of a table each, with their own heaps. A round maps blocks to blocks
and adds up what moving vectors change in the clusters' sums; the blocks are written after each
round, so a lost executor costs a part of one. Results don't depend on the blocks: components are
whole numbers, and all sums and comparisons are exact."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored
from tidings.llm.vectors import matrix, summed, whole_vectors

#: Vectors of a block at most.
BLOCK = 8192
#: Gaps are kept smaller by this share of the distances involved, which covers rounding.
SLACK = 1e-9
#: Below this, squared distances are exact in double precision.
EXACT = 2**52
BLOCKS = "ids array<bigint>, v binary, gaps array<array<double>>, members array<array<int>>, change array<bigint>"
LONGEST = np.iinfo(np.int64).max


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole vectors, a row per vector."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * int(largest) ** 2 * x.shape[1] < EXACT:
        a, b = x.astype(float), centroids.astype(float)
        return ((a**2).sum(1)[:, None] - 2 * (a @ b.T) + (b**2).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector the nearest centroid (the first of equals), its distance and the second one's."""
    squared = squared_distances(x, centroids)
    own = squared.argmin(1)
    rows = np.arange(len(x))
    near = np.sqrt(squared[rows, own])
    others = squared.astype(float)
    others[rows, own] = np.inf
    return own, near, np.sqrt(others.min(1))


def _blocks(clusters: int):
    """Packs vectors into blocks; all wait in an extra heap, expired from the start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                n = part.num_rows
                gaps = [[]] * clusters + [[-np.inf] * n]
                members = [[]] * clusters + [list(range(n))]
                yield _row(part.column(0).to_pylist(), b"".join(part.column(1).to_pylist()), gaps, members, [])

    return run


def _row(ids, v, gaps, members, change) -> pa.RecordBatch:
    types = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.list_(pa.float64())), pa.list_(pa.list_(pa.int32())), pa.list_(pa.int64())]
    columns = [pa.array([x], t) for x, t in zip((ids, v, gaps, members, change), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["ids", "v", "gaps", "members", "change"])


def _reassign(centroids: np.ndarray, used: np.ndarray):
    """The round's task. `used` says how much of its members' gaps each cluster has used up."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                heaps = [list(zip(g, m, strict=True)) for g, m in zip(row["gaps"], row["members"], strict=True)]
                before, popped = [], []
                for c, heap in enumerate(heaps):
                    while heap and heap[0][0] <= used[c]:
                        popped.append(heapq.heappop(heap)[1])
                        before.append(c)
                change = np.zeros((k + 1, size + 1), np.int64)
                if popped:
                    x = np.frombuffer(row["v"], "<i4").reshape(-1, size)[popped].astype(np.int64)
                    own, near, second = _nearest(x, centroids)
                    gaps = second - near - SLACK * (np.where(np.isinf(second), 0, second) + near + used[own]) + used[own]
                    for gap, i, c in zip(gaps.tolist(), popped, own.tolist(), strict=True):
                        heapq.heappush(heaps[c], (gap, i))
                    counted = np.hstack([x, np.ones((len(x), 1), np.int64)])
                    np.add.at(change, own, counted)
                    np.subtract.at(change, before, counted)
                gaps, members = [[g for g, _ in h] for h in heaps], [[i for _, i in h] for h in heaps]
                yield _row(row["ids"], row["v"], gaps, members, change[:k].ravel())

    return run


def _assigned(centroids: np.ndarray):
    """Blocks back to vectors, with the squared distance to their own centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, v, members in zip(*(batch.column(c) for c in ("ids", "v", "members")), strict=True):
                x = np.frombuffer(v.as_py(), "<i4").reshape(-1, centroids.shape[1])
                own = np.empty(len(x), np.int32)
                for c, rows in enumerate(members.as_py()):
                    own[rows] = c
                distance = ((x - centroids[own]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(own), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    return run


def _first_centroids(rows: DataFrame, k: int, seed: int, size: int) -> np.ndarray:
    """k vectors in the order of a hash of their ids; equal ids by vector, none without an id."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.filter("id is not null").orderBy(place, "v").limit(k).select("v").collect()
    return np.frombuffer(b"".join(bytes(r.v) for r in chosen), "<i4").reshape(-1, size).astype(np.int64)


def cluster(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """id, cluster and squared distance for every vector of `size` components, and the centroids.

    Components become floor(scale * x). The first centroids are vectors chosen by a seeded hash of
    their ids, fewer if there are fewer ids; a round assigns every vector to the nearest centroid
    (ties: the smaller number) and moves each centroid to the mean of its vectors, rounded down;
    one without vectors stays. After the last round, vectors are assigned once more. Vectors that
    are null, of another length, or hold a null or non-finite component are left out. Repeated rows
    all count. Without any vector with an id, the result is empty."""
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, vec_id, vector, scale, size)
    centroids = _first_centroids(rows, clusters, seed, size)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint"), centroids
    blocks = stored(rows.mapInArrow(_blocks(k), BLOCKS), "vector_blocks")
    totals = np.zeros((k, size + 1), np.int64)
    used = np.zeros(k + 1)
    for left in range(rounds, -1, -1):
        blocks = stored(blocks.mapInArrow(_reassign(centroids, used), BLOCKS), "vector_blocks")
        if not left:
            break
        change = summed(blocks.select("change"), lambda b: np.stack(b.column(0).to_numpy(zero_copy_only=False)).sum(0), "bigint")
        totals += change.reshape(k, size + 1)
        counts = totals[:, -1:]
        moved = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)
        steps = np.sqrt(((moved - centroids).astype(float) ** 2).sum(1))
        others = [np.delete(steps, c).max(initial=0) for c in range(k)]
        used[:k] += steps + others
        centroids = moved
    return blocks.select("ids", "v", "members").mapInArrow(_assigned(centroids), "id bigint, cluster int, distance bigint"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds each cluster's sum of squared distances, that of all, and a digest of the centroid.

    A sum is null where it exceeds a 64-bit integer."""
    assigned = stored(assigned, "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia"))
    inertia = {r.cluster: int(r.inertia) for r in sums.collect()}

    def long(n: int) -> int | None:
        return n if n <= LONGEST else None

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    table = [(c, long(inertia.get(c, 0)), long(sum(inertia.values())), d) for c, d in enumerate(digests)]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return assigned.join(F.broadcast(assigned.sparkSession.createDataFrame(table, schema)), "cluster")
