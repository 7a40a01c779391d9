"""Clustering and whitening of vectors."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidings.llm import clustering, jobs, spectrum, whitening

SCHEMA = "vec_id long, embedding array<double>, id string, v string, cluster string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], SCHEMA).repartition(3)


def _odd(size):
    """Vectors that no job can use."""
    nan, inf = float("nan"), float("inf")
    return [None, [], [1.0], [None] + [0.0] * (size - 1), [nan] * size, [inf] * size]


def _brute_clusters(rows, k, rounds, scale=256, seed=2):
    x = np.array([[int(np.floor(scale * c)) for c in v] for _, v in rows], object)
    hashed = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), tuple(v)) for (i, _), v in zip(rows, x, strict=True) if i is not None)
    centroids = [list(v) for _, v in hashed[:k]]

    def assign():
        squared = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for v in x]
        return [(min(range(len(s)), key=lambda c: (s[c], c)), min(s)) for s in squared]

    for _ in range(rounds):
        own = [c for c, _ in assign()]
        for c in range(len(centroids)):
            members = [v for v, o in zip(x, own, strict=True) if o == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return sorted((-1 if i is None else i, c, d) for (i, _), (c, d) in zip(rows, assign(), strict=True)), centroids


@pytest.mark.parametrize(("k", "rounds", "block"), [(12, 5, 8192), (12, 5, 7), (1, 2, 8192), (500, 1, 8192)])
def test_clusters_equal_brute_force(spark, monkeypatch, k, rounds, block):
    monkeypatch.setattr(clustering, "BLOCK", block)
    rng = np.random.default_rng(k)
    rows = [(i, (rng.integers(-40, 40, 3) / 64).tolist()) for i in range(150)]
    rows += [(i, [0.25, 0.0, -0.25]) for i in range(150, 190)]  # copies, and so ties
    rows += [(3, rows[3][1]), (None, [0.5, 0.5, 0.5]), (900, [3e5, -3e5, 0.0])]
    table = _table(spark, rows + [(1000 + i, v) for i, v in enumerate(_odd(3))])
    found, centroids = clustering.cluster(table, clusters=k, rounds=rounds, size=3)
    want, moved = _brute_clusters(rows, k, rounds)
    assert sorted((-1 if r.id is None else r.id, r.cluster, r.distance) for r in found.collect()) == want
    assert centroids.tolist() == moved
    full = clustering.with_inertia(found, centroids).collect()
    assert {r.inertia for r in full} == {sum(d for _, _, d in want)}
    for r in full:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, moved[r.cluster])).encode()).hexdigest()


def test_only_expired_gaps_are_compared_again(spark, monkeypatch):
    """Two far groups of which one splits: the other group's vectors are never looked at again."""
    looked = spark.sparkContext.accumulator(0)
    nearest = clustering._nearest

    def counting(x, centroids):
        looked.add(len(x))
        return nearest(x, centroids)

    monkeypatch.setattr(clustering, "_nearest", counting)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(100 * (i % 4), 1, 2)).tolist()) for i in range(400)]
    found, _ = clustering.cluster(_table(spark, rows), clusters=6, rounds=6, size=2)
    found.collect()
    assert 400 <= looked.value < 7 * 400 / 2


def test_vectors_without_any_use_give_empty_results(spark):
    table = _table(spark, [(i, v) for i, v in enumerate(_odd(3))])
    for rows in (table, table.limit(0)):
        found = clustering.with_inertia(*clustering.cluster(rows, size=3))
        assert found.count() == 0
    model = whitening.fit(table.limit(0))
    assert (model.n, len(model.values), whitening.whiten(table, model).count()) == (0, 0, 0)


def test_a_zero_eigenvalue_is_not_taken_for_a_leading_one():
    for angle in np.linspace(0, np.pi, 200):
        axis = np.array([np.cos(angle), np.sin(angle)])
        assert spectrum.leading(np.outer(axis, axis), 5)[0] == pytest.approx([1.0], abs=1e-9)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(0, 10_000), st.booleans())
def test_leading_eigenvectors_are_found_in_order(size, seed, repeated):
    rng = np.random.default_rng(seed)
    axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = rng.integers(0, 4, size).astype(float) if repeated else rng.uniform(0, 9, size)
    a = axes @ np.diag(values) @ axes.T
    a = (a + a.T) / 2
    assert spectrum.count_above(a, 1.5) == (values > 1.5).sum()
    found, vectors = spectrum.leading(a, 5)
    want = np.sort(values[values > 1e-9])[::-1][:5]
    assert found == pytest.approx(want, abs=1e-9)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(want)), abs=1e-9)
    assert a @ vectors.T == pytest.approx(vectors.T * found, abs=1e-8)


def test_whitening_equals_exact_sums_and_leaves_unit_covariance(spark):
    rng = np.random.default_rng(8)
    x = (rng.standard_normal((200, 5)) @ rng.standard_normal((5, 5))).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500 + i, x[0].tolist()) for i in range(300)]
    table = _table(spark, rows + [(None, x[1].tolist())] + [(1000 + i, v) for i, v in enumerate(_odd(5))])
    model = whitening.fit(table, components=3)
    found = {r.id: r for r in whitening.whiten(table, model).collect()}
    assert len(found) == 501 and None in found
    whole = {tuple(int(np.floor(64 * c)) for c in v) for v in x}
    n, sums = len(whole), [sum(c) for c in zip(*whole, strict=True)]
    for i, v in rows[:50] + rows[-3:]:
        own = [int(np.floor(64 * c)) for c in v]
        assert found[i].deviation == sum((n * a - s) ** 2 for a, s in zip(own, sums, strict=True))
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums, strict=True)] for v in sorted(whole)])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert model.values == pytest.approx(values[::-1][:3])
    assert np.abs((model.components * axes.T[::-1][:3]).sum(1)) == pytest.approx(np.ones(3))
    assert model.explained == pytest.approx(values[::-1][:3] / values.sum())
    assert model.identity_error < 1e-9
    own = model.components @ (np.floor(64 * x[7]) - np.array(sums) / n) / np.sqrt(model.values)
    assert found[7].whitened == pytest.approx(own)


def test_vectors_that_fill_a_plane_have_two_components(spark):
    rows = [(i, [float(i % 7), float(i % 5), 1.0, float(i % 7)]) for i in range(60)]
    assert len(whitening.fit(_table(spark, rows), components=4).values) == 2
    assert len(whitening.fit(_table(spark, rows[:1]), components=4).values) == 0


def test_stored_vectors_are_clustered_and_whitened(spark, odd):
    usable = {r.vec_id for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding is not None}
    clusters = jobs.vector_clusters(spark, odd).collect()
    assert {r.vec_id for r in clusters} == usable and len(clusters) == len(usable)
    assert clusters[0].inertia == sum(r.distance for r in clusters)
    whitened = jobs.whitened_vectors(spark, odd).collect()
    assert len(whitened) == 16 * len(usable) and {r.component for r in whitened} == set(range(1, 17))
    assert max(r.identity_error for r in whitened) < 1e-4
