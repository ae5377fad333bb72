"""Clusters and whitened vectors of small made-up rows, odd ones included, against plain computations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from math import floor, inf, nan

import numpy as np
import pytest

from gridlake.llm import centroids, whitening

ROWS = "vec_id long, embedding array<float>, cluster string, id string, n string"


def table(spark, vectors: list[list[float] | None]):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in enumerate(vectors)], ROWS)


def made_up_vectors(count: int, size: int, seed: int = 5) -> list[list[float]]:
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.2) for _ in range(size)] for _ in range(5)]
    return [[float(np.float32(m + rng.gauss(0, 0.1))) for m in rng.choice(middles)] for _ in range(count)]


ODD = [None, [], [None] * 8, [0.1] * 7 + [inf], [nan] + [0.1] * 7, [0.1] * 9]


def plain_clusters(vectors: dict[int, list[int]], count: int, rounds: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    middles = [vectors[i] for i in order[:count]]
    far = lambda v, m: sum((a - b) ** 2 for a, b in zip(v, m))
    assign = lambda: {i: min((far(v, m), c) for c, m in enumerate(middles)) for i, v in vectors.items()}
    for _ in range(rounds):
        found = assign()
        for c in range(len(middles)):
            mine = [vectors[i] for i, (_, k) in found.items() if k == c]
            middles[c] = [sum(x) // len(mine) for x in zip(*mine)] if mine else middles[c]
    return assign(), middles


def test_clusters_equal_plain_computation(spark):
    good = made_up_vectors(300, 8)
    vectors = [*good, *ODD, *[good[7]] * 50, [0.0] * 8, [-0.0001] * 8]
    whole = {i: [floor(1024 * x) for x in v] for i, v in enumerate(vectors) if v and len(v) == 8 and all(x is not None and abs(x) < inf for x in v)}
    found = {r.vec_id: r for r in centroids.clusters(table(spark, vectors), size=8, count=6, rounds=4).collect()}
    expected, middles = plain_clusters(whole, 6, 4)
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == expected
    total = Counter()
    for distance, c in expected.values():
        total[c] += distance
    assert all((r.centroid, r.cluster_inertia, r.inertia) == (middles[r.cluster], total[r.cluster], sum(total.values())) for r in found.values())


def test_clusters_of_few_and_no_vectors(spark):
    few = {r.vec_id: r for r in centroids.clusters(table(spark, [[1.0, 0.0], [1.0, 0.0], [3e38, -3e38]]), size=2).collect()}
    assert [few[i].distance for i in range(3)] == [0, 0, 0] and few[0].cluster == few[1].cluster
    assert centroids.clusters(table(spark, ODD), size=2).collect() == []


def test_bounds_never_exceed_distances_and_rule_some_out():
    x = np.array(made_up_vectors(400, 8)) * 1024 // 1
    pivots, middles = x[:6], x[6:12] + 1
    bounds = centroids.lower_bounds(centroids._distances(x, pivots), middles, pivots)
    exact = centroids._distances(x, middles)
    assert (bounds <= exact).all() and (bounds > exact.min(axis=1)[:, None]).mean() > 0.2


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    vectors = [*made_up_vectors(300, 8), *ODD]
    found = whitening.whitened(table(spark, vectors), components=5).collect()
    x = np.array([[floor(1024 * c) + 100_000 for c in v] for v in vectors[:300]])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 300 * 5 and {r.n for r in found} == {300} and {r.identity_error < 1e-9 for r in found} == {True}
    got = np.zeros((300, 5))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
    signs = np.sign((got * expected[:, :5]).sum(axis=0))
    assert np.allclose(got * signs, expected[:, :5], atol=1e-8)


def test_directions_without_variance_are_no_components(spark):
    flat = [[a, 2 * a, 0.5] for a in (0.25, 0.5, 1.0, 1.0)]
    assert Counter(r.vec_id for r in whitening.whitened(table(spark, flat)).collect()) == {i: 1 for i in range(4)}
    for vectors in ([[0.5, 0.5]] * 3, ODD[:3], [[], []], []):
        assert whitening.whitened(table(spark, vectors)).collect() == []
