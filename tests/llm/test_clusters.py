"""Clustering against a plain version that compares everything."""

import hashlib
import random

import numpy as np
import pytest

from statevec.llm import clusters


def _plain(rows: list[tuple], k: int, rounds: int, dimension: int) -> dict:
    """Clusters and distances by full comparison, in Python's whole numbers."""
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if v and len(v) == dimension and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in kept}
        home = {i: d.index(min(d)) for i, d in far.items()}
        if turn < rounds:
            groups = [[v for i, v in kept if home[i] == c] for c in range(len(centroids))]
            centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: (home[i], min(far[i])) for i, _ in kept}, centroids


@pytest.mark.parametrize("spread, rounds", [(0.05, 3), (1.0, 6), (1e5, 2)])
def test_clusters_equal_a_full_comparison(spark, spread, rounds):
    pick = random.Random(8)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = [(i, [c + pick.gauss(0, spread) for c in pick.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, [0.5] * 6) for i in range(300)]  # ties
    odd = [(-1, None), (-2, []), (-3, [1.0] * 5), (-4, [1.0] * 7), (-5, [None] * 6), (-6, [float("nan")] * 6), (-7, [float("inf")] + [0.0] * 5)]
    frame = spark.createDataFrame([(*r, 5, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    found, centroids = clusters.cluster(frame, k=9, rounds=rounds, dimension=6)
    want, middle = _plain(rows + odd, 9, rounds, 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centroids.tolist() == middle


def test_few_vectors_repeated_ones_and_none(spark):
    frame = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [4.0, 4.0])], "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster(frame, k=5, dimension=2)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == [("1", 0, 0), ("1", 0, 0), ("None", 2, 0)]
    assert centroids.tolist() == [[0, 64], [0, 64], [256, 256]]
    found, centroids = clusters.cluster(frame.limit(0), dimension=2)
    assert found.count() == 0 and len(centroids) == 0


def test_only_expired_vectors_are_compared_again():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-500, 500, (4, 8))
    rows = centroids[draw.integers(0, 4, 2000)] + draw.integers(-20, 20, (2000, 8))
    block = clusters.Block.new(rows, 4)
    moved = np.zeros(4)
    assert len(block.assign(centroids, moved)[0]) == 2000
    near = centroids + draw.integers(-3, 4, centroids.shape)
    moved = moved + clusters.drift(centroids, near)
    again = clusters.Block.unpacked(*block.packed())
    assert sum(key <= used for heap, used in zip(again.heaps, moved) for key, _ in heap) == 0
    assert not len(again.assign(near, moved)[0])
    assert (clusters.squared_distances(rows, near).argmin(axis=1) == again.cluster).all()
