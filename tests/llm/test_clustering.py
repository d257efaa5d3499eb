"""Clusters against plain k-means in whole numbers."""

import hashlib
from math import floor, inf, nan

import numpy as np
import pytest

from supportlake.llm import clustering


def expected(rows, k, rounds, size):
    kept = [(i, [floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and abs(x) < inf for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        found = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        at = assign()
        for c in range(len(centroids)):
            if own := [v for (_, v), (cluster, _) in zip(kept, at) if cluster == c]:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    at = assign()
    inertia = [sum(d for c, d in at if c == cluster) for cluster in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), (c, d) in zip(kept, at))


@pytest.mark.parametrize("k, block", [(7, 4096), (7, 13), (500, 64)])
def test_matches_plain_k_means(spark, monkeypatch, k, block):
    monkeypatch.setattr(clustering, "BLOCK", block)
    points = np.random.default_rng(1).normal(size=(200, 5)).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(300 + i, points[i % 3].tolist()) for i in range(40)]
    rows += [(400, None), (401, [0.0] * 4), (402, [1.0, None, 1.0, 1.0, 1.0]), (403, [nan] * 5), (404, [inf] * 5), (405, [0.0] * 5), (405, [0.0] * 5), (406, [])]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, cluster int, distance int").repartition(3)
    assert sorted(map(tuple, clustering.clusters(frame, k=k, rounds=3, size=5).collect())) == expected(rows, k, 3, 5)


def test_huge_components_and_empty_tables(spark):
    huge = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert {r.distance for r in clustering.clusters(huge, k=3, size=2).collect()} == {0}
    assert clustering.clusters(huge.where("vec_id > 9"), size=2).count() == 0
