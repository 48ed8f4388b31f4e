"""Clusters against the same rounds in plain Python.  All vectors here are made up for the tests."""

import hashlib
import math
import random

from quarry.llm import clusters


def plain(rows, k, rounds, scale):
    x = [(i, [math.floor(scale * v) for v in vector]) for i, vector in rows]
    drawn = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [[math.floor(scale * v) for v in vector] for _, vector in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in x:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(g) for column in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted((i is None, i or 0, *nearest(v)[::-1]) for i, v in x), centroids


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(6)
    rows = [(2**60 + i, [rng.gauss(i % 4, 0.7) for _ in range(10)]) for i in range(500)] + [(None, [0.5] * 10)] + [(3, [1.0] * 10)] * 40
    odd = [(4, None), (5, [1.0] * 9), (6, [float("nan")] + [0.0] * 9), (7, [None] + [0.0] * 9), (8, [float("inf")] * 10), (9, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(7)
    for width in (3, 10, 64):
        found = clusters.cluster_vectors(df, k=6, rounds=4, size=10, scale=8, width=width)
        got = sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance) for r in found.assigned.collect())
        assert (got, found.centroids.tolist()) == plain(rows, 6, 4, 8)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id int, embedding array<float>")
    found = clusters.cluster_vectors(df, size=2)
    assert sorted((r.vec_id, r.distance) for r in found.assigned.collect()) == [(1, 0), (2, 0)] and len(found.centroids) == 2
    none = clusters.cluster_vectors(df, size=3)
    assert none.assigned.count() == 0 and none.assigned.columns == ["vec_id", "cluster", "distance"]
