"""Clusters against a plain k-means that measures every distance."""

import hashlib
import math
import random

import numpy as np
import pytest

from tradelake.llm import centroids


def plain_clusters(rows, clusters, rounds, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), np.array(r[1], "<i4").tobytes()))
    means = [v for _, v in start[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), j) for j, m in enumerate(means))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == j] for j in range(len(means))]
        means = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else m for g, m in zip(groups, means, strict=True)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), means


@pytest.mark.parametrize("leading", [1, 3, 5])
def test_matches_measuring_every_distance(spark, leading):
    rng = random.Random(leading)
    rows = [(i, [round(rng.gauss(i % 3, 0.5), 2) * 2**-k for k in range(5)]) for i in range(200)]
    rows += [(200 + i, [1.0, 0.5, 0.25, -0.125, 0.0]) for i in range(100)]  # ties and repeated vectors
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0, 0.0]), (903, [float("nan")] * 5), (904, [1e30] * 5), (905, [])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found, means = centroids.cluster_vectors(table, clusters=6, rounds=4, dims=5, leading=leading)
    single = [(i, np.array(v, np.float32).tolist()) for i, v in rows]
    expected, expected_means = plain_clusters(single, 6, 4)
    assert means == expected_means
    assert sorted(map(tuple, found.select("vec_id", "cluster", "distance").collect())) == expected


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    found, means = centroids.cluster_vectors(spark.createDataFrame([], schema), dims=2)
    assert found.count() == 0 and means == []
    one = spark.createDataFrame([(None, [0.5, -0.5])], schema)
    found, means = centroids.cluster_vectors(one, dims=2)
    assert means == [[512, -512]] and [tuple(r) for r in found.collect()] == [(None, 0, 0)]
