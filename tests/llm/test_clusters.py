"""Centroid clustering against a plain version that compares everything with everything."""

import math
from hashlib import sha256

import numpy as np
import pytest

from airpulse.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"


def plain_clusters(rows, n_clusters, rounds, size):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    centroids = [point for _, point in kept[:n_clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, point in kept:
            groups[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(group) for x in zip(*group)] if group else old
                     for group, old in zip(groups, centroids)]
    return [(i, *reversed(nearest(point))) for i, point in kept], centroids


@pytest.mark.parametrize("n_clusters, spread", [(1, 0.3), (4, 0.05), (8, 0.6)])
def test_matches_plain_version(spark, n_clusters, spread):
    draw = np.random.default_rng(n_clusters)
    middles = draw.standard_normal((5, 6))
    rows = [(k, (middles[k % 5] + spread * draw.standard_normal(6)).tolist()) for k in range(400)]
    rows += rows[:30] + [(None, rows[3][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]),
                         (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [0.0] * 6), (907, [-0.0] * 6)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    found, centroids = cluster_vectors(table, n_clusters=n_clusters, rounds=6, size=6)
    expected, final = plain_clusters(rows, n_clusters, 6, 6)
    assert centroids.tolist() == final
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)], SCHEMA)
    found, centroids = cluster_vectors(table, size=2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)] and len(centroids) == 2
    assert cluster_vectors(table.limit(0), size=2)[0].count() == 0
