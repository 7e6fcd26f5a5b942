"""Sharded clustering against plain k-means on whole numbers, on vectors made for the test."""

import hashlib
import math
import random

import numpy as np

from shoplens.llm.centroids import MOST, cluster_vectors, partial_distances, vector_clusters


def plain(rows, dimensions, clusters, rounds, seed=2):
    """Each usable vector's cluster and distance, and the centroids, by the rules as written."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest():
        found = {}
        for i, v in kept.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found[i] = distances.index(min(distances)), min(distances)
        return found

    for _ in range(rounds):
        members = {}
        for i, (cluster, _) in nearest().items():
            members.setdefault(cluster, []).append(kept[i])
        for cluster, vectors in members.items():
            centroids[cluster] = [sum(column) // len(vectors) for column in zip(*vectors, strict=True)]
    return nearest(), centroids


def made_vectors(count, dimensions):
    rng = random.Random(7)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.7))) for _ in range(dimensions)]) for i in range(count)]
    odd = [None, [], [1.0] * (dimensions - 1), [math.nan] * dimensions, [None] + [0.0] * (dimensions - 1),
           [math.inf] + [0.0] * (dimensions - 1), rows[3][1], rows[3][1], [0.0] * dimensions]
    return rows + [(count + n, vector) for n, vector in enumerate(odd)]


def test_equals_plain_version(spark):
    rows = made_vectors(150, 10)
    vectors = spark.createDataFrame([(*row, 0, "x") for row in rows], "vec_id long, embedding array<float>, shard int, group string")
    found, centroids = cluster_vectors(vectors.repartition(3), dimensions=10, clusters=7, rounds=3, columns=4)
    wanted, wanted_centroids = plain(rows, 10, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == wanted
    assert centroids.tolist() == wanted_centroids


def test_registered_columns(spark, tmp_path):
    rows = made_vectors(90, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = vector_clusters(spark, str(tmp_path))
    assert result.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    wanted, centroids = plain(rows, 64, 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    whole = sum(distance for _, distance in wanted.values())
    assert sorted(map(tuple, result.collect())) == sorted(
        (i, cluster, distance, sum(d for c, d in wanted.values() if c == cluster), whole, digests[cluster])
        for i, (cluster, distance) in wanted.items())


def test_no_and_few_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(few, dimensions=2)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == [("5", 0, 0), ("5", 0, 0), ("None", 0, 0)]
    assert len(centroids) == 3
    found, centroids = cluster_vectors(few.limit(0), dimensions=2)
    assert found.collect() == [] and len(centroids) == 0


def test_large_components_stay_exact(spark):
    block = np.array([[MOST, -MOST], [1, 0]], np.int32)
    assert partial_distances(block, -block.astype(np.int64)).tolist() == [[8 * MOST**2, (MOST + 1) ** 2 + MOST**2],
                                                                         [(MOST + 1) ** 2 + MOST**2, 4]]
    huge = spark.createDataFrame([(1, [1e30]), (2, [-1e300]), (3, [0.0])], "vec_id long, embedding array<double>")
    found, _ = cluster_vectors(huge, dimensions=1, clusters=1, rounds=0)
    assert found.count() == 3
