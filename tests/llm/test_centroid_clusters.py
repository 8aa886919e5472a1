"""Clusters against a direct computation with whole vectors."""

from hashlib import sha256

import numpy as np
import pytest

from territoria.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def direct(rows, clusters, rounds):
    rows = sorted(rows, key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())
    x = np.array([np.floor(256 * np.array(v, np.float64)) for _, v in rows], np.int64)
    centre = x[:clusters].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - centre) ** 2).sum(axis=2)
        nearest, distance = apart.argmin(axis=1), apart.min(axis=1)
        for k in range(len(centre)):
            if step < rounds and (nearest == k).any():
                centre[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    return sorted((rows[k][0], int(c), int(distance[k]), int(distance[nearest == c].sum()), int(distance.sum()),
                   sha256(",".join(map(str, centre[c])).encode()).hexdigest()) for k, c in enumerate(nearest))


@pytest.mark.parametrize("count, block", [(400, 4), (400, 10), (5, 4), (1, 3)])
def test_clusters_match_direct_computation(spark, count, block):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(count, 10)).astype(np.float32)
    vectors[count // 2:] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    unusable = [(900, None), (901, []), (902, [1.0] * 9), (903, [float("nan")] * 10), (904, [None] * 10),
                (905, [float("-inf")] * 10)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + unusable], SCHEMA)
    got = cluster_vectors(table, clusters=7, rounds=3, width=10, block=block)
    assert sorted(tuple(r) for r in got.collect()) == direct(rows, 7, 3)


def test_repeated_ids_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0], "x", 1), (1, [5.0, 1.0], "x", 1), (None, [5.0, 1.0], "x", 1)], SCHEMA)
    assert cluster_vectors(table, width=2).count() == 3
    assert not cluster_vectors(spark.createDataFrame([], SCHEMA)).count()
