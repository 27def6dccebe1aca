import hashlib

import numpy as np
import pytest

from spendcast.llm.centroid_clustering import Neighbours, cluster_vectors, vector_clusters


def plain_clusters(rows, size, clusters, rounds):
    """Every vector against every centroid, with Python's whole numbers."""
    kept = [(key, [int(np.floor(1024 * float(x))) for x in v]) for key, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [point for _, point in start]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        owner = [nearest(p)[1] for _, p in kept]
        for c in range(len(centroids)):
            mine = [p for (_, p), o in zip(kept, owner) if o == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((key, nearest(p)[1], nearest(p)[0]) for key, p in kept), centroids


def test_clusters_equal_all_distances(spark):
    """Made-up vectors on a coarse grid, so that many lie between two centroids, and odd rows."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, 6) / 8 + (i % 3)).tolist()) for i in range(400)]
    rows += [(3, rows[3][1]), (500, None), (501, [0.5] * 5), (502, [0.5] * 5 + [None]), (503, [0.5] * 5 + [float("nan")]),
             (504, [float("inf")] * 6), (505, [-0.0001] * 6), (506, [])]
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "id long, v array<double>, cluster string").repartition(5)
    for clusters, rounds in ((8, 10), (1, 3), (20, 12)):
        found = cluster_vectors(df, "id", "v", size=6, clusters=clusters, rounds=rounds)
        want, centroids = plain_clusters(rows, 6, clusters, rounds)
        assert sorted(tuple(r) for r in found.rows.collect()) == want
        assert found.centroids.tolist() == centroids


def test_search_skips_centroids_out_of_reach():
    """Two far groups of made-up centroids: a vector of one group meets only that group."""
    rng = np.random.default_rng(2)
    centroids = np.concatenate([rng.integers(0, 50, (6, 4)), rng.integers(90_000, 90_050, (6, 4))])
    index = Neighbours(centroids)
    asked = []
    index.centroids = type("Seen", (), {"__getitem__": lambda self, rows: asked.extend(np.ravel(rows)) or centroids[rows]})()
    points = rng.integers(0, 50, (30, 4))
    first, second, near, far = index.search(points, np.zeros(30, int), np.ones(30, int))
    every = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (first == every.argmin(axis=1)).all() and (near == every.min(axis=1)).all()
    assert (far == np.sort(every, axis=1)[:, 1]).all() and max(asked) < 6


def test_too_few_vectors_and_none(spark):
    schema = "id long, v array<float>"
    few = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.5])], schema)
    found = cluster_vectors(few, "id", "v", size=2)
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found.rows.collect()) == [(0, 1, 0), (1, 0, 0)]
    empty = cluster_vectors(spark.createDataFrame([], schema), "id", "v", size=2)
    assert empty.rows.count() == 0 and len(empty.centroids) == 0
    with pytest.raises(Exception, match="too large to square"):
        cluster_vectors(spark.createDataFrame([(1, [1e6, 0.0])], schema), "id", "v", size=2)


def test_clusters_of_a_folder(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    want, centroids = plain_clusters(rows, 64, 8, 10)
    found = sorted(vector_clusters(spark, odd_dir).collect())
    assert [tuple(r)[:3] for r in found] == want
    total = sum(d for _, _, d in want)
    for row in found:
        assert row.inertia == total and row.cluster_inertia == sum(d for _, c, d in want if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
