import hashlib
import math
import random

import numpy as np
import pytest

from statsmith.llm import vector_clusters


def plain_clusters(rows, clusters=8, rounds=10):
    """K-means in whole numbers, one vector after the other."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, assign())), dict(enumerate(centroids))


def invented_vectors(n=90):
    """Made-up vectors around six points, with copies and unusable ones."""
    draw = random.Random(4)
    points = [[draw.gauss(0, 0.3) for _ in range(64)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + draw.gauss(0, 0.1))) for x in draw.choice(points)]) for i in range(n)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, [-1.0] * 64), (203, [2.5] * 64)]
    odd = [(300, None), (301, []), (302, [0.1] * 63), (303, [0.1] * 65), (304, [None] + [0.1] * 63), (305, [math.nan] + [0.1] * 63), (306, [math.inf] + [0.1] * 63)]
    return rows + odd


def test_clusters_match_plain_k_means(spark):
    rows = invented_vectors()
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, cluster string").repartition(5)
    members, centroids = vector_clusters.cluster_vectors(table)
    assert (sorted(map(tuple, members.collect())), centroids) == plain_clusters(rows)


def test_few_vectors_and_none(spark):
    kind = "vec_id long, embedding array<float>"
    two = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    members, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(two, kind))
    assert (sorted(map(tuple, members.collect())), centroids) == plain_clusters(two)
    members, centroids = vector_clusters.cluster_vectors(spark.createDataFrame([(1, None)], kind))
    assert members.count() == 0 and centroids == {}
    with pytest.raises(ValueError):
        vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], kind))


def test_popcounts_give_exact_products():
    draw = np.random.default_rng(1)
    for planes in (2, 11, 28):
        top = 1 << planes - 1
        a, b = draw.integers(-top, top, (50, 64)), draw.integers(-top, top, (50, 64))
        x, y = vector_clusters.to_planes(a, planes), vector_clusters.to_planes(b, planes)
        assert (vector_clusters.dot_products(x, y) == (a * b).sum(axis=1)).all()
        assert (vector_clusters.dot_products(x, y[0]) == a @ b[0]).all()
        assert (vector_clusters.component_sums(x) == a.sum(axis=0)).all()


def test_report_of_a_table(spark, root):
    rows = vector_clusters.clustered_vectors(spark, str(root / "sf0.001")).collect()
    sums = {}
    for r in rows:
        sums[r.cluster] = sums.get(r.cluster, 0) + r.distance
    assert rows and all((r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values())) for r in rows)
    assert len({(r.cluster, r.centroid_sha256) for r in rows}) == len(sums)
