"""Group vectors of 64 components into clusters by exact k-means on bit planes.

Components become integers, and bit ``i`` of all 64 components of a vector is
packed into one unsigned 64-bit word, its plane ``i``.  The dot product of two
vectors is then a sum of population counts: the bits that plane ``i`` of one
and plane ``j`` of the other have in common count ``2**(i + j)`` each, and
negative where exactly one of the planes holds signs.  Distances are exact
integers, so every run and every partitioning gives the same clusters.

The planes are stored once and read again in every round.  A task hands on one
sum per cluster and component, and only those sums and the centroids, whose
number is a parameter, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.llm.common import read_table
from statsmith.session import materialize

COMPONENTS = 64

# Steps into which a component's unit is divided.
STEPS = 1024

# Planes beyond which a squared distance no longer fits 64 bits.
MOST_PLANES = 28


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last one holds the signs."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of rows of 64 integers, one column for each plane."""
    return np.hstack([np.packbits((values >> i & 1).astype(np.uint8), axis=1).view(np.uint64) for i in range(planes)])


def dot_products(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot product of each row of planes with ``other``: the planes of one vector, or as many rows."""
    weights = plane_weights(rows.shape[1])
    total = np.zeros(len(rows), dtype=np.int64)
    for i, weight in enumerate(weights):
        total += weight * (np.bitwise_count(rows & other[..., i, None]) @ weights)
    return total


def component_sums(rows: np.ndarray) -> np.ndarray:
    """Sum of each component over all rows of planes."""
    bits = np.unpackbits(rows.view(np.uint8).reshape(len(rows), -1, 8), axis=2)
    return plane_weights(rows.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def nearest(rows: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and its squared distance."""
    distances = np.stack([norms + dot_products(c[None], c)[0] - 2 * dot_products(rows, c) for c in centroids])
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(rows))]


def _rows(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["planes"]), dtype=np.uint64).reshape(len(batch), -1)


def _is_usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(embedding) == COMPONENTS) & finite


def _stored_planes(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``id``, ``planes`` and squared length ``norm`` of every usable vector, and the number of planes."""
    usable = vectors.where(_is_usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    largest = usable.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0] or 0.0
    planes = int(STEPS * largest + 1).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components up to {largest} are too large for exact 64-bit distances")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = to_planes(np.floor(STEPS * np.stack(batch["embedding"])).astype(np.int64), planes)
                yield pd.DataFrame({"id": batch["id"], "planes": [r.tobytes() for r in rows], "norm": dot_products(rows, rows)})

    kind = usable.schema["id"].dataType.simpleString()
    return materialize(usable.mapInPandas(pack, f"id {kind}, planes binary, norm long"), "vector-planes"), planes


def _first_centroids(stored: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([np.frombuffer(r.planes, dtype=np.uint64) for r in stored.orderBy(order, "planes").limit(clusters).collect()])


def _cluster_means(stored: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Componentwise mean, rounded down, of the vectors nearest to each centroid that has any."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros((len(centroids), COMPONENTS), dtype=np.int64)
        for batch in batches:
            if len(batch):
                rows = _rows(batch)
                cluster, _ = nearest(rows, batch["norm"].to_numpy(), centroids)
                for k in np.unique(cluster):
                    counts[k] += np.count_nonzero(cluster == k)
                    sums[k] += component_sums(rows[cluster == k])
        used = np.flatnonzero(counts)
        yield pd.DataFrame({
            "cluster": np.repeat(used, COMPONENTS), "component": np.tile(np.arange(COMPONENTS), len(used)),
            "total": sums[used].ravel(), "n": np.repeat(counts[used], COMPONENTS),
        })

    parts = stored.select("planes", "norm").mapInPandas(add_up, "cluster int, component int, total long, n long")
    sums = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    means: dict[int, list[int]] = {}
    for r in sorted(sums.collect()):
        means.setdefault(r.cluster, []).append(int(r.total) // r.n)
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, dict[int, list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the components of each centroid.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    A component ``x`` counts as the integer ``floor(1024 * x)``.  Vectors that
    are null, have another number of components than 64, or hold a null, NaN
    or infinite one are left out.  Repeated rows count as often as they come.
    With fewer vectors than clusters every vector starts one; an empty table
    gives an empty result and no centroids.  A vector as near to two centroids
    belongs to the one with the smaller number, and a centroid without vectors
    stays where it is.
    """
    stored, planes = _stored_planes(vectors)
    centroids = _first_centroids(stored, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        for k, mean in _cluster_means(stored, centroids).items():
            centroids[k] = to_planes(np.array([mean]), planes)[0]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(_rows(batch), batch["norm"].to_numpy(), centroids)
                yield pd.DataFrame({"vec_id": batch["id"], "cluster": cluster, "distance": distance})

    kind = stored.schema["id"].dataType.simpleString()
    members = materialize(stored.mapInPandas(assign, f"vec_id {kind}, cluster int, distance long"), "vector-clusters")
    return members, {k: component_sums(c[None]).tolist() for k, c in enumerate(centroids)}


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of ``<folder>/embeddings.parquet`` with their inertia and a digest of each centroid."""
    members, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in centroids.items()]
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster, so both tables are small whatever the number of vectors.
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    rows = members.join(F.broadcast(clusters), "cluster").crossJoin(F.broadcast(members.agg(F.sum("distance").alias("inertia"))))
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
