"""K-means over integer vectors that skips most distance computations and still gives the exact result.

A vector keeps its cluster as long as its own centroid is nearer than a lower bound on the distance to all others.
Moving centroids loosen that bound.  The plain loosening is the full distance that a centroid moved; the one here
is mostly far less.  All vectors of a cluster lie in a sphere around its centroid.  In the plane through the sphere's
centre and the old and new place of another centroid, the distance to the latter can shrink at most by its drift times
the cosine of the least angle, seen from the middle of its way, between its direction and a vector of the sphere.
A centroid that moves sideways or away from a cluster leaves the cluster's bounds as they are.

Vectors for which the bound does not decide are compared with every centroid.  All distances that decide are computed
on integers, and bounds leave room for rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

#: Components of up to this size have squared distances that fit a long.
LARGEST = 1 << 27
#: Up to this size, products and sums of components are exact as floating-point numbers, which are faster.
EXACT_FLOAT = 1 << 21
SCHEMA = "vec_id long, vector array<int>, cluster int, distance long, others double"


def whole_vectors(embeddings: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` rounded down.

    Leaves out vectors that are null or of another size, and those with a component that is null, not finite, or
    over 2^27 after scaling, for which distances do not fit a long.
    """
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    return embeddings.where((F.size(column) == size) & fits).select("vec_id", scaled.cast("array<int>").alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    exact = np.float64 if max(np.abs(vectors).max(), np.abs(centroids).max()) <= EXACT_FLOAT else np.int64
    a, b = vectors.astype(exact), centroids.astype(exact)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the distance from a cluster's vectors to the nearest other centroid can shrink, for each cluster.

    ``radius`` bounds the distance of a cluster's vectors from its ``old`` centroid.
    """
    way = (new - old).astype(float)
    drift = np.sqrt((way * way).sum(1))
    middle = old + way / 2
    apart = old[:, None, :] - middle[None, :, :]
    distance = np.sqrt((apart * apart).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        towards = np.clip((apart * (way / drift[:, None])).sum(2) / distance, -1, 1)
        width = radius[:, None] / distance
        # Cosine of the angle to the sphere's centre, less the angle under which its radius is seen.
        least = towards * np.sqrt(1 - width**2) + np.sqrt(1 - towards**2) * width
    inside = ~(width < 1) | (towards >= np.sqrt(1 - np.minimum(width, 1) ** 2))
    shrink = np.where(drift > 0, drift * np.where(inside, 1, np.clip(least, 0, 1)), 0)
    np.fill_diagonal(shrink, 0)
    return shrink.max(1)


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, loose: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
        if loose is None:
            cluster, others = np.zeros(len(vectors), np.int32), np.full(len(vectors), -1.0)
        else:
            cluster = batch["cluster"].to_numpy().copy()
            others = batch["others"].to_numpy() - loose[cluster]
        distance = ((vectors - centroids[cluster]) ** 2).sum(1)
        unclear = np.flatnonzero(np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= others)
        if len(unclear):
            every = squared_distances(vectors[unclear], centroids)
            nearest = every.argmin(1)
            rows = np.arange(len(unclear))
            cluster[unclear], distance[unclear] = nearest, every[rows, nearest]
            every[rows, nearest] = np.iinfo(np.int64).max
            others[unclear] = np.sqrt(every.min(1))
        columns = [batch["vec_id"], batch["vector"], pa.array(cluster), pa.array(distance), pa.array(others)]
        yield pa.record_batch(columns, ["vec_id", "vector", "cluster", "distance", "others"])


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, first: Column) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` after ``rounds`` rounds of k-means, and the final centroids.

    ``vectors`` comes from :func:`whole_vectors`.  The ``k`` vectors that are least by ``first``, an expression over
    ``vec_id``, are the first centroids, in that order; with fewer vectors there are fewer clusters.  A round assigns each
    vector to its nearest centroid, the one with the smaller number if two are equally near, and moves each centroid
    to the mean of its vectors, rounded down.  A centroid without vectors stays.  In the end vectors are
    assigned once more.

    Returns ``vec_id, vector, cluster, distance, others``: the squared distance to the own centroid, and a lower bound on the
    plain distance to any other.  Repeated rows count as often as they occur.  Each round writes its result to the
    shared folder, which takes the size of the vectors for every round; only ``k`` sums come to the driver.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "clusters")
    vectors.write.parquet(f"{path}/vectors")
    now = spark.read.parquet(f"{path}/vectors")
    start = now.orderBy(first, "vec_id", "vector").limit(k).select("vector").collect()
    if not start:
        return now.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("others", "double"))]), np.zeros((0, 0))
    centroids = np.array([row.vector for row in start], np.int64)
    size = centroids.shape[1]
    loose = None
    for n in range(rounds + 1):
        assign = partial(_assign, centroids=centroids, loose=loose)
        now.mapInArrow(assign, SCHEMA).write.parquet(f"{path}/{n}")
        now = spark.read.parquet(f"{path}/{n}")
        if n < rounds:
            sums = F.array(*[F.sum(F.col("vector")[i]) for i in range(size)])
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for row in now.groupBy("cluster").agg(F.count("*").alias("n"), sums.alias("sums"), F.max("distance").alias("far")).collect():
                moved[row.cluster] = [total // row.n for total in row.sums]
                radius[row.cluster] = np.sqrt(row.far)
            loose = loosening(centroids, moved, radius) * (1 + 1e-9) + 1e-6
            centroids = moved
    return now, centroids


def cluster_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty clusters of the embeddings with 64 components, with each cluster's inertia and a digest of its centroid."""
    vectors = whole_vectors(read_table(spark, source_dir, "embeddings"), "embedding", size=64, scale=256)
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors, k=40, rounds=5, first=by_hash)
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(n, inertia[n], total, digest) for n, digest in enumerate(digests) if n in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
