"""Clustering vectors around centroids, with nearest centroids found by the threshold algorithm."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.llm.common import finite, matrix, stored

UNSEEN = np.iinfo(np.int64).max
# Squared distances of vectors with larger components might not fit into 64 bits.
LARGEST = 1 << 27


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, and the squared distance to it.

    Both arrays hold integers, one row per vector; ties go to the smaller number.

    Each dimension lists the centroids by their value.  A point walks all lists
    at once, outward from its own values, and measures each centroid where it
    first meets it.  A centroid not met yet is at least as far off in every
    dimension as the list's last entry, so a point stops when these gaps together
    exceed its best distance.
    """
    count, dims = centroids.shape
    lists = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, lists, axis=0)
    above = np.stack([np.searchsorted(values[:, d], points[:, d]) for d in range(dims)], axis=1)
    below = above - 1
    distances = np.full((len(points), count), UNSEEN)
    active, dim = np.arange(len(points)), np.arange(dims)
    for _ in range(count):
        own, low, high = points[active], below[active], above[active]
        gap_low = np.where(low >= 0, own - values[np.maximum(low, 0), dim], UNSEEN)
        gap_high = np.where(high < count, values[np.minimum(high, count - 1), dim] - own, UNSEEN)
        down = gap_low <= gap_high
        met = np.zeros((len(active), count), bool)
        np.put_along_axis(met, lists[np.where(down, low, high), dim], True, axis=1)
        rows, numbers = np.nonzero(met & (distances[active] == UNSEEN))
        distances[active[rows], numbers] = ((own[rows] - centroids[numbers]) ** 2).sum(axis=1)
        below[active], above[active] = low - down, high + ~down
        frontier = (np.minimum(gap_low, gap_high) ** 2).sum(axis=1)
        active = active[frontier <= distances[active].min(axis=1)]
        if not len(active):
            break
    return distances.argmin(axis=1), distances.min(axis=1)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """Slices of a batch: ids, vectors, cluster numbers and distances."""
    size = max(1, min(1024, (1 << 22) // len(centroids)))
    for start in range(0, batch.num_rows, size):
        part = batch.slice(start, size)
        points = matrix(part["vector"])
        if np.abs(points).max() > LARGEST:
            raise OverflowError(f"a vector has a component beyond {LARGEST}")
        yield part["vec_id"], points, *nearest_centroids(points, centroids)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` (number of the nearest centroid) and ``distance`` (squared) of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, clusters, distances in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(clusters, pa.int32()), pa.array(distances)],
                                                 ["vec_id", "cluster", "distance"])
    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, cluster int, distance long")


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay.

    Every task adds up its own vectors, so it sends one row per cluster.
    """
    count, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for _, points, clusters, _ in _assigned(batch, centroids):
                np.add.at(sums, clusters, points)
                members += np.bincount(clusters, minlength=count)
        rows = [{"cluster": int(c), "members": int(members[c]), "sums": sums[c].tolist()} for c in np.flatnonzero(members)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("cluster", pa.int32()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = vectors.select("vec_id", "vector").mapInArrow(run, "cluster int, members long, sums array<long>")
    means = parts.select("cluster", "members", F.posexplode("sums").alias("dim", "part")).groupBy("cluster", "dim").agg(
        F.sum("part").alias("total"), F.sum("members").alias("members"))
    moved = centroids.copy()
    for row in means.collect():  # one row per centroid and dimension
        moved[row.cluster, row.dim] = row.total // row.members
    return moved


def fit_centroids(vectors: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Centroids after ``rounds`` rounds of assigning all vectors and moving each centroid to their mean."""
    centroids = start
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids)
    return centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str, clusters: int = 8, rounds: int = 10,
                         dims: int = 64) -> DataFrame:
    """Cluster the ``embeddings`` table: one row per vector, with its cluster and how tight that is.

    Components are rounded down to 1024ths.  Vectors that are null, of another
    length than ``dims``, or that hold a null or non-finite component are left out;
    repeated rows each count.  Clusters start at the vectors whose ids have the
    smallest hashes; with fewer vectors than clusters there are fewer clusters,
    and an empty table gives no rows.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = stored(rows.where(finite("embedding") & (F.size("embedding") == dims)).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector")), "vectors")
    place = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(place.asc_nulls_last(), "vector").limit(clusters)
    start = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, dims)
    centroids = fit_centroids(vectors, start, rounds) if len(start) else start
    assigned = stored(assign(vectors, centroids), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), hashes[c]) for c in inertia],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
