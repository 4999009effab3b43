"""Clusters of vectors around centroids, with most distances ruled out by bounds that follow the centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import removed, stored_at
from tickerflow.session import new_work_dir
from tickerflow.sources.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 8, 10, 64, 1024, 3
#: Largest component after scaling, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Vectors kept together in one row.
BLOCK = 1000
#: Share by which bounds are loosened beyond the exact geometry, against rounding.
SLACK = 1e-6
BLOCKS = (
    "ids array<long>, vectors array<int>, clusters array<int>, others array<double>, distances array<long>, "
    "parts array<struct<cluster: int, n: long, inertia: long, farthest: long, total: array<long>>>"
)


@dataclass
class Clusters:
    """Vectors with their cluster and squared distance, and for each centroid its components and inertia."""

    vectors: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much, for each cluster, a moved centroid of another can have come nearer to any of its vectors.

    A cluster's vectors lie in a sphere around its old centroid.  For a centroid
    that moves from a to b, a vector x comes nearer by at most |b - a| times the
    cosine of the angle, seen from the middle of a and b, between b - a and x.
    All that matters lies in the plane of a, b and the sphere's centre: the
    sphere takes up arcsin(radius / distance) to either side of its centre, and
    its edge towards b bounds the whole cluster.
    """
    k = len(old)
    moves, middles = new - old, (new + old) / 2
    drift = np.linalg.norm(moves, axis=1)
    worst = np.zeros(k)
    for i in range(k):
        for j in range(k):
            if i == j or drift[j] == 0:
                continue
            towards = old[i] - middles[j]
            distance = np.linalg.norm(towards)
            cosine = 1.0
            if distance > radius[i]:
                angle = np.arccos(np.clip(towards @ moves[j] / (distance * drift[j]), -1, 1))
                cosine = np.cos(np.clip(angle - np.arcsin(radius[i] / distance), 0, np.pi / 2))
            worst[i] = max(worst[i], drift[j] * (cosine + SLACK))
    return worst


def assign(vectors: np.ndarray, clusters: np.ndarray, others: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, given its last cluster and a lower bound on its distance to all others.

    Only vectors that are not surely nearest to their last centroid are compared
    with every one.  Returns clusters, bounds, squared distances and the number
    of vectors compared.
    """
    clusters, others = clusters.copy(), others.copy()
    distances = ((vectors - centroids[clusters]) ** 2).sum(1)
    unsure = np.flatnonzero(np.sqrt(distances) * (1 + SLACK) >= others)
    if len(unsure):
        every = np.stack([((vectors[unsure] - c) ** 2).sum(1) for c in centroids], 1)
        best = every.argmin(1)
        clusters[unsure], distances[unsure] = best, every[np.arange(len(best)), best]
        every[np.arange(len(best)), best] = np.iinfo(np.int64).max
        others[unsure] = np.sqrt(every.min(1))
    return clusters, others, distances, len(unsure)


def _block(ids: pa.Array, vectors: np.ndarray, clusters: np.ndarray, others: np.ndarray, centroids: np.ndarray) -> pa.RecordBatch:
    clusters, others, distances, _ = assign(vectors, clusters, others, centroids)
    parts = []
    for c in np.unique(clusters).tolist():
        own = clusters == c
        far = distances[own]
        parts.append({"cluster": c, "n": len(far), "inertia": int(far.sum()), "farthest": int(far.max()), "total": vectors[own].sum(0).tolist()})
    part = pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("inertia", pa.int64()), ("farthest", pa.int64()), ("total", pa.list_(pa.int64()))])

    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    columns = [ids, pa.array(vectors.ravel(), pa.int32()), pa.array(clusters, pa.int32()), pa.array(others), pa.array(distances), pa.array(parts, part)]
    return pa.RecordBatch.from_arrays([one(c) for c in columns], ["ids", "vectors", "clusters", "others", "distances", "parts"])


def _first_blocks(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                vectors = rows.column("v").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
                if np.abs(vectors).max() > LARGEST:
                    raise ValueError(f"scaled components must be at most {LARGEST}, for exact distances in 64 bits")
                nobody = np.zeros(rows.num_rows, np.int64)
                yield _block(pa.concat_arrays([rows.column("vec_id")]), vectors, nobody, nobody - 1.0, centroids)

    return run


def _next_blocks(centroids: np.ndarray, loosened: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, vectors, clusters, others = (batch.column(c)[at].values for c in ("ids", "vectors", "clusters", "others"))
                clusters = clusters.to_numpy().astype(np.int64)
                vectors = vectors.to_numpy().astype(np.int64).reshape(len(clusters), -1)
                yield _block(ids, vectors, clusters, others.to_numpy() - loosened[clusters], centroids)

    return run


def whole_vectors(rows: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): the vectors with all ``dimensions`` finite components, each scaled and rounded down to an integer."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    values = F.col("embedding").cast("array<double>")
    kept = rows.where((F.size("embedding") == dimensions) & F.forall(values, finite))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("v"))


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> Clusters:
    """Cluster the vectors in (vec_id, embedding) around ``clusters`` centroids.

    The first centroids are the vectors whose ids have the smallest hashes.  In
    each round every vector goes to its nearest centroid (the smaller number in
    a tie), and each centroid that has vectors moves to their mean, rounded
    down.  Then vectors are assigned once more.

    Vectors stay in blocks, each stored with what it adds to the clusters, so a
    round reads and writes every vector once and shuffles only those sums.
    Earlier rounds' files are removed.  Vectors of another length or with null
    or non-finite components are left out; repeated rows count each; a null
    vec_id stays null.  With fewer vectors than ``clusters`` there are as many
    centroids as vectors, and an empty table gives an empty one.  Components
    beyond ``LARGEST`` after scaling raise an error.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, dimensions, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [r["v"] for r in vectors.orderBy(key, "v").limit(clusters).collect()]
    if not centroids:
        return Clusters(spark.createDataFrame([], "vec_id long, cluster int, distance long"), [], [])
    path = new_work_dir(spark, "clusters")
    blocks = stored_at(vectors.mapInArrow(_first_blocks(np.array(centroids)), BLOCKS), f"{path}/0")
    for number in range(1, rounds + 1):
        found = _sums(blocks, dimensions)
        radius = np.array([np.sqrt(found[c]["farthest"]) if c in found else 0.0 for c in range(len(centroids))])
        moved = [[t // found[c]["n"] for t in map(int, found[c]["total"])] if c in found else old for c, old in enumerate(centroids)]
        loosened = loosening(np.array(centroids, float), np.array(moved, float), radius)
        centroids = moved
        blocks = stored_at(blocks.mapInArrow(_next_blocks(np.array(centroids), loosened), BLOCKS), f"{path}/{number}")
        removed(spark, f"{path}/{number - 1}")
    found = _sums(blocks, dimensions)
    each = blocks.select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("x"))
    each = each.select(F.col("x.ids").alias("vec_id"), F.col("x.clusters").alias("cluster"), F.col("x.distances").alias("distance"))
    return Clusters(each, centroids, [int(found[c]["inertia"]) if c in found else 0 for c in range(len(centroids))])


def _sums(blocks: DataFrame, dimensions: int) -> dict[int, dict]:
    """For each cluster with vectors: their number, inertia, largest squared distance and exact sums."""
    def exact(values: Column) -> Column:
        return F.sum(values.cast("decimal(38,0)"))

    parts = blocks.select(F.explode("parts").alias("p")).select("p.*")
    total = F.array(*[exact(F.col("total")[i]) for i in range(dimensions)])
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), exact(F.col("inertia")).alias("inertia"), F.max("farthest").alias("farthest"), total.alias("total"))
    return {r["cluster"]: r.asDict() for r in rows.collect()}


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole vector with its cluster, its squared distance, and its cluster's inertia and centroid digest."""
    found = cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    own = F.col("cluster")
    return found.vectors.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(F.array(*map(F.lit, found.inertia)).cast("array<bigint>"), own).alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), own).alias("centroid_sha256"),
    )
