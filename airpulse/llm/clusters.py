"""Centroid clustering of embeddings that rescans only vectors whose bounds expire.

Vectors are packed into blocks that stay where they are. In every block each cluster
keeps a heap of its members. A member's key is the gap between the distance to the
second-nearest centroid (lower bound) and to its own (upper bound), plus the drift its
cluster had gathered when the gap was measured. While centroids move, only that drift
grows; a member's gap has expired once the drift reaches its key. Expired members are at
the top of the heap, are popped, compared with all centroids exactly, and pushed again.
Between the tasks and Spark's driver only sums of moved vectors travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, stored

#: The largest size of a component; squared distances of up to 64 of them fit in 64 bits.
LARGEST = 1 << 27
#: Covers the rounding of bounds, which are kept as floating-point numbers.
SLACK = 1e-3
BLOCK = "ids array<long>, points binary, keys array<array<double>>, members array<array<int>>, moved array<long>"
BLOCK_TYPES = pa.schema([
    ("ids", pa.list_(pa.int64())), ("points", pa.binary()), ("keys", pa.list_(pa.list_(pa.float64()))),
    ("members", pa.list_(pa.list_(pa.int32()))), ("moved", pa.list_(pa.int64()))])


def whole_components(vector: Column, scale: int) -> Column:
    """A vector's components times ``scale``, rounded down to integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, non-finite or beyond LARGEST."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each batch of (vec_id, point). Its members wait, expired, in the first heap."""
    for batch in batches:
        if not batch.num_rows:
            continue
        points = batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip((
            batch.column("vec_id").to_pylist(), points.tobytes(), [[-np.inf] * batch.num_rows],
            [list(range(batch.num_rows))], []), BLOCK_TYPES.types)], schema=BLOCK_TYPES)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column for each centroid."""
    found = np.empty((len(points), len(centroids)), np.int64)
    for c, centroid in enumerate(centroids):
        away = points - centroid
        found[:, c] = np.einsum("ij,ij->i", away, away)
    return found


def rescan(heaps: list[list[tuple[float, int]]], points: np.ndarray, centroids: np.ndarray,
           drift: np.ndarray) -> np.ndarray:
    """Pop the members whose gap has expired and push them into the heap of their nearest centroid.

    Returns, for each centroid, by how much the sum and the number of its members have grown."""
    popped = []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster] + SLACK:
            popped.append((cluster, *heappop(heap)))
    grown = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
    if not popped:
        return grown
    old, keys, member = (np.array(column) for column in zip(*popped))
    mine = points[member].astype(np.int64)
    distances = squared_distances(mine, centroids)
    new, row = distances.argmin(axis=1), np.arange(len(mine))
    upper = np.sqrt(distances[row, new])
    distances[row, new] = np.iinfo(np.int64).max
    gap = np.sqrt(distances.min(axis=1)) - upper if len(centroids) > 1 else np.full(len(mine), np.inf)
    for cluster, key, m in zip(new.tolist(), (gap + drift[new]).tolist(), member.tolist()):
        heappush(heaps[cluster], (key, m))
    counted = np.hstack((mine, np.ones((len(mine), 1), np.int64)))
    np.add.at(grown, new, counted)
    seen = keys > -np.inf
    np.subtract.at(grown, old[seen], counted[seen])
    return grown


def unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[dict, list, np.ndarray]]:
    """Each block with its heaps and its points."""
    for batch in batches:
        for block in batch.to_pylist():
            heaps = [list(zip(keys, members)) for keys, members in zip(block["keys"], block["members"])]
            yield block, heaps, np.frombuffer(block["points"], np.int32).reshape(-1, size)


def mover(centroids: np.ndarray, drift: np.ndarray):
    """A step over blocks: members whose gap has expired move to their nearest centroid."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, heaps, points in unpacked(batches, centroids.shape[1]):
            heaps += [[] for _ in range(len(centroids) - len(heaps))]
            block["moved"] = rescan(heaps, points, centroids, drift).ravel().tolist()
            block["keys"] = [[key for key, _ in heap] for heap in heaps]
            block["members"] = [[m for _, m in heap] for heap in heaps]
            yield pa.RecordBatch.from_pylist([block], schema=BLOCK_TYPES)

    return move


def measurer(centroids: np.ndarray):
    """The last step over blocks: each member's cluster and exact squared distance."""
    kinds = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, heaps, points in unpacked(batches, centroids.shape[1]):
            cluster = np.empty(len(points), np.int32)
            for c, heap in enumerate(heaps):
                cluster[[m for _, m in heap]] = c
            away = points - centroids[cluster]
            distance = np.einsum("ij,ij->i", away, away)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["ids"], pa.int64()), pa.array(cluster), pa.array(distance)], schema=kinds)

    return measure


def drifted(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much a step of the centroids can narrow the gaps of each cluster's members."""
    steps = np.sqrt(((after - before).astype(np.float64) ** 2).sum(axis=1))
    others = [np.delete(steps, c).max(initial=0.0) for c in range(len(steps))]
    return steps + others


def cluster_vectors(vectors: DataFrame, n_clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024, seed: str = "3:") -> tuple[DataFrame, np.ndarray]:
    """Group vectors around centroids, all in integers, so that results are exact.

    ``vectors`` has vec_id and embedding; other columns are ignored. Components are
    multiplied by ``scale`` and rounded down. The first centroids are the vectors with
    the smallest SHA-256 of ``seed`` and vec_id. Each round assigns every vector to the
    nearest centroid (the smaller number on a tie) and moves centroids to the mean of
    their vectors, rounded down; a centroid without vectors stays. A last assignment follows.

    Returns a table (vec_id, cluster, distance), distance squared, and the final centroids.
    Vectors that are null, of another length, or hold null, non-finite or very large
    components (LARGEST after scaling) are left out. Repeated rows count each time. A
    null vec_id counts as an empty one. Fewer vectors than clusters give fewer clusters;
    no vectors give an empty table."""
    spark = vectors.sparkSession
    kept = vectors.where(usable(F.col("embedding"), size, scale)).select(
        "vec_id", whole_components(F.col("embedding"), scale).alias("point"))
    start = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(start, "point").limit(n_clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, size), np.int64)
    centroids = np.array([row.point for row in first], np.int64)
    drift = np.zeros(len(centroids))
    totals = np.zeros((len(centroids), size + 1), object)
    blocks = stored(kept.mapInArrow(pack, BLOCK), "vector-blocks")
    held = None
    for step in range(rounds + 1):
        # Kept on the executors; a lost part is made again from the stored blocks.
        blocks, last = blocks.mapInArrow(mover(centroids, drift), BLOCK).persist(StorageLevel.MEMORY_AND_DISK), held
        held = blocks
        moved = blocks.select(F.posexplode("moved").alias("place", "grown")).where("grown <> 0")
        for row in moved.groupBy("place").agg(F.sum(F.col("grown").cast("decimal(38,0)")).alias("grown")).collect():
            totals[divmod(row.place, size + 1)] += int(row.grown)
        if last is not None:
            last.unpersist()
        if step < rounds:
            after = np.array([[total // row[-1] for total in row[:-1]] if row[-1] else old
                              for row, old in zip(totals.tolist(), centroids.tolist())], np.int64)
            drift += drifted(centroids, after)
            centroids = after
    found = stored(blocks.mapInArrow(measurer(centroids), "vec_id long, cluster int, distance long"), "clusters")
    held.unpersist()
    return found, centroids


def cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with inertias and a checksum of its centroid."""
    found, centroids = cluster_vectors(corpus(spark, sf_dir, "embeddings"))
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, total, sum(inertia.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, total in inertia.items()]
    # One row for each centroid.
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
