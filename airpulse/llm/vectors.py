"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Every vector is projected onto many random directions, and each direction orders
the vectors by their projection. Windows are kept where they tell vectors apart:
at the upper end of the order. A vector's windows lie on the directions on which it
reaches furthest, and two vectors collide on each direction where both have one.
Pairs with enough collisions are verified by their cosine; the count needed is
calibrated on simulated pairs at the similarity threshold.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, pair_blocks, spread_join, stored
from airpulse.llm.components import connected_components
from airpulse.llm.simhash import Forest

#: Directions on which each vector has a window.
WINDOWS = 12
#: Vectors per direction that the number of directions aims at, and its bounds.
MEAN_WINDOW, LEAST_DIRECTIONS, MOST_DIRECTIONS = 150, 256, 16384
#: Rows that one comparing task takes from a window; longer windows are cut into blocks.
BLOCK_ROWS = 2048
#: Share of the pairs at the threshold that the collision count must let through.
RECALL = 0.99


@lru_cache(maxsize=4)
def directions(size: int, count: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, count)).astype(np.float32)


def windows(points: np.ndarray, count: int) -> np.ndarray:
    """The directions on which each vector reaches furthest, in ascending order."""
    found = [np.argpartition(-(points[k:k + 512] @ directions(points.shape[1], count)), WINDOWS - 1)[:, :WINDOWS]
             for k in range(0, len(points), 512)]
    return np.sort(np.vstack(found), axis=1)


def window_finder(count: int):
    """A function of a vector column that gives each vector's windows."""
    @F.pandas_udf("array<int>")
    def find(batch: pd.Series) -> pd.Series:
        points = np.vstack(batch.to_numpy()).astype(np.float64)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        return pd.Series(list(windows(points.astype(np.float32), count).astype(np.int32)))

    return find


def calibrated_count(size: int, count: int, threshold: float, trials: int = 2000) -> int:
    """The most collisions that RECALL of the pairs with cosine ``threshold`` have."""
    rng = np.random.default_rng(11)
    one = rng.standard_normal((trials, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = rng.standard_normal((trials, size))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    two = threshold * one + np.sqrt(max(0.0, 1 - threshold ** 2)) * other
    a, b = windows(one.astype(np.float32), count), windows(two.astype(np.float32), count)
    shared = (a[:, :, None] == b[:, None, :]).sum(axis=(1, 2))
    return max(1, int(np.quantile(shared, 1 - RECALL, method="lower")))


def compare_block(rows: pd.DataFrame, least_shared: int, threshold: float) -> pd.DataFrame:
    """Links within one block of a window.

    A pair is judged in the first window that it shares, so it counts once. Returns
    rows (a, a, links) with the links counted for a vector, copies included, and
    rows (a, b, 0) that join linked vectors without listing all pairs."""
    if len(rows) < 2:
        return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
    node, copies, part = rows.node.to_numpy(), rows.copies.to_numpy(), rows.part.to_numpy()
    own = np.vstack(rows.windows.to_numpy())
    here = own == rows.direction.iloc[0]
    points = np.vstack(rows.vector.to_numpy()).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    values, place = np.unique(own, return_inverse=True)
    present = np.zeros((len(rows), len(values)), np.float32)
    present[np.arange(len(rows))[:, None], place.reshape(own.shape)] = 1
    first = int(place.reshape(own.shape)[here][0])
    shared = present @ present.T >= least_shared
    shared &= present[:, :first] @ present[:, :first].T == 0
    if rows.low.iloc[0] < rows.high.iloc[0]:
        shared &= part[:, None] != part[None, :]
    left, right = np.nonzero(np.triu(shared, 1))
    forest, links = Forest(len(rows)), np.zeros(len(rows), np.int64)
    for k in range(0, len(left), 100_000):
        a, b = left[k:k + 100_000], right[k:k + 100_000]
        near = np.einsum("ij,ij->i", points[a], points[b]) >= threshold
        a, b = a[near], b[near]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        forest.add(a, b)
    some = np.flatnonzero(links)
    a, b = np.array(forest.kept, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": np.concatenate((node[some], node[a])), "b": np.concatenate((node[some], node[b])),
                         "links": np.concatenate((links[some], np.zeros(len(a), np.int64)))})


def comparer(least_shared: int, threshold: float):
    return lambda rows: compare_block(rows, least_shared, threshold)


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns one row
    (vec_id, n_links, component_id) per vector: how many others it is linked to, and
    the smallest vec_id that links lead to. Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing; vectors of different
    lengths aren't compared. Equal vectors are compared once, however many there are."""
    table = vectors.select("vec_id", F.when(comparable(F.col("embedding")), F.col("embedding")).alias("vector"))
    groups = stored(table.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = groups.groupBy(F.size("vector").alias("size")).count().collect()
    found = None
    for size, n in sizes:
        count = LEAST_DIRECTIONS
        while count * MEAN_WINDOW < n * WINDOWS and count < MOST_DIRECTIONS:
            count *= 2
        least_shared = calibrated_count(size, count, threshold)

        placed = stored(groups.where(F.size("vector") == size)
                        .withColumn("windows", window_finder(count)("vector")), "windows")
        entries = placed.withColumn("direction", F.explode("windows"))
        judged = pair_blocks(entries, "direction", "node", BLOCK_ROWS).groupBy("direction", "low", "high") \
            .applyInPandas(comparer(least_shared, threshold), "a long, b long, links long")
        found = judged if found is None else found.unionByName(judged)
    if found is None:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = stored(found, "vector-links")
    counted = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("a <> b"))
    named = groups.join(counted, "node", "left").join(joined, "node", "left").select(
        F.xxhash64("vector").alias("key"), "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    keyed = table.withColumn("key", F.coalesce(F.when(F.col("vector").isNotNull(), F.xxhash64("vector")), F.lit(0)))
    return (spread_join(keyed, named.withColumnRenamed("vector", "same"), "key", "left")
            .where("same is null or same = vector")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def near_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest id of a group is kept."""
    return near_vectors(corpus(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
