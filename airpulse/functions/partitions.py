"""Spreading narrow inputs over the cluster before per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` itself when it already has at least ``min_partitions`` partitions
    (default: the cluster's parallelism); otherwise a round-robin repartition
    to that many. A large input read from many files or row groups is left
    alone, while a single unsplittable file does not end up in one task."""
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        return df                    # a client session cannot see partitions; leave as is
    if have >= want:
        return df
    return df.repartition(want)
