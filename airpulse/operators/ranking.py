"""Global and per-group top-k, and positions in a global order.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as a
distributed ``TakeOrderedAndProject``: each task keeps its own k best and
only those are merged. Per-group top-k is ``row_number`` over a window with
a ``rank <= k`` filter, planned as ``WindowGroupLimit`` so each task drops
rows beyond k before the final sort.

Positions over a whole table (a dense rank, a Zipf position) are computed
without a single-partition window: the table is range-partitioned on the
order, each partition counts its rows, the small table of per-partition
counts gives every partition its offset, and a row's position is its offset
plus its place within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.session import checkpoint_root

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The k first rows of ``df`` in ``order`` (all when fewer), numbered 1..k."""
    best = df.orderBy(*_cols(order)).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """For each group, its k first rows in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: Sequence[ColumnOrName],
                     position_col: str = "position", num_partitions: int | None = None
                     ) -> DataFrame:
    """Append the 1-based position of every row in ``order`` over the whole table.

    The order must be total (ties broken by a key) for positions to be
    deterministic. No step moves the whole table into one task: the only
    table collected to a single place is one count per range partition.
    """
    order_cols = _cols(order)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Kept, as another run of the same plan may draw other range bounds.
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(int(n), *order_cols)
                .withColumn("_part", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy("_part").orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(within))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per range partition: a bounded table, safe to broadcast.
    return (numbered.join(F.broadcast(offsets), "_part")
                    .withColumn(position_col,
                                F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                    .drop("_part", "_local", "_offset"))


def dense_rank_from_zero(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Zero-based dense rank of ``value`` ascending: equal values share a rank
    and the next larger value gets the next integer."""
    distinct_values = df.select(value).distinct()
    ranked = global_positions(distinct_values, [value], position_col="_pos")
    return (df.join(ranked, value)
              .withColumn(rank_col, (F.col("_pos") - 1).cast("int")).drop("_pos"))
