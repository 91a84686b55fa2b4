"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new table in the shared working folder and read it back.

    Later steps then neither recompute it nor depend on an executor's disk, and
    Spark knows its size when it plans joins."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` (an integer column) where one key may hold a large part of ``left``.

    An aggregated side is already partitioned by its key, which keeps adaptive
    execution from splitting a hot key. Joining on the complement of the key
    makes both sides exchange anew, so that oversized partitions are split."""
    left = left.withColumn("_key", F.bitwise_not(key))
    right = right.withColumn("_key", F.bitwise_not(key)).drop(key)
    return left.join(right, "_key", how).drop("_key")


def pair_blocks(rows: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal groups whose rows are to be compared pairwise into tasks of bounded size.

    A group of more than ``limit`` rows is cut into parts by a hash of ``member``,
    and every two parts meet in a block of their own. Adds ``part``, ``low`` and
    ``high``: a row of part p appears in each block (low, high) with p as an end.
    In a block with low < high, only rows of different parts are to be compared,
    so every pair of rows meets once. The aim is whole comparisons without a task
    that grows with the largest group."""
    large = (rows.groupBy(group).count().where(F.col("count") > limit)
             .select(group, F.ceil(F.col("count") / limit).cast("int").alias("n_parts")))
    cut = spread_join(rows, large, group, "left")
    part = F.pmod(F.xxhash64(member), F.coalesce("n_parts", F.lit(1))).cast("int")
    cut = cut.withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("n_parts", F.lit(1)) - 1)))
    return (cut.withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other")).drop("other", "n_parts"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def id_bucket(id_column: str, n: int) -> Column:
    """CRC-32 of an id written as text, modulo ``n``: the fold that a row belongs to."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % n


def bounded_sample(rows: DataFrame, label: str, id_column: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all where there are fewer), chosen by a hash of the id.

    The choice depends on ids alone, so a repeated run takes the same rows."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(None).cast("double")
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / count)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return rows.where(drawn < share)


def corpus(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")
