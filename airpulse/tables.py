"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Callers select the columns they need right after the read so that only those
columns are decoded (the Parquet scan's ``ReadSchema``); Catalyst carries the
pruning and the filters through the optional spreading step down to the scan.

A table stored as a few large row groups is read by a few tasks; for
per-row work (parsing, rendering text) such a table is spread round-robin
over the cluster's cores first. A table read from many files or row groups
already has enough partitions and is left as it is, so at scale this adds no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse.functions.partitions import spread


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, per_row_work: bool = False
               ) -> DataFrame:
    """The table; with ``per_row_work`` (parsing, rendering) a narrow table is
    spread over the cores first. Aggregating jobs skip this: their partial
    aggregate already shrinks each task's rows before the shuffle."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if per_row_work else df


def flights(spark: SparkSession, data_dir: str, per_row_work: bool = False) -> DataFrame:
    """The typed on-time table, one row per scheduled flight."""
    return read_table(spark, data_dir, "ontime", per_row_work)
