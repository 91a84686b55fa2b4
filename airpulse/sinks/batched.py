"""Sending a result table to an external keyed store in small requests.

``batched_sink`` opens one connection per partition on the executors and
sends the partition's rows in requests of at most ``batch_size`` rows,
waiting for each request before the next, so a slow store applies back
pressure instead of piling up unacknowledged writes. Nothing passes through
the Spark driver. Writes must be idempotent by key: a retried task resends
its partition.

The store is reached through a caller-supplied factory ``open_writer(partition_id)``
returning an object with ``send(rows)`` and ``close()``. ``FolderStore`` is
such a factory that keeps each request as a JSON Lines file in a shared
folder, for tests and for stores that load files.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airpulse.session import local_path


#: Column of the stored files that tells runs apart.
RUN = "_run"


class Writer(Protocol):
    def send(self, rows: list[dict]) -> None: ...

    def close(self) -> None: ...


def _chunks(rows: Iterable[Row], size: int) -> Iterator[list[dict]]:
    chunk: list[dict] = []
    for r in rows:
        chunk.append(r.asDict(recursive=True))
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def batched_sink(df: DataFrame, open_writer: Callable[[int], Writer], batch_size: int = 50
                 ) -> None:
    """Send every row of ``df`` through one writer per partition, ``batch_size`` at a time."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def send_partition(rows: Iterable[Row]) -> None:
        writer = None
        try:
            for chunk in _chunks(rows, batch_size):
                if writer is None:
                    writer = open_writer(TaskContext.get().partitionId())
                writer.send(chunk)
        finally:
            if writer is not None:
                writer.close()

    df.foreachPartition(send_partition)


class FolderStore:
    """A keyed store of JSON Lines files in a mounted shared ``folder``.

    Each request is one file, named for its run, partition and number: a retried
    task writes the same files again. Readers see, per key, the row of the latest
    run, so sending another result replaces the rows whose keys it has."""

    def __init__(self, folder: str, keys: list[str]):
        self.folder, self.keys, self.run = folder, keys, time.time_ns()

    def __call__(self, partition_id: int) -> Writer:
        return _FolderWriter(self.folder, self.run, partition_id)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        sent = spark.read.schema(StructType([*schema.fields, StructField(RUN, LongType())])).json(self.folder)
        values = [c for c in schema.names if c not in self.keys]
        latest = sent.groupBy(*self.keys).agg(F.max(F.struct(RUN, *values)).alias("_row"))
        return latest.select(*[c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in schema.names])


class _FolderWriter:
    def __init__(self, folder: str, run: int, partition_id: int):
        self.root = local_path(folder)
        if self.root is None:
            raise ValueError("FolderStore needs a mounted file system path")
        os.makedirs(self.root, exist_ok=True)
        self.run, self.partition_id, self.requests = run, partition_id, 0

    def send(self, rows: list[dict]) -> None:
        name = f"part-{self.run}-{self.partition_id:05d}-{self.requests:06d}.jsonl"
        tmp = os.path.join(self.root, "." + name)
        with open(tmp, "w") as fh:
            for r in rows:
                fh.write(json.dumps({**r, RUN: self.run}, default=str) + "\n")
        os.replace(tmp, os.path.join(self.root, name))
        self.requests += 1

    def close(self) -> None:
        pass
