"""Keyed result tables on plain Parquet files.

A result table has primary-key columns; writing a row whose key exists
replaces the old row. Plain Parquet has no ``MERGE``, so a publish appends
one partition ``publish_id=N`` with the rows written, and readers take, for
each key, the row of the largest ``publish_id``. Re-publishing the same id
replaces that partition only (dynamic partition overwrite), which makes a
micro-batch that is replayed after a failure land exactly once.

``compact`` writes the latest view to a new location; nothing here ever
overwrites a table while it is being read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_ID = "publish_id"
#: Streams store a base of their result table after this many publishes, so readers open at most as many.
BASE_EVERY = 100


def declare_columns(spark: SparkSession, path: str, id_column: str, schema) -> None:
    """Store the columns of a table of numbered parts as an empty part, if the table doesn't exist yet.

    Readers then get an empty table where a stream has delivered nothing."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{id_column}=-1")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus every update row.

    One anti-join and a union: the new row wins for each key, and merging the
    same updates again gives the same table."""
    keep = current.join(updates.select(*keys), list(keys), "left_anti")
    return keep.unionByName(updates)


class KeyedResultTable:
    """A Parquet folder of published rows with a latest-row-per-key view."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def _history(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def last_publish_id(self) -> int:
        """The largest publish id present, -1 for an empty table (from the listing)."""
        return max(self.publish_ids(), default=-1)

    def publish(self, rows: DataFrame, publish_id: int | None = None) -> int:
        """Write ``rows`` as one publish; returns its id."""
        missing = [k for k in self.keys if k not in rows.columns]
        if missing:
            raise ValueError(f"rows lack key columns {missing}")
        if publish_id is None:
            publish_id = self.last_publish_id() + 1
        (rows.withColumn(PUBLISH_ID, F.lit(publish_id).cast("long"))
             .write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(PUBLISH_ID)
             .parquet(self.path))
        return publish_id

    def publish_ids(self) -> set[int]:
        """Ids of the publishes present, from the file listing (no data is read)."""
        history = self._history()
        if history is None:
            return set()
        return {int(m.group(1)) for f in history.inputFiles()
                if (m := re.search(rf"/{PUBLISH_ID}=(\d+)/", f))}

    def read_publish(self, publish_id: int) -> DataFrame:
        """The rows of one publish (a partition-pruned read)."""
        history = self._history()
        if history is None:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return history.filter(F.col(PUBLISH_ID) == F.lit(publish_id)).drop(PUBLISH_ID)

    def _since_base(self) -> DataFrame:
        """The newest base and the publishes after it, or every publish where there is no base."""
        history = self._history()
        if history is None:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        bases = KeyedResultTable(self.spark, f"{self.path}-base", self.keys)
        newest = bases.last_publish_id()
        if newest < 0:
            return history
        base = bases.read_publish(newest).withColumn(PUBLISH_ID, F.lit(newest).cast("long"))
        return base.unionByName(history.filter(F.col(PUBLISH_ID) > newest))

    def read(self) -> DataFrame:
        """The latest row of every key, with the columns that were published.

        One aggregation picks, per key, the row of the largest publish id; of rows
        that repeat a key within a publish, the greatest."""
        rows = self._since_base()
        values = [c for c in rows.columns if c not in self.keys and c != PUBLISH_ID]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(PUBLISH_ID, *values)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def write_base(self) -> None:
        """Store the latest view next to the table, so that readers no longer open
        the publishes up to now. The rows that readers see stay the same."""
        last = self.last_publish_id()
        KeyedResultTable(self.spark, f"{self.path}-base", self.keys).publish(self.read(), last)

    def publish_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of a stream, and a new base from time to time."""
        self.publish(rows, batch_id)
        if (batch_id + 1) % BASE_EVERY == 0 and self.publish_ids():
            self.write_base()

    def compact(self, new_path: str) -> KeyedResultTable:
        """Write the latest view once to ``new_path`` and return a table over it."""
        compacted = KeyedResultTable(self.spark, new_path, self.keys)
        compacted.publish(self.read(), publish_id=0)
        return compacted


SNAPSHOT_ID = "snapshot_id"


class SnapshotTable:
    """A table replaced as a whole by each publish (a leaderboard, for
    instance). Each publish is one partition ``snapshot_id=N``; readers see
    the partition with the largest id, so a reader never sees half a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, rows: DataFrame, snapshot_id: int) -> None:
        (rows.withColumn(SNAPSHOT_ID, F.lit(snapshot_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(SNAPSHOT_ID).parquet(self.path))

    def read(self) -> DataFrame:
        history = self.spark.read.parquet(self.path)
        last = history.agg(F.max(SNAPSHOT_ID)).first()[0]
        return history.filter(F.col(SNAPSHOT_ID) == F.lit(last)).drop(SNAPSHOT_ID)


BATCH_ID = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int, options: dict[str, str] | None = None) -> None:
    """Append one micro-batch of rows as partition ``batch_id=N`` of ``path``.
    Writing the same batch again replaces that partition only, so a replayed
    micro-batch is stored once. ``options`` go to the Parquet writer."""
    (rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").options(**options or {}).option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_ID).parquet(path))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every row appended by ``write_batch``, without the batch column. When no
    batch has produced a row yet, an empty table of ``schema`` (if given)."""
    try:
        return spark.read.parquet(path).drop(BATCH_ID)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
