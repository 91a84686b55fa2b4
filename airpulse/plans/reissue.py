"""Stored monthly archives whose corrected issues replace them.

An archive may be issued again with corrections. Its stored flights are then replaced, and
only its own: every issue lies in a folder of its own, and a ledger says which issue of each
archive counts. What an issue adds to each route is stored beside it, so a correction is
published by adding up the current issues again for the routes that the old or the new issue
touches; nothing is subtracted, and a route left without flights is gone.

The ledger is written last. An apply that breaks off leaves no trace for readers, and one that
is repeated with the same rows changes nothing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpulse.functions.flights import completed
from airpulse.sinks.result_table import read_or_empty

ROUTE_KEYS = ["origin", "dest"]
ISSUE = "archive string, issue string"
LEDGER = f"{ISSUE}, rows long, digest decimal(38,0), number long"
ADDED = f"origin string, dest string, sum_delay double, n_flights long, {ISSUE}"
PUBLISHED = "origin string, dest string, sum_delay double, n_flights long, number long, issue string"


class FlightArchives:
    """Monthly archives of flights under ``path``, and the route delays published from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _ledger(self) -> list[T.Row]:
        """Every issue applied, in order: one entry for each archive and issue."""
        return sorted(read_or_empty(self.spark, f"{self.path}/ledger", LEDGER).collect(), key=lambda row: row.number)

    def _of(self, rows: DataFrame, issues: dict[str, str]) -> DataFrame:
        """The rows of the given issue of each archive. The filter on archives prunes folders."""
        known = self.spark.createDataFrame(list(issues.items()), ISSUE)
        return rows.filter(F.col("archive").isin(list(issues))).join(F.broadcast(known), ["archive", "issue"], "left_semi")

    def apply(self, flights: DataFrame) -> list[str]:
        """Store every archive in ``flights`` that is new or differs from its current issue, and
        publish the routes this touches. Returns the names of those archives.

        ``flights`` must hold whole archives. Repeated rows count each time; their order doesn't matter."""
        ledger = self._ledger()
        current = {row.archive: row for row in ledger}
        digest = F.sum(F.xxhash64(*sorted(flights.columns)).cast("decimal(38,0)"))
        found = flights.groupBy("archive").agg(F.count("*").alias("rows"), digest.alias("digest")).collect()
        changed = {row.archive: row for row in found if row.archive not in current
                   or (row.rows, row.digest) != (current[row.archive].rows, current[row.archive].digest)}
        if not changed:
            return []
        issue, number = uuid4().hex, max((row.number for row in ledger), default=-1) + 1
        numbered = flights.filter(F.col("archive").isin(list(changed))).withColumn("issue", F.lit(issue))
        numbered.write.mode("append").partitionBy("archive", "issue").parquet(f"{self.path}/flights")
        new, old = dict.fromkeys(changed, issue), {a: row.issue for a, row in current.items()}
        (self._of(self._stored(numbered.schema), new).filter(completed() & F.col("arr_delay").isNotNull())
             .groupBy(*ROUTE_KEYS, "archive", "issue")
             .agg(F.sum("arr_delay").alias("sum_delay"), F.count("*").alias("n_flights"))
             .write.mode("append").partitionBy("archive", "issue").parquet(f"{self.path}/added"))

        every = read_or_empty(self.spark, f"{self.path}/added", ADDED)
        touched = self._of(every, new).unionByName(self._of(every, {a: old[a] for a in changed if a in old}))
        touched = touched.select(*ROUTE_KEYS).distinct().withColumns({"sum_delay": F.lit(0.0), "n_flights": F.lit(0)})
        counted = self._of(every, old | new).join(touched, ROUTE_KEYS, "left_semi").select(*touched.columns)
        totals = counted.unionByName(touched).groupBy(*ROUTE_KEYS).agg(
            F.sum("sum_delay").alias("sum_delay"), F.sum("n_flights").alias("n_flights"), F.lit(number).alias("number"))
        totals.write.parquet(f"{self.path}/routes/issue={issue}")
        entries = [(a, issue, row.rows, row.digest, number) for a, row in changed.items()]
        self.spark.createDataFrame(entries, LEDGER).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        return sorted(changed)

    def _stored(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/flights")

    def flights(self, schema: T.StructType) -> DataFrame:
        """The stored flights of every archive's current issue, with the columns of ``schema``."""
        stored = self._stored(T.StructType([*schema.fields, T.StructField("issue", T.StringType())]))
        return self._of(stored, {row.archive: row.issue for row in self._ledger()}).select(*schema.names)

    def route_delays(self) -> DataFrame:
        """The published table: mean arrival delay and number of flights of every route that has any."""
        applied = sorted({row.issue for row in self._ledger()})
        published = read_or_empty(self.spark, f"{self.path}/routes", PUBLISHED).filter(F.col("issue").isin(applied))
        row = F.max(F.struct("number", "sum_delay", "n_flights")).alias("row")
        return (published.groupBy(*ROUTE_KEYS).agg(row).filter("row.n_flights > 0")
                .select(*ROUTE_KEYS, (F.col("row.sum_delay") / F.col("row.n_flights")).alias("avg_delay"), "row.n_flights"))
