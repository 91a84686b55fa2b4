"""Keeping the published route delay table current.

``route_delay_upsert`` merges newer route results into an existing table:
the newer row wins for each route, and the merged table goes to a new
location so the table being read is never overwritten.

``RouteDelayRefresh`` applies monthly archives one at a time. Each apply
aggregates only that archive's rows (a pushed-down filter on ``archive``),
merges the per-route sums and counts into the routes it touches, and
publishes just those routes. A ledger then records the archive with its
publish; readers see recorded publishes only, so an apply that broke off leaves
no trace, and applying an archive that is recorded changes nothing. State is (sum, count) per
route, bounded by the number of routes, whatever the number of flights.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.functions.flights import completed
from airpulse.operators import delays
from airpulse.session import work_dir
from airpulse.sinks.result_table import PUBLISH_ID, upsert

ROUTE_KEYS = ["origin", "dest"]
MEAN_DELAY = "sum_delay / n_flights AS avg_delay"
PUBLISHED = ("origin string, dest string, sum_delay double, n_flights long, last_archive string, "
             "applied_archive string, publish_id long")


def route_delay_upsert(spark: SparkSession, data_dir: str,
                       split: str = "ontime_2008_07.zip", out: str | None = None) -> DataFrame:
    """Publish route delays of archives before ``split``, then merge in the
    delays of the later archives so the newer row wins per route."""
    flights = tables.flights(spark, data_dir)
    older = delays.route_delay(flights.filter(F.col("archive") < split))
    newer = delays.route_delay(flights.filter(F.col("archive") >= split))
    base = out or work_dir(spark, "route_delay_upsert")

    current_path = f"{base}/current"
    older.write.mode("overwrite").parquet(current_path)
    current = spark.read.parquet(current_path).withColumn("source", F.lit("current"))
    merged = upsert(current, newer.withColumn("source", F.lit("update")), ROUTE_KEYS)

    merged_path = f"{base}/merged"
    merged.write.mode("overwrite").parquet(merged_path)
    return spark.read.parquet(merged_path).select(
        "origin", "dest", "avg_delay", "n_flights", "source")


class RouteDelayRefresh:
    """The published per-route delay table, refreshed archive by archive.

    Every pending archive is applied exactly once, in ascending name order, as
    its own publish: the rows of publish N are the routes archive N touched,
    with totals over every archive up to N. All pending archives are
    aggregated in one pass over the flights, and their running totals come
    from a window over (route, archive), so a backlog of many months costs one
    scan and one write rather than one per month. The ledger then records them
    together; ``history`` shows the table as each archive left it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.routes_path = f"{path}/routes"
        self.ledger_path = f"{path}/applied"

    def ledger(self) -> dict[str, int]:
        """The publish of every applied archive (a bounded list: one name per month)."""
        try:
            rows = self.spark.read.parquet(self.ledger_path).select("archive", "publish_id").collect()
        except AnalysisException:
            return {}
        return {r.archive: r.publish_id for r in rows}

    def _recorded(self, ledger: dict[str, int]) -> DataFrame:
        """Published rows of the archives in the ledger, each under the publish recorded for it."""
        published = self.spark.read.schema(PUBLISHED).parquet(self.routes_path)
        known = self.spark.createDataFrame(list(ledger.items()), "applied_archive string, publish_id long")
        return published.join(F.broadcast(known), ["applied_archive", PUBLISH_ID], "left_semi")

    def _latest(self, ledger: dict[str, int]) -> DataFrame:
        last = F.max(F.struct(PUBLISH_ID, "sum_delay", "n_flights", "last_archive")).alias("row")
        return self._recorded(ledger).groupBy(*ROUTE_KEYS).agg(last).select(*ROUTE_KEYS, "row.*")

    def apply(self, flights: DataFrame, archives: list[str] | None = None) -> list[str]:
        """Apply the given archives (all archives of ``flights`` by default) that
        were not applied before; returns the archives applied now, in order."""
        if archives is None:
            # One name per monthly archive: a short list, read once on the driver.
            archives = [r[0] for r in flights.select("archive").distinct().collect()]
        ledger = self.ledger()
        pending = sorted(set(archives) - set(ledger))
        if not pending:
            return []
        last_id = max(ledger.values(), default=-1)
        order = {a: last_id + 1 + i for i, a in enumerate(pending)}
        seq = F.create_map(*[x for a, i in order.items() for x in (F.lit(a), F.lit(i))])

        kept = flights.filter(F.col("archive").isin(pending) & completed()
                              & F.col("arr_delay").isNotNull())
        deltas = (kept.groupBy(*ROUTE_KEYS, "archive")
                  .agg(F.sum("arr_delay").alias("d_sum"), F.count(F.lit(1)).alias("d_n")))
        w = (Window.partitionBy(*ROUTE_KEYS).orderBy("archive")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        running = deltas.select(*ROUTE_KEYS, "archive",
                                F.sum("d_sum").over(w).alias("run_sum"),
                                F.sum("d_n").over(w).alias("run_n"))
        if last_id >= 0:
            base = self._latest(ledger).select(
                *ROUTE_KEYS, F.col("sum_delay").alias("b_sum"), F.col("n_flights").alias("b_n"),
                F.col("last_archive").alias("b_last"))
            running = running.join(base, ROUTE_KEYS, "left")
        else:
            running = (running.withColumn("b_sum", F.lit(None).cast("double"))
                              .withColumn("b_n", F.lit(None).cast("long"))
                              .withColumn("b_last", F.lit(None).cast("string")))
        rows = running.select(
            *ROUTE_KEYS,
            (F.coalesce("b_sum", F.lit(0.0)) + F.col("run_sum")).alias("sum_delay"),
            (F.coalesce("b_n", F.lit(0)) + F.col("run_n")).alias("n_flights"),
            F.greatest(F.coalesce("b_last", F.col("archive")), F.col("archive"))
             .alias("last_archive"),
            F.col("archive").alias("applied_archive"),
            seq[F.col("archive")].cast("long").alias(PUBLISH_ID))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PUBLISH_ID).parquet(self.routes_path))
        # One file, so that the whole backlog is recorded or nothing of it.
        (self.spark.createDataFrame(list(order.items()), "archive string, publish_id long").coalesce(1)
             .write.mode("append").parquet(self.ledger_path))
        return pending

    def read(self) -> DataFrame:
        """The published routes: mean and count over every applied archive."""
        return self._latest(self.ledger()).select(*ROUTE_KEYS, F.expr(MEAN_DELAY), "n_flights", "last_archive")

    def history(self) -> DataFrame:
        """The whole published table as it stood after each applied archive.

        A route's row holds from its publish until the route's next one."""
        ledger = self.ledger()
        following = F.lead(PUBLISH_ID).over(Window.partitionBy(*ROUTE_KEYS).orderBy(PUBLISH_ID))
        until = F.coalesce(following, F.lit(max(ledger.values(), default=-1) + 1)) - 1
        states = self.spark.createDataFrame([(i, a) for a, i in ledger.items()], "state long, archive string")
        return (self._recorded(ledger).withColumn("until", until)
                .withColumn("state", F.explode(F.sequence(PUBLISH_ID, "until")))
                .join(F.broadcast(states), "state")
                .select("archive", *ROUTE_KEYS, F.expr(MEAN_DELAY), "n_flights", "last_archive"))


def monthly_refresh(spark: SparkSession, data_dir: str, state: str | None = None
                    ) -> DataFrame:
    """Apply every archive of the flight table in ascending name order, each
    exactly once, and return the published route table afterwards."""
    refresh = RouteDelayRefresh(spark, state or work_dir(spark, "monthly_refresh"))
    refresh.apply(tables.flights(spark, data_dir))
    return refresh.read()


def route_delay_history(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The published route table as it stood after each monthly archive was applied."""
    refresh = RouteDelayRefresh(spark, state or work_dir(spark, "route_delay_history"))
    refresh.apply(tables.flights(spark, data_dir))
    return refresh.history()


_KEPT = ("cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL "
         "AND arr_delay_minutes IS NOT NULL AND arr_delay IS NOT NULL")

ROUTE_DELAY_UPSERT_SQL = f"""
WITH cur AS (SELECT origin, dest, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights
             FROM ontime WHERE {_KEPT} AND archive < 'ontime_2008_07.zip' GROUP BY origin, dest),
     upd AS (SELECT origin, dest, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights
             FROM ontime WHERE {_KEPT} AND archive >= 'ontime_2008_07.zip' GROUP BY origin, dest)
SELECT origin, dest, avg_delay, n_flights, 'update' AS source FROM upd
UNION ALL
SELECT origin, dest, avg_delay, n_flights, 'current' AS source FROM cur
WHERE (origin, dest) NOT IN (SELECT (origin, dest) FROM upd)
"""

MONTHLY_REFRESH_SQL = f"""
SELECT origin, dest, SUM(arr_delay) / COUNT(*) AS avg_delay, COUNT(*) AS n_flights,
       MAX(archive) AS last_archive
FROM ontime WHERE {_KEPT} GROUP BY origin, dest
"""


ROUTE_DELAY_HISTORY_SQL = f"""
SELECT a.archive, origin, dest, SUM(arr_delay) / COUNT(*) AS avg_delay, COUNT(*) AS n_flights,
       MAX(o.archive) AS last_archive
FROM (SELECT DISTINCT archive FROM ontime) a JOIN ontime o ON o.archive <= a.archive
WHERE {_KEPT} GROUP BY a.archive, origin, dest
"""


def result_batched_sink(spark: SparkSession, data_dir: str, store: str | None = None,
                        batch_size: int = 50) -> DataFrame:
    """Send the route delay results to a keyed store, one connection per
    partition and at most ``batch_size`` rows per request, and return what
    the store holds afterwards."""
    from airpulse.sinks.batched import FolderStore, batched_sink
    results = delays.route_delay(tables.flights(spark, data_dir))
    target = FolderStore(store or work_dir(spark, "route_delay_store"), ROUTE_KEYS)
    batched_sink(results, target, batch_size)
    return target.read(spark, results.schema)
