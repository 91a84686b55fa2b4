"""Running aggregates over the flight message stream.

Each aggregate is written once as a DataFrame function over decoded
messages and runs unchanged in batch (over the message table) and as a
stateful streaming aggregation in ``update`` mode, so a drained stream
equals its batch twin however the input was split into micro-batches. State
per key is a count or a (sum, count); every group is kept, since a mean can
re-enter a top ten. An empty delay counts as 0, and redelivered copies count
again, as messages carry no identity beyond their offset.

Each micro-batch publishes only the keys it changed to a keyed result
table, under the batch id, so readers always see the latest value per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpulse.functions.flights import endpoints
from airpulse.operators.delays import MONTHLY_AIRLINE_KEYS, mean_delay, monthly_airline_delay
from airpulse.sinks.result_table import PUBLISH_ID, SNAPSHOT_ID, KeyedResultTable, SnapshotTable, declare_columns
from airpulse.sources.wire import decode_messages
from airpulse.streaming import runner


def airport_counts(decoded: DataFrame) -> DataFrame:
    """Flights in plus out per airport; a null code is not counted."""
    ends = endpoints(decoded.select("origin", "dest")).filter(F.col("airport").isNotNull())
    return ends.groupBy("airport").agg(F.count(F.lit(1)).alias("n_flights"))


def airline_means(decoded: DataFrame) -> DataFrame:
    return mean_delay(decoded, ["airline_id", "carrier"], "arr_delay", "zero")


def weekday_means(decoded: DataFrame) -> DataFrame:
    """Only the 14-field layout carries a weekday."""
    return mean_delay(decoded.filter(F.col("layout") == "wire"), ["weekday"], "arr_delay", "zero")


def origin_carrier_means(decoded: DataFrame) -> DataFrame:
    return mean_delay(decoded, ["origin", "carrier", "airline_id"], "dep_delay", "zero")


def origin_dest_means(decoded: DataFrame) -> DataFrame:
    return mean_delay(decoded, ["origin", "dest"], "dep_delay", "zero")


def route_airline_means(decoded: DataFrame) -> DataFrame:
    return mean_delay(decoded, ["origin", "dest", "airline_id", "carrier"], "arr_delay", "zero")


def route_means(decoded: DataFrame, metric: str = "arr_delay") -> DataFrame:
    if metric not in ("arr_delay", "dep_delay"):
        raise ValueError("metric must be arr_delay or dep_delay")
    return mean_delay(decoded, ["origin", "dest"], metric, "zero")


def monthly_airline_means(decoded: DataFrame) -> DataFrame:
    """Messages and mean arrival delay by month and airline, missing delays skipped. Only the
    14-field layout carries a month."""
    return monthly_airline_delay(decoded.filter(F.col("layout") == "wire"))


# Name -> (result key, aggregate, output columns).
RUNNING: dict[str, tuple[list[str], Callable[[DataFrame], DataFrame], list[str]]] = {
    "airport_traffic": (["airport"], airport_counts, ["airport", "n_flights"]),
    "airline_delay": (["airline_id", "carrier"], airline_means,
                      ["airline_id", "carrier", "avg_delay", "n_flights"]),
    "weekday_delay": (["weekday"], weekday_means, ["weekday", "avg_delay", "n_flights"]),
    "origin_carrier_delay": (["origin", "carrier", "airline_id"], origin_carrier_means,
                             ["origin", "carrier", "airline_id", "avg_delay", "n_flights"]),
    "origin_dest_delay": (["origin", "dest"], origin_dest_means,
                          ["origin", "dest", "avg_delay", "n_flights"]),
    "route_airline_delay": (["origin", "dest", "airline_id", "carrier"], route_airline_means,
                            ["origin", "dest", "airline_id", "carrier", "avg_delay",
                             "n_flights"]),
    "route_delay": (["origin", "dest"], route_means, ["origin", "dest", "avg_delay", "n_flights"]),
    "monthly_airline_delay": (MONTHLY_AIRLINE_KEYS, monthly_airline_means,
                              [*MONTHLY_AIRLINE_KEYS, "avg_delay", "n_flights"]),
}


def running_aggregate(messages: DataFrame, name: str) -> DataFrame:
    """The named running aggregate over raw messages (``msg_id``, ``line``)."""
    _, aggregate, columns = RUNNING[name]
    return aggregate(decode_messages(messages)).select(*columns)


def publish_running(spark: SparkSession, messages: DataFrame, name: str, result_path: str,
                    checkpoint: str, trigger: str = runner.DRAIN,
        state_partitions: int | None = None) -> StreamingQuery:
    """Start the named running aggregate; each micro-batch publishes the keys it
    changed to the keyed table at ``result_path``."""
    keys, _, _ = RUNNING[name]
    table = KeyedResultTable(spark, result_path, keys)
    running = running_aggregate(messages, name)
    declare_columns(spark, result_path, PUBLISH_ID, running.schema)
    return runner.start(running, table.publish_batch, checkpoint, "update",
                        trigger, state_partitions=state_partitions)


def leaderboard(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k (airline_id, carrier) groups with the lowest running mean arrival
    delay. On a stream this runs in ``complete`` mode: all groups stay in
    state and each micro-batch emits the recomputed top k."""
    means = airline_means(decode_messages(messages))
    return means.orderBy("avg_delay", "airline_id", "carrier").limit(k)


def with_rank(top: DataFrame) -> DataFrame:
    """Number the (at most k) leaderboard rows 1..k."""
    w = Window.orderBy("avg_delay", "airline_id", "carrier")
    return top.select(F.row_number().over(w).alias("rank"), "airline_id", "carrier",
                      "avg_delay", "n_flights")


def publish_leaderboard(spark: SparkSession, messages: DataFrame, result_path: str,
                        checkpoint: str, k: int = 10, trigger: str = runner.DRAIN,
        state_partitions: int | None = None
                        ) -> StreamingQuery:
    """Replace the published leaderboard after each micro-batch."""
    table = SnapshotTable(spark, result_path)
    no_rows = spark.createDataFrame([], leaderboard(messages, k).schema)
    declare_columns(spark, result_path, SNAPSHOT_ID, with_rank(no_rows).schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.publish(with_rank(batch), batch_id)

    return runner.start(leaderboard(messages, k), on_batch, checkpoint, "complete", trigger,
                        state_partitions=state_partitions)


def _means_sql(keys: str, metric: str, where: str = "") -> str:
    return (f"SELECT {keys}, AVG(COALESCE({metric}, 0.0)) AS avg_delay, COUNT(*) AS n_flights "
            f"FROM decoded {where} GROUP BY {keys}")


# Batch statements of the drained streams, over a ``decoded`` view of valid messages.
RUNNING_SQL = {
    "airport_traffic": "SELECT airport, COUNT(*) AS n_flights FROM (SELECT origin AS airport "
                       "FROM decoded UNION ALL SELECT dest FROM decoded) e "
                       "WHERE airport IS NOT NULL GROUP BY airport",
    "airline_delay": _means_sql("airline_id, carrier", "arr_delay"),
    "weekday_delay": _means_sql("weekday", "arr_delay", "WHERE layout = 'wire'"),
    "origin_carrier_delay": _means_sql("origin, carrier, airline_id", "dep_delay"),
    "origin_dest_delay": _means_sql("origin, dest", "dep_delay"),
    "route_airline_delay": _means_sql("origin, dest, airline_id, carrier", "arr_delay"),
    "route_delay": _means_sql("origin, dest", "arr_delay"),
    "monthly_airline_delay": "SELECT year, month, airline_id, carrier, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights "
                             "FROM decoded WHERE layout = 'wire' GROUP BY year, month, airline_id, carrier",
}

LEADERBOARD_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_delay, airline_id, carrier) AS INTEGER) AS rank,
       airline_id, carrier, avg_delay, n_flights
FROM ({means}) m ORDER BY rank LIMIT 10
""".format(means=_means_sql("airline_id, carrier", "arr_delay"))


def with_decoded(sql: str) -> str:
    """``sql`` preceded by a ``decoded`` view of the valid rows of ``wire_messages``."""
    from airpulse.sources.wire import DECODE_WIRE_SQL
    return f"WITH decoded AS ({DECODE_WIRE_SQL}) {sql}"
