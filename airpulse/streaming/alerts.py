"""Airports whose departures run far later on a day than in the four weeks before.

The stream keeps one running total per airport and day. After each micro-batch the days
it changed, and the 28 days after each, are judged again and published, so a late message
corrects every day that it bears on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpulse.sinks.result_table import PUBLISH_ID, KeyedResultTable, declare_columns
from airpulse.sources.wire import decode_messages
from airpulse.streaming import runner

KEYS = ["airport", "flight_date"]
DAYS_BEFORE = 28
#: Minutes above the usual delay that raise an alert, and how far rounding may miss them.
ALERT_MINUTES, ROUNDING = 15, 1e-6


def departure_days(messages: DataFrame) -> DataFrame:
    """Flights and their summed departure delay per origin and day, an empty delay counting as 0.
    Only the 14-field layout carries a date."""
    left = decode_messages(messages).filter((F.col("layout") == "wire") & F.col("origin").isNotNull())
    return left.groupBy(F.col("origin").alias("airport"), "flight_date").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum(F.coalesce("dep_delay", F.lit(0.0))).alias("total_delay"))


def judge_days(days: DataFrame) -> DataFrame:
    """Mean delay of each day, of all flights of the 28 days before it, and whether that calls for an alert.
    A window holds one airport's days, so it grows with the calendar and not with the flights."""
    day = F.datediff("flight_date", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("airport").orderBy(day).rangeBetween(-DAYS_BEFORE, -1)
    judged = days.select(*KEYS, "n_flights", (F.col("total_delay") / F.col("n_flights")).alias("avg_delay"),
                         (F.sum("total_delay").over(before) / F.sum("n_flights").over(before)).alias("usual_delay"))
    late = F.col("avg_delay") - F.col("usual_delay") >= ALERT_MINUTES - ROUNDING
    return judged.withColumn("alert", F.coalesce(late, F.lit(False)))


def judge_changed(days: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``judge_days`` that the ``changed`` days bear on."""
    last = F.date_add("flight_date", DAYS_BEFORE)
    touched = changed.select("airport", F.explode(F.sequence("flight_date", last)).alias("flight_date")).distinct()
    airports = days.join(changed.select("airport").distinct(), "airport", "left_semi")
    return judge_days(airports).join(touched, KEYS, "left_semi")


def publish_alerts(spark: SparkSession, messages: DataFrame, result_path: str, checkpoint: str,
                   trigger: str = runner.DRAIN, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the judged days current in the keyed table ``<result_path>/alerts``; the totals
    per day are kept in ``<result_path>/days``."""
    days_table = KeyedResultTable(spark, f"{result_path}/days", KEYS)
    alerts_table = KeyedResultTable(spark, f"{result_path}/alerts", KEYS)
    running = departure_days(messages)
    declare_columns(spark, days_table.path, PUBLISH_ID, running.schema)
    declare_columns(spark, alerts_table.path, PUBLISH_ID, judge_days(spark.createDataFrame([], running.schema)).schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days_table.publish_batch(batch, batch_id)
        if batch_id in days_table.publish_ids():
            alerts_table.publish_batch(judge_changed(days_table.read(), days_table.read_publish(batch_id)), batch_id)

    return runner.start(running, on_batch, checkpoint, "update", trigger, state_partitions=state_partitions)
