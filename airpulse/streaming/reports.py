"""Flight reports that may be delivered more than once, stored once each.

Two messages with the same text are two deliveries of one report. The stream's state holds,
for each report, the messages that carried it, by partition and offset. A message that is read
again, whether after a restart or because its file landed twice, is known and not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpulse.sinks.result_table import PUBLISH_ID, KeyedResultTable, declare_columns
from airpulse.sources.wire import classify_messages, decode_with_lines
from airpulse.streaming import runner

REPORT_FIELDS = ["flight_date", "airline_id", "carrier", "flight_num", "origin", "dest",
                 "crs_dep_time", "dep_delay", "crs_arr_time", "arr_delay"]


def delivered_reports(messages: DataFrame) -> DataFrame:
    """``(line, n_deliveries)`` for each different valid flight line of ``messages`` (msg_id, line)."""
    lines = decode_with_lines(messages).filter(F.col("layout") == "wire")
    return (lines.groupBy(F.col("stripped_line").alias("line"))
                 .agg(F.size(F.collect_set("msg_id")).cast("long").alias("n_deliveries")))


def publish_reports(spark: SparkSession, messages: DataFrame, result_path: str, checkpoint: str,
                    trigger: str = runner.DRAIN, state_partitions: int | None = None) -> StreamingQuery:
    """Publish each new report, typed, and each new count of deliveries to a table keyed by line."""
    table = KeyedResultTable(spark, result_path, ["line"])

    def typed(delivered: DataFrame) -> DataFrame:
        return classify_messages(delivered).select("line", *REPORT_FIELDS, "n_deliveries")

    delivered = delivered_reports(messages)
    declare_columns(spark, result_path, PUBLISH_ID, typed(delivered).schema)
    return runner.start(delivered, lambda batch, batch_id: table.publish_batch(typed(batch), batch_id), checkpoint, "update", trigger,
                        state_partitions=state_partitions)
