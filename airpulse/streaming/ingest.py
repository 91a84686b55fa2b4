"""Landing the flight message stream as a typed table.

Each micro-batch is decoded; valid messages are appended to the flight table
and invalid ones, with their offset, text and reason, to a quarantine table. Both writes go to the micro-batch's own partition, so after a restart
a replayed batch replaces its partition: nothing is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpulse.schemas import DECODED_WIRE_COLUMNS
from airpulse.sinks.result_table import BATCH_ID, declare_columns, read_batches, write_batch
from airpulse.sources.wire import classify_messages
from airpulse.streaming import runner


def publish_ingest(spark: SparkSession, messages: DataFrame, flights_path: str,
                   quarantine_path: str, checkpoint: str, trigger: str = runner.DRAIN,
        state_partitions: int | None = None
                   ) -> StreamingQuery:
    """Append decoded messages to ``flights_path`` and rejects to ``quarantine_path``."""
    classified = classify_messages(messages)

    def flights(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("reject_reason").isNull()).select(*[n for n, _ in DECODED_WIRE_COLUMNS])

    def rejects(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("reject_reason").isNotNull()).select("msg_id", "line", "reject_reason")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Two writes over the micro-batch's own input; decoding is a cheap
        # projection, so it is repeated rather than cached.
        write_batch(flights(batch), flights_path, batch_id)
        write_batch(rejects(batch), quarantine_path, batch_id)

    declare_columns(spark, flights_path, BATCH_ID, flights(classified).schema)
    declare_columns(spark, quarantine_path, BATCH_ID, rejects(classified).schema)

    return runner.start(classified, on_batch, checkpoint, "append", trigger,
                        state_partitions=state_partitions)


def ingested(spark: SparkSession, flights_path: str) -> DataFrame:
    """The decoded flights landed so far, one row per valid message."""
    return read_batches(spark, flights_path).select(*[n for n, _ in DECODED_WIRE_COLUMNS])
