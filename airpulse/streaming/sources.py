"""Streaming sources of flight messages.

A message has an offset (``msg_id``) and a text ``line``. Messages come from
a Kafka topic (offset and value) or from files landing in a folder (Parquet
or JSON with ``msg_id`` and ``line`` columns). File sources are rate-limited
with ``maxFilesPerTrigger`` so one micro-batch never swallows a whole backlog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.schemas import MESSAGE_SCHEMA


def file_messages(spark: SparkSession, folder: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from files landing in ``folder``: a streaming DataFrame with
    ``msg_id``, ``received_at``, ``file_name`` and ``line``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.format(fmt).load(folder)


def message_id(partition: Column, offset: Column) -> Column:
    """One number for a message of a topic with several partitions, as offsets repeat across them."""
    return F.shiftleft(partition.cast("long"), 48).bitwiseOR(offset.cast("long"))


def kafka_messages(spark: SparkSession, options: dict[str, str],
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of a Kafka topic; ``options`` carry the servers and topic.

    ``msg_id`` is made of the topic partition and the offset within it."""
    reader = spark.readStream.format("kafka").options(**options)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(message_id(F.col("partition"), F.col("offset")).alias("msg_id"),
                      F.col("timestamp").alias("received_at"),
                      F.col("topic").alias("file_name"),
                      F.col("value").cast("string").alias("line"))
