"""Batch jobs over the table of flight messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse import tables
from airpulse.sources.wire import WIRE_LINES_DECODE_SQL, decode_messages


def wire_lines_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid flight message, typed, one row per message."""
    return decode_messages(tables.read_table(spark, data_dir, "wire_messages", per_row_work=True)
                           .select("msg_id", "line"))


__all__ = ["wire_lines_decode", "WIRE_LINES_DECODE_SQL"]
