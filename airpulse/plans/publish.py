"""Publishing a job's answer to a keyed result table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airpulse.session import work_dir
from airpulse.sinks.result_table import KeyedResultTable


def publish(spark: SparkSession, rows: DataFrame, keys: Sequence[str], name: str,
            publish_to: str | None = None) -> DataFrame:
    """Publish ``rows`` keyed by ``keys`` and return the rows of this publish.

    ``publish_to`` names the result table; by default a fresh folder under the
    session's checkpoint folder is used."""
    path = publish_to or work_dir(spark, name)
    table = KeyedResultTable(spark, path, keys)
    written = table.publish(rows)
    if written not in table.publish_ids():
        return spark.createDataFrame([], rows.schema)
    return table.read_publish(written).select(*rows.columns)
