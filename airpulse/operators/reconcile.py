"""Comparing what two sources say about the same flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.operators.delays import MONTHLY_AIRLINE_KEYS, monthly_airline_delay


def compare_with_stream(archived: DataFrame, streamed: DataFrame) -> DataFrame:
    """One row per month and airline found in the archived flights or in the stream's published
    ``monthly_airline_delay`` table, with both counts and means side by side.

    Null keys are equal to each other. Both sides are small aggregates by then; stacked and
    grouped once more, they meet as a full outer join would have them."""
    def side(means: DataFrame, own: str, other: str) -> DataFrame:
        return means.select(*MONTHLY_AIRLINE_KEYS, F.col("n_flights").alias(f"n_{own}"), F.lit(0).alias(f"n_{other}"),
                            F.col("avg_delay").alias(f"avg_{own}"), F.lit(None).cast("double").alias(f"avg_{other}"))

    both = side(monthly_airline_delay(archived), "archive", "stream").unionByName(side(streamed, "stream", "archive"))
    found = both.groupBy(*MONTHLY_AIRLINE_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("n_archive", "n_stream")], *[F.max(c).alias(c) for c in ("avg_archive", "avg_stream")])
    return found.select(*MONTHLY_AIRLINE_KEYS, "n_archive", "n_stream",
                        (F.col("n_archive") - F.col("n_stream")).alias("n_missing"), "avg_archive", "avg_stream")
