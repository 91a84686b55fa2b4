"""Mean delays and flight counts per key, and airport traffic.

Every aggregation here is a single ``groupBy`` whose partial aggregate runs
before the shuffle: each task reduces its rows to one (sum, count) per key,
so a hub airport or a dominant airline never becomes one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.flights import (
    MISSING_POLICIES,
    apply_policy,
    endpoints,
    policy_filter,
    policy_value,
)


def mean_delay(flights: DataFrame, keys: Sequence[str], metric: str = "arr_delay",
               missing: str = "skip") -> DataFrame:
    """``(keys..., avg_delay, n_flights)`` over the rows the missing-delay policy keeps.

    A group with no kept row produces no row. Repeated rows count each time.
    """
    kept = apply_policy(flights.select(*keys, *_policy_columns(metric, missing)), metric, missing)
    return kept.groupBy(*keys).agg(F.avg(metric).alias("avg_delay"),
                                   F.count(F.lit(1)).alias("n_flights"))


def _policy_columns(metric: str, missing: str) -> list[str]:
    cols = [metric]
    if missing == "completed":
        cols += ["cancelled", "diverted", "dep_del15", "arr_delay_minutes"]
    return list(dict.fromkeys(cols))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Flights in plus out per airport: every row counts at its origin and at its dest."""
    return (endpoints(flights.select("origin", "dest"))
            .groupBy("airport").agg(F.count(F.lit(1)).alias("n_flights")))


def airline_delay(flights: DataFrame, missing: str = "skip") -> DataFrame:
    """Mean arrival delay per airline id; carrier codes are not part of the key."""
    return mean_delay(flights, ["airline_id"], "arr_delay", missing)


def weekday_delay(flights: DataFrame, missing: str = "skip") -> DataFrame:
    return mean_delay(flights, ["weekday"], "arr_delay", missing)


def origin_carrier_delay(flights: DataFrame, missing: str = "completed") -> DataFrame:
    return mean_delay(flights, ["origin", "carrier", "airline_id"], "dep_delay", missing)


def origin_dest_delay(flights: DataFrame, missing: str = "completed") -> DataFrame:
    return mean_delay(flights, ["origin", "dest"], "dep_delay", missing)


def route_airline_delay(flights: DataFrame, missing: str = "completed") -> DataFrame:
    return mean_delay(flights, ["origin", "dest", "airline_id"], "arr_delay", missing)


def route_delay(flights: DataFrame, metric: str = "arr_delay",
                missing: str = "completed") -> DataFrame:
    if metric not in ("arr_delay", "dep_delay"):
        raise ValueError("metric must be arr_delay or dep_delay")
    return mean_delay(flights, ["origin", "dest"], metric, missing)


MONTHLY_AIRLINE_KEYS = ["year", "month", "airline_id", "carrier"]


def monthly_airline_delay(flights: DataFrame) -> DataFrame:
    """Flights by month and airline, all of them counted, with the mean of the arrival delays that are known."""
    return flights.groupBy(*MONTHLY_AIRLINE_KEYS).agg(
        F.avg("arr_delay").alias("avg_delay"), F.count(F.lit(1)).alias("n_flights"))


def delay_by_policy(flights: DataFrame, keys: Sequence[str],
                    metric: str = "arr_delay") -> DataFrame:
    """Mean and count of ``metric`` under each missing-delay policy, side by side,
    in one pass: ``avg_<policy>`` is null and ``n_<policy>`` 0 when a policy keeps
    no row of a group. Every group present in the input gets a row."""
    aggs = []
    for policy in MISSING_POLICIES:
        cond = policy_filter(metric, policy)
        value = policy_value(metric, policy)
        if cond is not None:
            value = F.when(cond, value)
            counted = F.count(F.when(cond, F.lit(1)))
        else:
            counted = F.count(F.lit(1))
        aggs += [F.avg(value).alias(f"avg_{policy}"), counted.alias(f"n_{policy}")]
    return flights.groupBy(*keys).agg(*aggs)


def passenger_delay(market: DataFrame, completed: DataFrame) -> DataFrame:
    """Minutes that late flights cost the passengers of each route.

    A month's passengers are taken to be as late as that month's completed flights on their route.
    ``covered_passengers`` are those of months with such a flight. Both tables are summed by month
    and route before they meet."""
    months = ["year", "month", "origin", "dest"]
    carried = market.filter(F.col("passengers").isNotNull()).groupBy(*months).agg(F.sum("passengers").alias("passengers"))
    late = completed.groupBy(*months).agg(F.avg("arr_delay_minutes").alias("minutes"))
    covered = F.when(F.col("minutes").isNotNull(), F.col("passengers")).otherwise(0)
    return carried.join(late, months, "left").groupBy("origin", "dest").agg(
        F.sum("passengers").alias("passengers"), F.sum(covered).alias("covered_passengers"),
        F.coalesce(F.sum(F.col("passengers") * F.col("minutes")), F.lit(0.0)).alias("passenger_minutes"))
