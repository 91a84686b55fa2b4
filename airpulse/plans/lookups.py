"""Answering tables of requests against the delay results in one job each.

A request table is reduced to its distinct keys and semi-joined to the
flights before they are aggregated, so only flights of requested origins or
routes are. Spark broadcasts the request side if it measures it as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.operators import delays
from airpulse.operators.ranking import top_k_per_group


def requested_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct origins of requests that name no destination."""
    reqs = tables.read_table(spark, data_dir, "route_requests")
    return reqs.filter(F.col("dest").isNull()).select("origin").distinct()


def requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed (origin, dest) of requests that name a destination."""
    reqs = tables.read_table(spark, data_dir, "route_requests")
    return reqs.filter(F.col("dest").isNotNull()).select("origin", "dest").distinct()


def lookup_origin_carriers(results: DataFrame, origins: DataFrame, k: int = 10) -> DataFrame:
    """The k best (carrier, airline_id) of each requested origin by mean departure delay."""
    wanted = results.join(origins.select("origin"), ["origin"], "left_semi")
    best = top_k_per_group(wanted, ["origin"], ["avg_delay", "carrier", "airline_id"], k)
    return best.select("origin", "rank", "carrier", "airline_id", "avg_delay")


def lookup_origin_dests(results: DataFrame, origins: DataFrame, k: int = 10) -> DataFrame:
    wanted = results.join(origins.select("origin"), ["origin"], "left_semi")
    best = top_k_per_group(wanted, ["origin"], ["avg_delay", "dest"], k)
    return best.select("origin", "rank", "dest", "avg_delay")


def lookup_route_airlines(results: DataFrame, routes: DataFrame, k: int = 10) -> DataFrame:
    wanted = results.join(routes.select("origin", "dest"), ["origin", "dest"], "left_semi")
    best = top_k_per_group(wanted, ["origin", "dest"], ["avg_delay", "airline_id"], k)
    return best.select("origin", "dest", "rank", "airline_id", "avg_delay")


def lookup_route_delay(results: DataFrame, routes: DataFrame) -> DataFrame:
    wanted = results.join(routes.select("origin", "dest"), ["origin", "dest"], "left_semi")
    return wanted.select("origin", "dest", "avg_delay", "n_flights")


def origin_carriers_for_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each requested origin's k carriers with the lowest mean departure delay."""
    wanted = requested_origins(spark, data_dir)
    results = delays.origin_carrier_delay(tables.flights(spark, data_dir).join(wanted, ["origin"], "left_semi"))
    return lookup_origin_carriers(results, wanted, k)


def origin_dests_for_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each requested origin's k destinations with the lowest mean departure delay."""
    wanted = requested_origins(spark, data_dir)
    results = delays.origin_dest_delay(tables.flights(spark, data_dir).join(wanted, ["origin"], "left_semi"))
    return lookup_origin_dests(results, wanted, k)


def route_airlines_for_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each requested route's k airlines with the lowest mean arrival delay."""
    wanted = requested_routes(spark, data_dir)
    results = delays.route_airline_delay(tables.flights(spark, data_dir).join(wanted, ["origin", "dest"], "left_semi"))
    return lookup_route_airlines(results, wanted, k)


def route_delay_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested route's mean arrival delay and flight count."""
    wanted = requested_routes(spark, data_dir)
    results = delays.route_delay(tables.flights(spark, data_dir).join(wanted, ["origin", "dest"], "left_semi"))
    return lookup_route_delay(results, wanted)


_COMPLETED = ("cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL "
              "AND arr_delay_minutes IS NOT NULL")

LOOKUP_ORIGIN_CARRIERS_SQL = f"""
SELECT origin, rank, carrier, airline_id, avg_delay FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY avg_delay, carrier, airline_id)
                 AS INTEGER) AS rank
  FROM (SELECT origin, carrier, airline_id, AVG(dep_delay) AS avg_delay FROM ontime
        WHERE {_COMPLETED} AND dep_delay IS NOT NULL
          AND origin IN (SELECT origin FROM route_requests WHERE dest IS NULL)
        GROUP BY origin, carrier, airline_id) a) b
WHERE rank <= 10
"""

LOOKUP_ORIGIN_DESTS_SQL = f"""
SELECT origin, rank, dest, avg_delay FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY avg_delay, dest) AS INTEGER)
              AS rank
  FROM (SELECT origin, dest, AVG(dep_delay) AS avg_delay FROM ontime
        WHERE {_COMPLETED} AND dep_delay IS NOT NULL
          AND origin IN (SELECT origin FROM route_requests WHERE dest IS NULL)
        GROUP BY origin, dest) a) b
WHERE rank <= 10
"""

LOOKUP_ROUTE_AIRLINES_SQL = f"""
SELECT origin, dest, rank, airline_id, avg_delay FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin, dest ORDER BY avg_delay, airline_id)
                 AS INTEGER) AS rank
  FROM (SELECT origin, dest, airline_id, AVG(arr_delay) AS avg_delay FROM ontime
        WHERE {_COMPLETED} AND arr_delay IS NOT NULL
          AND (origin, dest) IN (SELECT (origin, dest) FROM route_requests
                                 WHERE dest IS NOT NULL)
        GROUP BY origin, dest, airline_id) a) b
WHERE rank <= 10
"""

LOOKUP_ROUTE_DELAY_SQL = f"""
SELECT origin, dest, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights FROM ontime
WHERE {_COMPLETED} AND arr_delay IS NOT NULL
  AND (origin, dest) IN (SELECT (origin, dest) FROM route_requests WHERE dest IS NOT NULL)
GROUP BY origin, dest
"""
