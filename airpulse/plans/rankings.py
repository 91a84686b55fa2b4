"""Traffic and delay rankings: busiest airports, best airlines, weekdays,
and the per-origin and per-route delay tables with their top-k.

Each job takes the session and a data folder holding ``ontime`` and returns
a DataFrame. Jobs that publish write to a keyed result table first and
return what a reader of that table sees. The SQL constants state the same
answers over the same tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.functions.flights import day_name
from airpulse.operators import delays
from airpulse.operators.ranking import top_k, top_k_per_group
from airpulse.plans.publish import publish


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights in plus out of every airport, every row counted at both ends."""
    return delays.airport_traffic(tables.flights(spark, data_dir))


def busiest_airports(spark: SparkSession, data_dir: str, k: int = 10,
                     publish_to: str | None = None) -> DataFrame:
    """The k busiest airports by flights in plus out, published keyed by airport."""
    traffic = delays.airport_traffic(tables.flights(spark, data_dir))
    best = top_k(traffic, [F.desc("n_flights"), F.asc("airport")], k)
    rows = best.select("rank", "airport", "n_flights")
    return publish(spark, rows, ["airport"], "busiest_airports", publish_to).orderBy("rank")


def airline_delay(spark: SparkSession, data_dir: str, missing: str = "skip") -> DataFrame:
    """Mean arrival delay and count per airline under a missing-delay policy."""
    return delays.airline_delay(tables.flights(spark, data_dir), missing)


def lowest_delay_airlines(spark: SparkSession, data_dir: str, k: int = 10,
                          publish_to: str | None = None) -> DataFrame:
    """The k airlines with the lowest mean arrival delay, published keyed by airline."""
    means = delays.airline_delay(tables.flights(spark, data_dir), "skip")
    best = top_k(means, ["avg_delay", "airline_id"], k)
    rows = best.select("rank", "airline_id", "avg_delay", "n_flights")
    return publish(spark, rows, ["airline_id"], "lowest_delay_airlines",
                   publish_to).orderBy("rank")


def weekday_delay_ranking(spark: SparkSession, data_dir: str,
                          publish_to: str | None = None) -> DataFrame:
    """All weekdays ranked by mean arrival delay, with day names, published keyed by weekday."""
    means = delays.weekday_delay(tables.flights(spark, data_dir), "skip")
    ranked = means.withColumn("rank", F.row_number().over(Window.orderBy("avg_delay", "weekday")))
    rows = ranked.select("rank", "weekday", day_name().alias("day_name"), "avg_delay",
                         "n_flights")
    return publish(spark, rows, ["weekday"], "weekday_delay_ranking", publish_to).orderBy("rank")


def airline_delay_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's mean arrival delay under skip, completed and zero, side by side."""
    return delays.delay_by_policy(tables.flights(spark, data_dir), ["airline_id"])


def origin_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per (origin, carrier, airline_id) over completed flights."""
    return delays.origin_carrier_delay(tables.flights(spark, data_dir))


def origin_best_carriers(spark: SparkSession, data_dir: str, k: int = 10,
                         publish_to: str | None = None) -> DataFrame:
    """Per origin, its k carriers with the lowest mean departure delay."""
    means = delays.origin_carrier_delay(tables.flights(spark, data_dir))
    best = top_k_per_group(means, ["origin"], ["avg_delay", "carrier", "airline_id"], k)
    rows = best.select("origin", "rank", "carrier", "airline_id", "avg_delay", "n_flights")
    return publish(spark, rows, ["origin", "carrier", "airline_id"], "origin_best_carriers",
                   publish_to)


def origin_dest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per directed (origin, dest) over completed flights."""
    return delays.origin_dest_delay(tables.flights(spark, data_dir))


def origin_best_dests(spark: SparkSession, data_dir: str, k: int = 10,
                      publish_to: str | None = None) -> DataFrame:
    """Per origin, its k destinations with the lowest mean departure delay."""
    means = delays.origin_dest_delay(tables.flights(spark, data_dir))
    best = top_k_per_group(means, ["origin"], ["avg_delay", "dest"], k)
    rows = best.select("origin", "rank", "dest", "avg_delay", "n_flights")
    return publish(spark, rows, ["origin", "dest"], "origin_best_dests", publish_to)


def route_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per (origin, dest, airline_id) over completed flights."""
    return delays.route_airline_delay(tables.flights(spark, data_dir))


def route_best_airlines(spark: SparkSession, data_dir: str, k: int = 10,
                        publish_to: str | None = None) -> DataFrame:
    """Per directed route, its k airlines with the lowest mean arrival delay."""
    means = delays.route_airline_delay(tables.flights(spark, data_dir))
    best = top_k_per_group(means, ["origin", "dest"], ["avg_delay", "airline_id"], k)
    rows = best.select("origin", "dest", "rank", "airline_id", "avg_delay", "n_flights")
    return publish(spark, rows, ["origin", "dest", "airline_id"], "route_best_airlines",
                   publish_to)


def route_mean_delay(spark: SparkSession, data_dir: str, metric: str = "arr_delay",
                     publish_to: str | None = None) -> DataFrame:
    """Mean delay per directed route over completed flights, published keyed by route."""
    rows = delays.route_delay(tables.flights(spark, data_dir), metric)
    return publish(spark, rows.select("origin", "dest", "avg_delay", "n_flights"),
                   ["origin", "dest"], "route_mean_delay", publish_to)


# Rows kept by the completed-flight rule, as SQL.
_COMPLETED = ("cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL "
              "AND arr_delay_minutes IS NOT NULL")

AIRPORT_TRAFFIC_SQL = """
SELECT airport, COUNT(*) AS n_flights
FROM (SELECT origin AS airport FROM ontime UNION ALL SELECT dest AS airport FROM ontime)
GROUP BY airport
"""

BUSIEST_AIRPORTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_flights DESC, airport) AS INTEGER) AS rank,
       airport, n_flights
FROM ({AIRPORT_TRAFFIC_SQL}) t
ORDER BY rank LIMIT 10
"""

AIRLINE_DELAY_SQL = """
SELECT airline_id, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights
FROM ontime WHERE arr_delay IS NOT NULL
GROUP BY airline_id
"""

LOWEST_DELAY_AIRLINES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_delay, airline_id) AS INTEGER) AS rank,
       airline_id, avg_delay, n_flights
FROM ({AIRLINE_DELAY_SQL}) t
ORDER BY rank LIMIT 10
"""

WEEKDAY_DELAY_RANKING_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_delay, weekday) AS INTEGER) AS rank, weekday,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday]
         AS day_name,
       avg_delay, n_flights
FROM (SELECT weekday, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights
      FROM ontime WHERE arr_delay IS NOT NULL GROUP BY weekday) t
"""

AIRLINE_DELAY_BY_POLICY_SQL = f"""
SELECT airline_id,
       AVG(arr_delay) FILTER (WHERE arr_delay IS NOT NULL) AS avg_skip,
       COUNT(*) FILTER (WHERE arr_delay IS NOT NULL) AS n_skip,
       AVG(arr_delay) FILTER (WHERE {_COMPLETED} AND arr_delay IS NOT NULL) AS avg_completed,
       COUNT(*) FILTER (WHERE {_COMPLETED} AND arr_delay IS NOT NULL) AS n_completed,
       AVG(COALESCE(arr_delay, 0.0)) AS avg_zero,
       COUNT(*) AS n_zero
FROM ontime GROUP BY airline_id
"""

ORIGIN_CARRIER_DELAY_SQL = f"""
SELECT origin, carrier, airline_id, AVG(dep_delay) AS avg_delay, COUNT(*) AS n_flights
FROM ontime WHERE {_COMPLETED} AND dep_delay IS NOT NULL
GROUP BY origin, carrier, airline_id
"""

ORIGIN_BEST_CARRIERS_SQL = f"""
SELECT origin, rank, carrier, airline_id, avg_delay, n_flights FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin
                                    ORDER BY avg_delay, carrier, airline_id) AS INTEGER) AS rank
  FROM ({ORIGIN_CARRIER_DELAY_SQL}) a) b
WHERE rank <= 10
"""

ORIGIN_DEST_DELAY_SQL = f"""
SELECT origin, dest, AVG(dep_delay) AS avg_delay, COUNT(*) AS n_flights
FROM ontime WHERE {_COMPLETED} AND dep_delay IS NOT NULL
GROUP BY origin, dest
"""

ORIGIN_BEST_DESTS_SQL = f"""
SELECT origin, rank, dest, avg_delay, n_flights FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY avg_delay, dest)
                 AS INTEGER) AS rank
  FROM ({ORIGIN_DEST_DELAY_SQL}) a) b
WHERE rank <= 10
"""

ROUTE_AIRLINE_DELAY_SQL = f"""
SELECT origin, dest, airline_id, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights
FROM ontime WHERE {_COMPLETED} AND arr_delay IS NOT NULL
GROUP BY origin, dest, airline_id
"""

ROUTE_BEST_AIRLINES_SQL = f"""
SELECT origin, dest, rank, airline_id, avg_delay, n_flights FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY origin, dest ORDER BY avg_delay, airline_id)
                 AS INTEGER) AS rank
  FROM ({ROUTE_AIRLINE_DELAY_SQL}) a) b
WHERE rank <= 10
"""

ROUTE_MEAN_DELAY_SQL = f"""
SELECT origin, dest, AVG(arr_delay) AS avg_delay, COUNT(*) AS n_flights
FROM ontime WHERE {_COMPLETED} AND arr_delay IS NOT NULL
GROUP BY origin, dest
"""
