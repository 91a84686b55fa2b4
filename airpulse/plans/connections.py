"""Which airports are connected, and by how many flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse import tables
from airpulse.functions.flights import completed_flights
from airpulse.operators import connections as network
from airpulse.session import work_dir


def airport_connections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The fewest flights from every airport to every other that can be reached at all."""
    path = f"{out or work_dir(spark, 'airport_connections')}/legs"
    return network.fewest_legs(network.flown_routes(tables.flights(spark, data_dir)), path)


AIRPORT_CONNECTIONS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT origin, dest FROM ontime
  WHERE cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL AND arr_delay_minutes IS NOT NULL
    AND origin <> dest
), reached(origin, dest, n_legs) USING KEY (origin, dest) AS (
  SELECT origin, dest, 1 FROM links
  UNION
  SELECT r.origin, l.dest, MIN(r.n_legs) + 1 FROM reached r JOIN links l ON r.dest = l.origin
  WHERE r.origin <> l.dest AND NOT EXISTS (
    SELECT 1 FROM recurring.reached k WHERE k.origin = r.origin AND k.dest = l.dest)
  GROUP BY r.origin, l.dest
)
SELECT origin, dest, n_legs FROM reached
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every airport, the connections between two completed flights and those missed because of delays."""
    return network.missed_connections(completed_flights(tables.flights(spark, data_dir)))


MISSED_CONNECTIONS_SQL = """
WITH timed AS (
  SELECT origin, dest, dep_delay, arr_delay,
         date_diff('day', DATE '1970-01-01', flight_date) * 1440 + CAST(crs_dep_time[1:2] AS INT) * 60
           + CAST(crs_dep_time[3:4] AS INT) AS leaves,
         date_diff('day', DATE '1970-01-01', flight_date) * 1440 + CAST(crs_arr_time[1:2] AS INT) * 60
           + CAST(crs_arr_time[3:4] AS INT) + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS lands
  FROM (SELECT * FROM ontime
        WHERE regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
          AND regexp_full_match(crs_arr_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')) valid
  WHERE cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL AND arr_delay_minutes IS NOT NULL
    AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT a.dest AS airport, COUNT(*) AS n_connections,
       COUNT(*) FILTER (WHERE b.leaves + b.dep_delay < a.lands + a.arr_delay + 30) AS n_missed,
       n_missed / n_connections AS missed_share
FROM timed a JOIN timed b ON a.dest = b.origin AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180
GROUP BY a.dest
"""


def earliest_arrivals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """For every route asked for and every date, the earliest possible landing and the flights it takes."""
    return network.earliest_arrivals(completed_flights(tables.flights(spark, data_dir)),
                                     tables.read_table(spark, data_dir, "route_requests"),
                                     f"{out or work_dir(spark, 'earliest_arrivals')}/steps")


EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE valid AS (
  SELECT * FROM ontime
  WHERE regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
    AND regexp_full_match(crs_arr_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
    AND cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL AND arr_delay_minutes IS NOT NULL
), timed AS (
  SELECT DISTINCT flight_date, origin, dest,
         CAST(crs_dep_time[1:2] AS INT) * 60 + CAST(crs_dep_time[3:4] AS INT) AS leaves,
         CAST(crs_arr_time[1:2] AS INT) * 60 + CAST(crs_arr_time[3:4] AS INT)
           + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS lands
  FROM valid
), asked AS (
  SELECT DISTINCT origin, dest FROM route_requests WHERE origin <> dest
), trips(origin, flight_date, airport, lands, n_flights) AS (
  SELECT origin, flight_date, dest, lands, 1 FROM timed WHERE origin IN (SELECT origin FROM asked)
  UNION
  SELECT p.origin, p.flight_date, t.dest, t.lands, p.n_flights + 1
  FROM trips p JOIN timed t ON t.flight_date = p.flight_date AND t.origin = p.airport AND t.leaves >= p.lands + 30
)
SELECT a.origin, a.dest, t.flight_date, t.lands AS arrival_minute, t.n_flights
FROM trips t JOIN asked a ON a.origin = t.origin AND a.dest = t.airport
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.origin, a.dest, t.flight_date ORDER BY t.lands, t.n_flights) = 1
"""
