"""Narrow extracts cut from the flight table and the message form of flights.

The performance extract feeds the per-origin and per-route questions, the
legs extract the two-leg trip question; both are written as headerless
tab-separated text. Flights are rendered as the 14-field comma lines the
streaming jobs consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.functions.flights import completed, wire_line
from airpulse.schemas import LAYOUTS
from airpulse.session import work_dir
from airpulse.sinks.text import delimited_sink, lines_sink


def layout_columns(layout: str) -> list[str]:
    return [name for name, _ in LAYOUTS[layout]]


def flight_extract(flights: DataFrame, layout: str) -> DataFrame:
    """The columns of a named extract layout, in layout order."""
    return flights.select(*layout_columns(layout))


def performance_rows(flights: DataFrame) -> DataFrame:
    """Completed flights with the performance layout's columns."""
    return flight_extract(flights.filter(completed()), "performance")


def legs_rows(flights: DataFrame, year: int = 2008) -> DataFrame:
    """Completed flights of ``year`` with the legs layout's columns."""
    return flight_extract(flights.filter((F.col("year") == year) & completed()), "legs")


def performance_extract(spark: SparkSession, data_dir: str, out: str | None = None
                        ) -> DataFrame:
    """Cut the performance extract and write it as tab-separated text at ``out``."""
    rows = performance_rows(tables.flights(spark, data_dir))
    delimited_sink(rows, out or work_dir(spark, "performance_extract"), sep="\t")
    return rows


def legs_extract(spark: SparkSession, data_dir: str, year: int = 2008,
                 out: str | None = None) -> DataFrame:
    """Cut the legs extract of ``year`` and write it as tab-separated text at ``out``."""
    rows = legs_rows(tables.flights(spark, data_dir), year)
    delimited_sink(rows, out or work_dir(spark, "legs_extract"), sep="\t")
    return rows


def wire_lines(flights: DataFrame) -> DataFrame:
    """One 14-field comma line per flight, in a ``value`` column."""
    return flights.select(wire_line().alias("value"))


def wire_lines_publish(spark: SparkSession, data_dir: str, out: str | None = None,
                       fmt: str = "text", options: dict[str, str] | None = None
                       ) -> DataFrame:
    """Render every flight as a message line and write the lines as text files
    (or to a message topic with ``fmt="kafka"``). Lines written as text are read back
    from there rather than rendered again."""
    lines = wire_lines(tables.flights(spark, data_dir, per_row_work=True))
    path = out or work_dir(spark, "wire_lines")
    lines_sink(lines, path, fmt, options)
    return spark.read.text(path, lineSep="\n") if fmt == "text" and not options else lines


_COMPLETED = ("cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL "
              "AND arr_delay_minutes IS NOT NULL")

PERFORMANCE_EXTRACT_SQL = f"""
SELECT airline_id, carrier, flight_num, origin, dest, dep_delay, dep_del15, arr_delay, arr_del15
FROM ontime WHERE {_COMPLETED}
"""

LEGS_EXTRACT_SQL = f"""
SELECT flight_date, carrier, flight_num, origin, dest, crs_dep_time, arr_delay, cancelled,
       diverted
FROM ontime WHERE year = 2008 AND {_COMPLETED}
"""

WIRE_LINES_PUBLISH_SQL = """
SELECT concat_ws(',', COALESCE(CAST(year AS VARCHAR), ''), COALESCE(CAST(month AS VARCHAR), ''),
       COALESCE(CAST(day AS VARCHAR), ''), COALESCE(CAST(weekday AS VARCHAR), ''),
       COALESCE(strftime(flight_date, '%Y-%m-%d'), ''), COALESCE(airline_id, ''),
       COALESCE(carrier, ''), COALESCE(flight_num, ''), COALESCE(origin, ''),
       COALESCE(dest, ''), COALESCE(crs_dep_time, ''), COALESCE(printf('%.2f', dep_delay), ''),
       COALESCE(crs_arr_time, ''), COALESCE(printf('%.2f', arr_delay), '')) AS value
FROM ontime
"""
