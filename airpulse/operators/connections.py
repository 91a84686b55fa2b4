"""How many flights it takes to get from one airport to another.

A breadth-first search over all airports at once: each step joins the pairs found last
with the routes flown and keeps the pairs that are new. Steps are stored, one folder for
each number of flights, so a later step reads what is known instead of computing it again.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.flights import completed_flights


def flown_routes(flights: DataFrame) -> DataFrame:
    """The directed routes between different airports with a completed flight."""
    return completed_flights(flights).filter("origin <> dest").select("origin", "dest").distinct()


def fewest_legs(routes: DataFrame, path: str) -> DataFrame:
    """``(origin, dest, n_legs)`` for every ordered pair of different airports that a chain
    of ``routes`` (origin, dest) connects, however long; n_legs is the shortest such chain.

    Steps are stored under ``path``, which must not hold anything yet."""
    spark = routes.sparkSession

    def found(n_legs: int) -> DataFrame:
        return spark.read.schema("origin string, dest string").parquet(f"{path}/n_legs={n_legs}")

    def reached() -> DataFrame:
        return spark.read.schema("origin string, dest string, n_legs int").parquet(path)

    routes.select("origin", "dest").filter("origin <> dest").distinct().write.parquet(f"{path}/n_legs=1")
    onward = found(1).select(F.col("origin").alias("via"), F.col("dest").alias("next"))
    for n_legs in count(1):
        last = found(n_legs)
        if last.isEmpty():
            return reached()
        farther = (last.join(onward, F.col("dest") == F.col("via")).filter("origin <> next")
                       .select("origin", F.col("next").alias("dest")).distinct())
        farther.join(reached(), ["origin", "dest"], "left_anti").write.parquet(f"{path}/n_legs={n_legs + 1}")


#: Minutes from a landing within which the next flight of a connection is due to leave.
LEAST_CHANGE, MOST_CHANGE = 30, 180


def minute_of(date: str, clock: str) -> Column:
    """Minutes from 1970 to a day's HHMM time, up to 2400; null for other text."""
    valid = F.col(clock).rlike(r"^(([01]\d|2[0-3])[0-5]\d|2400)$")
    day = F.datediff(F.col(date), F.lit("1970-01-01").cast("date")).cast("long")
    return F.when(valid, day * 1440 + F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 3, 2).cast("int"))


def missed_connections(flights: DataFrame) -> DataFrame:
    """Connections at each airport, and how many of them delays would have broken.

    ``flights`` are completed. Flights of an airport that are due in the same minute and equally
    late are counted together before landings meet departures, and these meet only within
    blocks of time, so a hub's work in a block depends on its minutes and delays, not on its flights."""
    lands = minute_of("flight_date", "crs_arr_time") + F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    timed = flights.select("origin", "dest", "dep_delay", "arr_delay", lands.alias("lands"),
                           minute_of("flight_date", "crs_dep_time").alias("leaves")).dropna(
                               subset=["dep_delay", "arr_delay", "lands", "leaves"])
    landed = timed.groupBy(F.col("dest").alias("airport"), "lands", "arr_delay").agg(F.count("*").alias("n_landed"))
    left = timed.groupBy(F.col("origin").alias("airport"), "leaves", "dep_delay").agg(F.count("*").alias("n_left"))
    first, last = (F.floor((F.col("lands") + change) / MOST_CHANGE) for change in (LEAST_CHANGE, MOST_CHANGE))
    landed = landed.withColumn("block", F.explode(F.sequence(first, last)))
    pairs = landed.join(left.withColumn("block", F.floor(F.col("leaves") / MOST_CHANGE)), ["airport", "block"]).where(
        (F.col("leaves") - F.col("lands")).between(LEAST_CHANGE, MOST_CHANGE))
    n = F.col("n_landed") * F.col("n_left")
    missed = F.col("leaves") + F.col("dep_delay") < F.col("lands") + F.col("arr_delay") + LEAST_CHANGE
    counts = pairs.groupBy("airport").agg(F.sum(n).alias("n_connections"),
                                          F.sum(F.when(missed, n).otherwise(0)).alias("n_missed"))
    return counts.withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))


def day_timetables(flights: DataFrame) -> DataFrame:
    """``(flight_date, origin, dest, leaves, lands)``: when the flights of a route and day leave and land, in
    minutes from 1970. One entry is kept for each minute of departure, so a route has at most 1441 a day."""
    lands = minute_of("flight_date", "crs_arr_time") + F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    timed = flights.select("flight_date", "origin", "dest", minute_of("flight_date", "crs_dep_time").alias("leaves"),
                           lands.alias("lands")).dropna().filter("origin <> dest")
    return timed.groupBy("flight_date", "origin", "dest", "leaves").agg(F.min("lands").alias("lands"))


#: A number of flights that no day has room for: the airport is not reached.
UNREACHED = 255
STARTS_AT_ONCE = 64


def _fewest_by_dest(dest: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The airports in ``dest`` and, for each, the least of its rows of ``values``."""
    order = np.argsort(dest, kind="stable")
    airports, first = np.unique(dest[order], return_index=True)
    return airports, np.minimum.reduceat(values[order], first, axis=0)


def day_arrivals(timetable: pd.DataFrame) -> pd.DataFrame:
    """The earliest landing of one day's trips from each origin marked ``asked`` to each airport, and
    the fewest flights that land then.

    Flights are taken by the minute they leave. ``ready`` holds the fewest flights, from each start, to be at an
    airport in time to leave; it only falls during the day, so a flight adds one to what it finds."""
    timetable = timetable.sort_values("leaves")
    codes, names = pd.factorize(pd.concat([timetable["origin"], timetable["dest"]]))
    origin, dest = np.split(codes, 2)
    leaves, lands = timetable["leaves"].to_numpy(), timetable["lands"].to_numpy()
    landing = np.argsort(lands, kind="stable")
    minutes, begins = np.unique(leaves, return_index=True)
    ends = np.append(begins[1:], len(leaves))
    landed = np.searchsorted(lands[landing], minutes - LEAST_CHANGE, "right")
    asked, found = np.unique(origin[timetable["asked"].to_numpy()]), []
    for starts in np.split(asked, range(STARTS_AT_ONCE, len(asked), STARTS_AT_ONCE)):
        ready = np.full((len(names), len(starts)), UNREACHED, np.uint8)
        ready[starts, np.arange(len(starts))] = 0
        n_flights, done = np.full((len(leaves), len(starts)), UNREACHED, np.uint8), 0
        for begin, end, upto in zip(begins, ends, landed):
            if upto > done:
                airports, fewest = _fewest_by_dest(dest[landing[done:upto]], n_flights[landing[done:upto]])
                ready[airports], done = np.minimum(ready[airports], fewest), upto
            known = ready[origin[begin:end]]
            n_flights[begin:end] = np.where(known == UNREACHED, UNREACHED, known + 1)
        for airport in np.unique(dest):
            rows = landing[dest[landing] == airport]
            # By landing, then by flights: the first row that is reached has the landing.
            first = (n_flights[rows] != UNREACHED).argmax(axis=0)
            when = lands[rows][first]
            same = np.where(lands[rows][:, None] == when, n_flights[rows], UNREACHED).min(axis=0)
            reached = (same != UNREACHED) & (starts != airport)
            found.append((starts[reached], np.full(reached.sum(), airport), when[reached], same[reached]))
    start, airport, when, same = map(np.concatenate, zip(*found))
    return pd.DataFrame({"origin": names[start], "airport": names[airport], "lands": when,
                         "n_flights": same.astype("int32"), "flight_date": timetable["flight_date"].iloc[0]})


def earliest_arrivals(flights: DataFrame, routes: DataFrame, path: str) -> DataFrame:
    """The earliest landing at ``dest`` for each of ``routes`` (origin, dest) and each date, by any chain of that
    date's flights with at least 30 minutes for every change, and the fewest flights that land then.

    Each day's timetable is searched once for all origins asked for, however many changes their trips take.
    The trips found are stored under ``path``, which must not hold anything yet; flights are scanned once.
    Returns (origin, dest, flight_date, arrival_minute, n_flights), the minute counted from the start of
    the date. Routes without a dest, or back to their origin, have no rows."""
    asked = routes.select("origin", "dest").filter("origin <> dest").distinct()
    starts = asked.select("origin").distinct().withColumn("asked", F.lit(True))
    timetables = day_timetables(flights).join(starts, "origin", "left").fillna(False, ["asked"])
    columns = "origin string, airport string, lands long, n_flights int, flight_date date"
    timetables.groupBy("flight_date").applyInPandas(day_arrivals, columns).write.parquet(f"{path}/trips")
    trips = flights.sparkSession.read.schema(columns).parquet(f"{path}/trips")
    midnight = F.datediff("flight_date", F.lit("1970-01-01").cast("date")).cast("long") * 1440
    return trips.withColumnRenamed("airport", "dest").join(asked, ["origin", "dest"]).select(
        "origin", "dest", "flight_date", (F.col("lands") - midnight).cast("int").alias("arrival_minute"), "n_flights")
