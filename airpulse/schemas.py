"""Schemas of the flight, market and catalogue tables and of the text layouts.

One explicit schema per input; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()

# The typed on-time table, one row per scheduled flight, in table order.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", I), ("month", I), ("day", I), ("weekday", I), ("flight_date", T.DateType()),
    ("airline_id", S), ("carrier", S), ("flight_num", S), ("origin", S), ("dest", S),
    ("crs_dep_time", S), ("dep_delay", D), ("dep_del15", I), ("dep_time", S),
    ("crs_arr_time", S), ("arr_time", S), ("arr_delay", D), ("arr_delay_minutes", D),
    ("arr_del15", I), ("cancelled", I), ("cancellation_code", S), ("diverted", I),
    ("distance", D), ("tail_num", S), ("archive", S),
]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

# Headerless extracts written for later questions, by layout name.
LAYOUTS: dict[str, list[tuple[str, T.DataType]]] = {
    "endpoints": [("origin", S), ("dest", S)],
    "airline_delay": [("airline_id", S), ("arr_delay", D)],
    "weekday_delay": [("weekday", I), ("arr_delay", D)],
    "performance": [
        ("airline_id", S), ("carrier", S), ("flight_num", S), ("origin", S), ("dest", S),
        ("dep_delay", D), ("dep_del15", I), ("arr_delay", D), ("arr_del15", I),
    ],
    "legs": [
        ("flight_date", T.DateType()), ("carrier", S), ("flight_num", S), ("origin", S),
        ("dest", S), ("crs_dep_time", S), ("arr_delay", D), ("cancelled", I), ("diverted", I),
    ],
}
LAYOUT_SEPARATORS = {"endpoints": ",", "airline_delay": ",", "weekday_delay": ",",
                     "performance": "\t", "legs": "\t"}

# The 14 comma-separated fields of a flight message ("wire" layout).
WIRE_FIELDS = ["year", "month", "day", "weekday", "flight_date", "airline_id", "carrier",
               "flight_num", "origin", "dest", "crs_dep_time", "dep_delay", "crs_arr_time",
               "arr_delay"]
# The 9 tab-separated fields of the performance layout when it travels as a message.
TAB_FIELDS = ["airline_id", "carrier", "flight_num", "origin", "dest", "dep_delay",
              "dep_del15", "arr_delay", "arr_del15"]

# A decoded flight message.
DECODED_WIRE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("msg_id", L), ("layout", S), ("year", I), ("month", I), ("day", I), ("weekday", I),
    ("flight_date", T.DateType()), ("airline_id", S), ("carrier", S), ("flight_num", S),
    ("origin", S), ("dest", S), ("crs_dep_time", S), ("dep_delay", D), ("crs_arr_time", S),
    ("arr_delay", D),
]
DECODED_WIRE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DECODED_WIRE_COLUMNS])

# The stream of raw messages: offset, arrival time, replay file and message text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", L, True), T.StructField("received_at", T.TimestampType(), True),
    T.StructField("file_name", S, True), T.StructField("line", S, True),
])

MARKET_SCHEMA = T.StructType([
    T.StructField("passengers", L, True), T.StructField("origin", S, True),
    T.StructField("dest", S, True),
])

RATING_TYPE = T.DecimalType(4, 1)
MOVIE_INFO_SCHEMA = T.StructType([
    T.StructField("directors", T.ArrayType(S), True),
    T.StructField("release_date", S, True),
    T.StructField("rating", RATING_TYPE, True),
    T.StructField("genres", T.ArrayType(S), True),
    T.StructField("plot", S, True),
    T.StructField("rank", I, True),
    T.StructField("running_time_secs", I, True),
    T.StructField("actors", T.ArrayType(S), True),
])
MOVIE_SCHEMA = T.StructType([
    T.StructField("year", I, True), T.StructField("title", S, True),
    T.StructField("info", MOVIE_INFO_SCHEMA, True),
])

# Columns of a two-leg trip.
ITINERARY_COLUMNS = [
    "route", "flight_date", "origin", "via", "dest",
    "leg1_carrier", "leg1_flight_num", "leg1_dep_time", "leg1_arr_delay",
    "leg2_date", "leg2_carrier", "leg2_flight_num", "leg2_dep_time", "leg2_arr_delay",
    "total_delay",
]
