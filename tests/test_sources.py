"""Sources and sinks on small files written here, including broken ones."""

import gzip
import json
import os
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from airpulse.operators.catalogue import items_as_json
from airpulse.schemas import FLIGHT_COLUMNS

HEADER = ",".join(n for n, _ in FLIGHT_COLUMNS if n != "archive")


def row(**over):
    base = dict(year="2008", month="1", day="12", weekday="6", flight_date="2008-01-12",
                airline_id="19999", carrier="ZQ", flight_num="417", origin="QAA", dest="QBB",
                crs_dep_time="0930", dep_delay="-3.00", dep_del15="0.00", dep_time="0927",
                crs_arr_time="1120", arr_time="1114", arr_delay="-6.00",
                arr_delay_minutes="0.00", arr_del15="0.00", cancelled="0.00",
                cancellation_code="", diverted="0.00", distance="333.00", tail_num="N1")
    base.update(over)
    return [base[n] for n, _ in FLIGHT_COLUMNS if n != "archive"]


def quoted(fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


def test_numbers_are_parsed_strictly(spark):
    from airpulse.functions.parsing import to_double, to_int
    texts = ["3", "3.00", "-3.", "NaN", "5d", "1e0", "12\r", "1.5", "7\n", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(to_int(F.col("t")), to_double(F.col("t")))
    assert [tuple(r) for r in got.collect()] == [(3, 3.0), (3, 3.0), (-3, -3.0), *[(None, None)] * 4, (None, 1.5),
                                                 *[(None, None)] * 3]
