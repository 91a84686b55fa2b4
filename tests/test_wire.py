import datetime as dt

import pytest

from airpulse.plans import extracts, messages
from airpulse.sources.wire import classify_messages, decode_messages
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_oracle(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(messages.wire_lines_decode(spark, data), data,
                       messages.WIRE_LINES_DECODE_SQL)


def test_decode_rules(spark):
    # Made-up message lines, some deliberately malformed.
    lines = [
        (1, "2008,1,12,6,2008-01-12,19999,ZQ,417,QAA,QBB,0930,-3.00,1120,-6.00"),
        (2, "  2008,1,12,6,2008-01-12,19999,ZQ,417,QAA,QBB,0930,,1120,\r"),
        (3, "19999\tZQ\t417\tQAA\tQBB\t-3.00\t0.00\t-6.00\t0.00"),
        (4, "year,month,day,weekday,flight_date,airline_id,carrier,flight_num,origin,dest,"
            "crs_dep_time,dep_delay,crs_arr_time,arr_delay"),
        (5, ""),
        (6, "2008,2,30,4,2008-02-30,19999,ZQ,1,QAA,QBB,0930,1.00,1120,1.00"),
        (7, "2008,1,12,6,2008-01-12,19999,ZQ,417,QAA,QBB,0930,NA,1120,1.00"),
        (8, "2008,1,12,6,2008-01-12,19999,ZQ,417,QAA,QBB,0930,1.00,1120,1.00,extra"),
        (9, "2O08,1,12,6,2008-01-12,19999,ZQ,417,QAA,QBB,0930,1.00,1120,1.00"),
        (10, "19999\tZQ\t417\tQAA\tQBB\t-3.00\t0.00\t-6.00"),
    ]
    df = spark.createDataFrame(lines, "msg_id long, line string")
    got = {r.msg_id: r for r in decode_messages(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].flight_date == dt.date(2008, 1, 12) and got[1].arr_delay == -6.0
    assert got[2].dep_delay is None and got[2].arr_delay is None and got[2].layout == "wire"
    assert got[3].layout == "tab" and got[3].year is None and got[3].dep_delay == -3.0
    reasons = {r.msg_id: r.reject_reason for r in classify_messages(df).collect()}
    assert all(reasons[i] for i in range(4, 11))


def test_publish_then_decode_round_trips(spark, small_dir):
    from pyspark.sql import functions as F
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    lines = extracts.wire_lines(flights).withColumn("msg_id", F.monotonically_increasing_id())
    decoded = decode_messages(lines.withColumnRenamed("value", "line"))
    cols = ["year", "month", "day", "weekday", "flight_date", "airline_id", "carrier",
            "flight_num", "origin", "dest", "crs_dep_time", "dep_delay", "crs_arr_time",
            "arr_delay"]
    back = decoded.select(*cols)
    orig = flights.select(*cols)
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_filters_on_decoded_fields_do_not_cut_the_line_again(spark, capsys):
    messages = spark.createDataFrame([(1, "2008,3,1,6,2008-03-01,19805,AA,10,AAA,BBB,0800,5.00,0900,7.00")], "msg_id long, line string")
    early = decode_messages(messages).filter("year = 2008 and crs_dep_time < '1200' and origin is not null")
    early.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert [(r.origin, r.dest, r.arr_delay) for r in early.collect()] == [("AAA", "BBB", 7.0)]
