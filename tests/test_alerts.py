"""Airport alerts over a few made-up flight messages."""

import datetime as dt
import os

from airpulse.schemas import MESSAGE_SCHEMA
from airpulse.sinks.result_table import KeyedResultTable
from airpulse.streaming import alerts
from airpulse.streaming.sources import file_messages


def line(day, delay, origin="AAA"):
    return f"{day.year},{day.month},{day.day},{day.isoweekday()},{day},19805,AA,10,{origin},BBB,0800,{delay},0900,7.00"


def test_late_messages_correct_the_days_they_bear_on(spark, scratch):
    """A message 28 days before a day counts for it, one 29 days before doesn't, whenever they arrive."""
    day = dt.date(2008, 3, 30)
    waves = [
        [line(day, "20.00"), line(day, ""), "not a flight", "19805\tAA\t12\tAAA\tCCC\t1.00\t0.00\t2.00\t0.00"],
        [line(day - dt.timedelta(28), "-5.00"), line(day, "5.00", "CCC")],
        [line(day - dt.timedelta(29), "40.00")],
        [],
        [line(day - dt.timedelta(1), "0.00"), line(day - dt.timedelta(1), "1.00")],
    ]
    expected = [(None, False), (-5.0, True), (-5.0, True), (-5.0, True), (-4 / 3, False)]
    landing, result = os.path.join(scratch, "landing"), os.path.join(scratch, "result")
    seen = []
    for number, lines in enumerate(waves):
        rows = [(number * 10 + i, dt.datetime(2008, 3, 1), "f", text) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        alerts.publish_alerts(spark, file_messages(spark, landing), result, os.path.join(scratch, "checkpoint"),
                              state_partitions=2).awaitTermination()
        found = {(r.airport, r.flight_date): r for r in KeyedResultTable(spark, f"{result}/alerts", alerts.KEYS).read().collect()}
        row = found["AAA", day]
        assert (row.n_flights, row.avg_delay) == (2, 10.0)
        seen.append((row.usual_delay, row.alert))
    assert seen == expected
    assert found["AAA", day - dt.timedelta(28)].usual_delay == 40.0
    assert found["CCC", day].usual_delay is None and len(found) == 5
