"""Streams over small message files built here must equal their batch twins."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airpulse.schemas import MESSAGE_SCHEMA
from airpulse.sinks import result_table
from airpulse.sinks.result_table import KeyedResultTable, SnapshotTable, read_batches
from airpulse.sources.wire import decode_messages
from airpulse.streaming import aggregations as agg
from airpulse.streaming import ingest, runner
from airpulse.streaming.sources import file_messages
from tests.oracle import normalized

# Made-up flight messages, including malformed ones and a redelivered copy.
LINES = [
    "2008,3,1,6,2008-03-01,19805,AA,10,AAA,BBB,0800,5.00,0900,7.00",
    "2008,3,1,6,2008-03-01,19805,AA,11,AAA,BBB,0700,,0800,",
    "2008,3,3,1,2008-03-03,19790,DL,20,BBB,CCC,1300,-2.00,1500,-3.00",
    "19805\tAA\t12\tAAA\tCCC\t1.00\t0.00\t2.00\t0.00",
    "year,month,day,weekday,flight_date,airline_id,carrier,flight_num,origin,dest,"
    "crs_dep_time,dep_delay,crs_arr_time,arr_delay",
    "2008,3,3,1,2008-03-03,19790,DL,21,BBB,AAA,1400,1.00,1600,NA",
    "2008,3,3,1,2008-03-03,19790,DL,22,BBB,AAA,1400,1.00,1600,4.00  ",
    "2008,3,1,6,2008-03-01,19805,AA,10,AAA,BBB,0800,5.00,0900,7.00",
    "2008,3,5,3,2008-03-05,19790,DL,23,CCC,AAA,1000,0.00,1100,0.00",
    "2008,3,3,1,2008-03-03,19790,DL,24,BBB,CCC,1700,0.00,1900,-9.00",
]


def land(spark, folder, lines, start_id, n_files):
    """Write lines as n parquet files into the landing folder."""
    rows = [(start_id + i, dt.datetime(2008, 3, 1), f"f{start_id + i % n_files}", line)
            for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.repartition(n_files).write.mode("append").parquet(folder)


@pytest.fixture
def landed(spark, scratch):
    folder = os.path.join(scratch, "landing")
    land(spark, folder, LINES, 1, 3)
    return folder


def batch_twin(spark, landed, name):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(landed)
    return agg.running_aggregate(messages, name)


@pytest.mark.parametrize("name", sorted(agg.RUNNING))
def test_running_aggregate_equals_batch(spark, landed, scratch, name):
    stream = file_messages(spark, landed, max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = agg.publish_running(spark, stream, name, out, ckpt)
    q.awaitTermination()
    keys, _, cols = agg.RUNNING[name]
    got = KeyedResultTable(spark, out, keys).read().select(*cols)
    assert normalized(got.collect()) == normalized(batch_twin(spark, landed, name).collect())


def test_resume_does_not_lose_or_double_count(spark, scratch):
    folder = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(spark, folder, LINES[:4], 1, 2)
    agg.publish_running(spark, file_messages(spark, folder, max_files_per_trigger=1),
                        "airport_traffic", out, ckpt).awaitTermination()
    land(spark, folder, LINES[4:], 5, 3)
    q = agg.publish_running(spark, file_messages(spark, folder, max_files_per_trigger=1),
                            "airport_traffic", out, ckpt, trigger=runner.TEN_SECONDS)
    q.processAllAvailable()
    runner.stop_cleanly(q)
    got = KeyedResultTable(spark, out, ["airport"]).read()
    want = batch_twin(spark, folder, "airport_traffic")
    assert normalized(got.collect()) == normalized(want.collect())


def test_leaderboard_is_recomputed(spark, landed, scratch):
    out, ckpt = os.path.join(scratch, "lb"), os.path.join(scratch, "ckpt")
    agg.publish_leaderboard(spark, file_messages(spark, landed, max_files_per_trigger=1),
                            out, ckpt, k=2).awaitTermination()
    got = SnapshotTable(spark, out).read().orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2]
    assert [(r.airline_id, r.carrier) for r in got] == [("19790", "DL"), ("19805", "AA")]


def test_ingest_lands_every_valid_message_once(spark, landed, scratch):
    flights, bad = os.path.join(scratch, "flights"), os.path.join(scratch, "bad")
    ckpt = os.path.join(scratch, "ckpt")
    stream = file_messages(spark, landed, max_files_per_trigger=1)
    ingest.publish_ingest(spark, stream, flights, bad, ckpt).awaitTermination()
    # Running again on the same checkpoint finds nothing new.
    ingest.publish_ingest(spark, file_messages(spark, landed), flights, bad, ckpt) \
        .awaitTermination()
    got = ingest.ingested(spark, flights)
    want = decode_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(landed))
    assert normalized(got.collect()) == normalized(want.collect())
    assert read_batches(spark, bad).count() == 2
    assert got.agg(F.countDistinct("msg_id")).first()[0] == got.count()


def test_reports_count_each_message_once(spark, landed, scratch):
    # The first file lands twice, and the stream stops and resumes in between.
    from airpulse.streaming import reports
    out, ckpt = os.path.join(scratch, "reports"), os.path.join(scratch, "reports-ckpt")

    def drain():
        stream = file_messages(spark, landed, max_files_per_trigger=1)
        reports.publish_reports(spark, stream, out, ckpt).awaitTermination()
        rows = KeyedResultTable(spark, out, ["line"]).read().collect()
        return {r.line: r.n_deliveries for r in rows}, rows

    first, rows = drain()
    wire = [line.strip(" \r") for line in LINES if line.startswith("2008") and not line.endswith("NA")]
    assert first == {line: wire.count(line) for line in wire} and max(first.values()) == 2
    assert {r.dest for r in rows if r.flight_num == "10"} == {"BBB"}
    spark.read.parquet(landed).limit(4).coalesce(1).write.mode("append").parquet(landed)
    assert drain()[0] == first
    land(spark, landed, [LINES[0] + "\r", LINES[0].replace("AAA", "aaa")], 900, 1)
    again, _ = drain()
    assert again == first | {LINES[0]: 3, LINES[0].replace("AAA", "aaa"): 1}


def test_stream_and_archives_side_by_side(spark):
    # Made-up flights and published stream rows, with keys on one side only and null keys.
    from airpulse.operators.reconcile import compare_with_stream
    archived = spark.createDataFrame(
        [(2008, 1, "1", "AA", 4.0), (2008, 1, "1", "AA", None), (2008, 1, None, "AA", None), (2008, 2, "1", "AA", 6.0)],
        "year int, month int, airline_id string, carrier string, arr_delay double")
    streamed = spark.createDataFrame(
        [(2008, 1, "1", "AA", 5.0, 1), (2008, 1, None, "AA", 3.0, 4), (2008, 1, "1", "aa", None, 2)],
        "year int, month int, airline_id string, carrier string, avg_delay double, n_flights long")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in compare_with_stream(archived, streamed).collect()}
    assert found == {(2008, 1, "1", "AA"): (2, 1, 1, 4.0, 5.0), (2008, 1, None, "AA"): (1, 4, -3, None, 3.0),
                     (2008, 1, "1", "aa"): (0, 2, -2, None, None), (2008, 2, "1", "AA"): (1, 0, 1, 6.0, None)}


def test_streams_shorten_their_result_tables(spark, landed, scratch, monkeypatch):
    monkeypatch.setattr(result_table, "BASE_EVERY", 2)
    out = os.path.join(scratch, "out")
    agg.publish_running(spark, file_messages(spark, landed, max_files_per_trigger=1), "airport_traffic", out,
                        os.path.join(scratch, "ckpt")).awaitTermination()
    assert KeyedResultTable(spark, f"{out}-base", ["airport"]).publish_ids()
    got = KeyedResultTable(spark, out, ["airport"]).read()
    assert normalized(got.collect()) == normalized(batch_twin(spark, landed, "airport_traffic").collect())
