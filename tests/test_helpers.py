"""Generic helpers: result tables and global positions."""

import random

from pyspark.sql import functions as F

from airpulse.operators.ranking import dense_rank_from_zero, global_positions
from airpulse.sinks.result_table import KeyedResultTable, SnapshotTable


def test_compaction_keeps_the_latest_rows(spark, scratch):
    table = KeyedResultTable(spark, f"{scratch}/t", ["k"])
    for i in range(3):
        table.publish(spark.createDataFrame([("a", i), (f"k{i}", i)], "k string, v int"))
    assert table.publish_ids() == {0, 1, 2}
    compacted = table.compact(f"{scratch}/c")
    assert compacted.publish_ids() == {0}
    want = sorted(tuple(r) for r in table.read().collect())
    assert sorted(tuple(r) for r in compacted.read().collect()) == want
    assert ("a", 2) in want and len(want) == 4
    one = compacted.read_publish(0)
    assert one.count() == 4


def test_a_base_changes_no_rows_and_replays_land_once(spark, scratch):
    table = KeyedResultTable(spark, f"{scratch}/t", ["k"])
    for i in range(3):
        table.publish(spark.createDataFrame([("a", i), (f"k{i}", i)], "k string, v int"))
    before = sorted(tuple(r) for r in table.read().collect())
    table.write_base()
    assert sorted(tuple(r) for r in table.read().collect()) == before
    table.publish(spark.createDataFrame([("a", 2), ("k2", 2)], "k string, v int"), publish_id=2)
    assert sorted(tuple(r) for r in table.read().collect()) == before
    table.publish(spark.createDataFrame([("a", 9)], "k string, v int"))
    assert ("a", 9) in [tuple(r) for r in table.read().collect()]


def test_a_repeated_key_gives_one_row_for_any_number_of_publishes(spark, scratch):
    table = KeyedResultTable(spark, f"{scratch}/t", ["k"])
    table.publish(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"))
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]
    table.publish(spark.createDataFrame([("b", 0)], "k string, v int"))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 2), ("b", 0)]


def test_positions_stay_distinct_with_further_columns(spark):
    df = spark.range(0, 400_000, 1, 16).select((F.col("id") * 7919 % 400_009).alias("v"), F.col("id").alias("more"))
    got = global_positions(df, ["v"], num_partitions=8)
    assert got.agg(F.count_distinct("position"), F.max("position")).first()[:] == (400_000, 400_000)


def test_snapshot_readers_see_only_the_last_publish(spark, scratch):
    board = SnapshotTable(spark, f"{scratch}/s")
    board.publish(spark.createDataFrame([(1, "x"), (2, "y")], "rank int, k string"), 0)
    board.publish(spark.createDataFrame([(1, "z")], "rank int, k string"), 1)
    assert [tuple(r) for r in board.read().collect()] == [(1, "z")]


def test_global_positions_and_dense_rank_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"a{i:04d}", rng.choice([0, 0, 0, 1, 5, 5, 9, 100, 2**40])) for i in range(500)]
    df = spark.createDataFrame(rows, "airport string, v long").repartition(7)
    got = {r.airport: r.p for r in global_positions(
        df, [F.desc("v"), F.asc("airport")], "p", num_partitions=5).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {a: i + 1 for i, (a, _) in enumerate(order)}
    ranks = {r.airport: r.rank for r in dense_rank_from_zero(df, "v").collect()}
    distinct = sorted({v for _, v in rows})
    assert ranks == {a: distinct.index(v) for a, v in rows}
