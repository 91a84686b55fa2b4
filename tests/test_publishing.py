import pytest
from pyspark.sql import functions as F

from airpulse.plans import extracts, lookups, market, rankings, refresh
from airpulse.sinks.result_table import KeyedResultTable, upsert
from tests.oracle import assert_matches_sql

CASES = [
    ("lookup_origin_carriers", lookups.origin_carriers_for_requests,
     lookups.LOOKUP_ORIGIN_CARRIERS_SQL),
    ("lookup_origin_dests", lookups.origin_dests_for_requests, lookups.LOOKUP_ORIGIN_DESTS_SQL),
    ("lookup_route_airlines", lookups.route_airlines_for_requests,
     lookups.LOOKUP_ROUTE_AIRLINES_SQL),
    ("lookup_route_delay", lookups.route_delay_for_requests, lookups.LOOKUP_ROUTE_DELAY_SQL),
    ("performance_extract", extracts.performance_extract, extracts.PERFORMANCE_EXTRACT_SQL),
    ("legs_extract", extracts.legs_extract, extracts.LEGS_EXTRACT_SQL),
    ("wire_lines_publish", extracts.wire_lines_publish, extracts.WIRE_LINES_PUBLISH_SQL),
    ("route_delay_upsert", refresh.route_delay_upsert, refresh.ROUTE_DELAY_UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def test_monthly_refresh_matches_one_pass_and_is_idempotent(spark, small_dir, scratch):
    result = refresh.monthly_refresh(spark, small_dir, state=scratch)
    assert_matches_sql(result, small_dir, refresh.MONTHLY_REFRESH_SQL)
    again = refresh.RouteDelayRefresh(spark, scratch)
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    assert again.apply(flights, ["ontime_2008_01.zip"]) == []
    assert again.apply(flights) == []
    assert_matches_sql(again.read(), small_dir, refresh.MONTHLY_REFRESH_SQL)


def test_monthly_refresh_one_archive_at_a_time_equals_one_backlog(spark, small_dir, scratch):
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    archives = sorted(r[0] for r in flights.select("archive").distinct().collect())
    stepwise = refresh.RouteDelayRefresh(spark, f"{scratch}/one")
    for archive in archives:
        assert stepwise.apply(flights, [archive]) == [archive]
    assert_matches_sql(stepwise.read(), small_dir, refresh.MONTHLY_REFRESH_SQL)
    # Each archive is one publish: the table as of archive N holds totals up to N.
    history = spark.read.parquet(f"{scratch}/one/routes")
    assert history.select("publish_id").distinct().count() == len(archives)


@pytest.mark.parametrize("lost", [[0], [1], [0, 2]])
def test_refresh_ignores_publishes_that_the_ledger_lacks(spark, small_dir, scratch, lost):
    """A run that broke off before it recorded anything, with some publishes in place."""
    import os
    import shutil

    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    refresh.RouteDelayRefresh(spark, f"{scratch}/whole").apply(flights)
    for name in os.listdir(f"{scratch}/whole/routes"):
        if name.startswith("publish_id=") and int(name.split("=")[1]) not in lost:
            shutil.copytree(f"{scratch}/whole/routes/{name}", f"{scratch}/broken/routes/{name}")
    again = refresh.RouteDelayRefresh(spark, f"{scratch}/broken")
    assert len(again.apply(flights)) > 2
    assert_matches_sql(again.read(), small_dir, refresh.MONTHLY_REFRESH_SQL)


def test_history_shows_every_state(spark, small_dir, scratch):
    assert_matches_sql(refresh.route_delay_history(spark, small_dir, scratch), small_dir,
                       refresh.ROUTE_DELAY_HISTORY_SQL)


@pytest.mark.parametrize("job,group,size", [
    (rankings.busiest_airports, [], 10), (rankings.lowest_delay_airlines, [], 10),
    (rankings.origin_best_carriers, ["origin"], 10), (rankings.origin_best_dests, ["origin"], 10),
    (rankings.route_best_airlines, ["origin", "dest"], 10)])
def test_a_second_publish_returns_its_own_rows(spark, small_dir, sf_dir, scratch, job, group, size):
    job(spark, small_dir, publish_to=scratch)
    rows = job(spark, sf_dir, publish_to=scratch).toPandas()
    ranks = rows.groupby(group)["rank"] if group else [(None, rows["rank"])]
    assert all(sorted(r) == list(range(1, len(r) + 1)) and len(r) <= size for _, r in ranks)


def test_keyed_table_newer_row_wins_and_replay_is_idempotent(spark, scratch):
    table = KeyedResultTable(spark, f"{scratch}/t", ["k"])
    table.publish(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    table.publish(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"))
    # A replayed publish with the same id replaces that publish only.
    table.publish(spark.createDataFrame([("b", 5), ("c", 4)], "k string, v int"), publish_id=1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 5), ("c", 4)]


def test_upsert_is_idempotent(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upd = spark.createDataFrame([("b", 9), ("c", 3)], "k string, v int")
    once = upsert(cur, upd, ["k"])
    twice = upsert(once, upd, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("a", 1), ("b", 9), ("c", 3)]


def test_performance_extract_round_trips_as_text(spark, sf_dir, scratch):
    from airpulse.sources.delimited import delimited_scan
    out = f"{scratch}/perf"
    rows = extracts.performance_extract(spark, sf_dir, out=out)
    back = delimited_scan(spark, out, "performance")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert back.agg(F.count("*")).first()[0] == rows.count()


def test_batched_sink_sends_every_row_in_small_requests(spark, sf_dir, scratch):
    import os

    from airpulse.sinks.batched import FolderStore, batched_sink
    from pyspark.sql import functions as F

    store = f"{scratch}/store"
    held = refresh.result_batched_sink(spark, sf_dir, store=store, batch_size=50)
    from airpulse.plans.rankings import ROUTE_MEAN_DELAY_SQL
    assert_matches_sql(held, sf_dir, ROUTE_MEAN_DELAY_SQL)
    for name in os.listdir(store):
        with open(os.path.join(store, name)) as fh:
            assert 1 <= sum(1 for _ in fh) <= 50
    # A resend (as after a task retry) leaves the same content.
    rows = spark.range(120).withColumn("v", F.col("id") * 2)
    again = f"{scratch}/again"
    sent = FolderStore(again, ["id"])
    batched_sink(rows.repartition(3), sent, 50)
    batched_sink(rows.repartition(3), sent, 50)
    assert sent.read(spark, rows.schema).count() == 120
    # Another result replaces the rows whose keys it has, however it is partitioned.
    newer = spark.range(100, 200).withColumn("v", F.lit(0).cast("long"))
    batched_sink(newer.repartition(5), FolderStore(again, ["id"]), 7)
    held = {r.id: r.v for r in sent.read(spark, rows.schema).collect()}
    assert held == {**{k: 2 * k for k in range(100)}, **{k: 0 for k in range(100, 200)}}


@pytest.mark.parametrize("job,table", [(market.market_tuple_clean, "market_tuples"), (market.airport_popularity, "market"),
                                       (extracts.wire_lines_publish, "ontime")])
def test_written_results_are_not_computed_again(spark, small_dir, job, table):
    assert not [f for f in job(spark, small_dir).inputFiles() if f.endswith(f"/{table}.parquet")]
