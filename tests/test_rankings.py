import pytest

from airpulse.plans import rankings
from tests.oracle import assert_matches_sql

CASES = [
    ("airport_traffic", rankings.airport_traffic, rankings.AIRPORT_TRAFFIC_SQL),
    ("busiest_airports", rankings.busiest_airports, rankings.BUSIEST_AIRPORTS_SQL),
    ("airline_delay", rankings.airline_delay, rankings.AIRLINE_DELAY_SQL),
    ("lowest_delay_airlines", rankings.lowest_delay_airlines,
     rankings.LOWEST_DELAY_AIRLINES_SQL),
    ("weekday_delay_ranking", rankings.weekday_delay_ranking,
     rankings.WEEKDAY_DELAY_RANKING_SQL),
    ("airline_delay_by_policy", rankings.airline_delay_by_policy,
     rankings.AIRLINE_DELAY_BY_POLICY_SQL),
    ("origin_carrier_delay", rankings.origin_carrier_delay, rankings.ORIGIN_CARRIER_DELAY_SQL),
    ("origin_best_carriers", rankings.origin_best_carriers, rankings.ORIGIN_BEST_CARRIERS_SQL),
    ("origin_dest_delay", rankings.origin_dest_delay, rankings.ORIGIN_DEST_DELAY_SQL),
    ("origin_best_dests", rankings.origin_best_dests, rankings.ORIGIN_BEST_DESTS_SQL),
    ("route_airline_delay", rankings.route_airline_delay, rankings.ROUTE_AIRLINE_DELAY_SQL),
    ("route_best_airlines", rankings.route_best_airlines, rankings.ROUTE_BEST_AIRLINES_SQL),
    ("route_mean_delay", rankings.route_mean_delay, rankings.ROUTE_MEAN_DELAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def test_traffic_sums_to_twice_the_rows(spark, sf_dir):
    from pyspark.sql import functions as F
    traffic = rankings.airport_traffic(spark, sf_dir)
    total = traffic.agg(F.sum("n_flights")).first()[0]
    assert total == 2 * spark.read.parquet(f"{sf_dir}/ontime.parquet").count()
