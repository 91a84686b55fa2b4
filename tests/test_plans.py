"""Physical plans have the shape the jobs are designed for."""

import pytest
from pyspark.sql import functions as F
from airpulse.plans import  rankings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    plan = plan_of(rankings.origin_carrier_delay(spark, small_dir))
    assert "partial_avg" in plan and "partial_count" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    from airpulse import tables
    from airpulse.operators import delays
    from airpulse.operators.ranking import top_k_per_group
    means = delays.origin_dest_delay(tables.flights(spark, small_dir))
    df = top_k_per_group(means, ["origin"], ["avg_delay", "dest"], 10)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_global_top_k_is_a_distributed_take(spark, small_dir):
    from airpulse import tables
    from airpulse.operators import delays
    from airpulse.operators.ranking import top_k
    traffic = delays.airport_traffic(tables.flights(spark, small_dir))
    plan = plan_of(top_k(traffic, [F.desc("n_flights"), F.asc("airport")], 10))
    assert "TakeOrderedAndProject" in plan
