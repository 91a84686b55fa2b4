"""The study report, and how often it reads the flights."""

import pytest

from airpulse import tables
from airpulse.plans import study
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(study.study_answers(spark, data, out=f"{scratch}/report"), data, study.STUDY_ANSWERS_SQL)


def test_flights_are_read_twice_and_the_report_is_replaced(spark, small_dir, scratch, monkeypatch):
    reads, real = [], tables.flights
    monkeypatch.setattr(tables, "flights", lambda *args, **more: reads.append(args) or real(*args, **more))
    first = study.study_answers(spark, small_dir, out=f"{scratch}/report").count()
    assert len(reads) == 2
    assert study.study_answers(spark, small_dir, k=1, out=f"{scratch}/report").count() < first
    assert spark.read.parquet(f"{scratch}/report").filter("rank > 1").isEmpty()
