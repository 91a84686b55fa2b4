"""Corrected issues of archives on a small made-up network."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airpulse.plans.reissue import FlightArchives
from airpulse.schemas import FLIGHT_SCHEMA


def made_up_flights(spark, archive, routes):
    """Completed flights (origin, dest, arrival delay) of one archive; a delay of None was never recorded."""
    plain = dict.fromkeys(FLIGHT_SCHEMA.names) | {"cancelled": 0, "diverted": 0, "dep_del15": 0, "arr_delay_minutes": 0.0,
                                                  "flight_date": dt.date(2008, 1, 1), "archive": archive}
    rows = [plain | {"origin": a, "dest": b, "arr_delay": delay} for a, b, delay in routes]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def published(archives):
    return {r.origin + r.dest: (r.avg_delay, r.n_flights) for r in archives.route_delays().collect()}


def test_correction_replaces_one_archive(spark, scratch):
    archives = FlightArchives(spark, scratch)
    assert published(archives) == {}
    first = made_up_flights(spark, "m1", [("A", "B", 10.0), ("A", "B", 10.0), ("B", "A", 4.0)])
    second = made_up_flights(spark, "m2", [("A", "B", 1.0), ("C", "D", 7.0), ("E", "F", None)])
    assert archives.apply(first.unionByName(second)) == ["m1", "m2"]
    before = {"AB": (7.0, 3), "BA": (4.0, 1), "CD": (7.0, 1)}
    assert published(archives) == before
    assert archives.apply(second.repartition(2)) == [] and published(archives) == before

    corrected = made_up_flights(spark, "m2", [("A", "B", 4.0), ("D", "C", 2.0)])
    assert archives.apply(corrected) == ["m2"]
    after = {"AB": (8.0, 3), "BA": (4.0, 1), "DC": (2.0, 1)}
    assert published(archives) == after
    assert archives.apply(corrected) == [] and published(archives) == after
    stored = archives.flights(FLIGHT_SCHEMA)
    assert sorted(map(str, stored.collect())) == sorted(map(str, first.unionByName(corrected).collect()))

    assert archives.apply(second) == ["m2"] and published(archives) == before
    assert archives.apply(made_up_flights(spark, "m3", [("C", "D", 1.0)])) == ["m3"]
    assert published(archives) == before | {"CD": (4.0, 2)}


def test_readers_see_nothing_of_an_apply_that_broke_off(spark, scratch, monkeypatch):
    archives = FlightArchives(spark, scratch)
    archives.apply(made_up_flights(spark, "m1", [("A", "B", 10.0)]))
    corrected = made_up_flights(spark, "m1", [("A", "B", 2.0), ("B", "A", 1.0)])
    whole = spark.createDataFrame

    def fail(rows, schema=None):
        if "digest" in str(schema):
            raise OSError("made-up failure before the ledger is written")
        return whole(rows, schema)

    monkeypatch.setattr(archives.spark, "createDataFrame", fail)
    with pytest.raises(OSError):
        archives.apply(corrected)
    monkeypatch.undo()
    assert published(archives) == {"AB": (10.0, 1)}
    assert archives.flights(FLIGHT_SCHEMA).agg(F.sum("arr_delay")).first()[0] == 10.0
    assert archives.apply(corrected) == ["m1"] and published(archives) == {"AB": (2.0, 1), "BA": (1.0, 1)}
