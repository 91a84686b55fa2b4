"""Fewest flights between airports on small made-up networks and on the data."""

import datetime
import os
from collections import defaultdict, deque

import pandas as pd
import pytest

from airpulse.operators.connections import day_arrivals, earliest_arrivals, fewest_legs, missed_connections
from airpulse.plans import connections
from tests.oracle import assert_matches_sql

CHAIN = [(f"A{k:02}", f"A{k + 1:02}") for k in range(14)]
NETWORKS = {
    "chain longer than ten legs": CHAIN,
    "cycle": [("A", "B"), ("B", "C"), ("C", "A")],
    "shortcut, repeats and a loop": [*CHAIN, ("A00", "A12"), ("A03", "A03"), ("A05", "A01"), ("A05", "A01"), ("X", "Y"), ("x", "X")],
    "nothing": [],
}


def plain_search(links):
    onward, found = defaultdict(set), {}
    for a, b in links:
        onward[a].add(b)
    for start in list(onward):
        legs, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for b in set(onward.get(a, ())):
                if b not in legs:
                    legs[b] = legs[a] + 1
                    queue.append(b)
        found |= {(start, b): n for b, n in legs.items() if n}
    return found


@pytest.mark.parametrize("name", NETWORKS)
def test_fewest_legs(spark, scratch, name):
    routes = spark.createDataFrame(NETWORKS[name], "origin string, dest string")
    rows = fewest_legs(routes, os.path.join(scratch, "legs")).collect()
    assert {(r.origin, r.dest): r.n_legs for r in rows} == plain_search(NETWORKS[name])
    assert len(rows) == len({(r.origin, r.dest) for r in rows})


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(connections.airport_connections(spark, data), data, connections.AIRPORT_CONNECTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_missed_connections_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(connections.missed_connections(spark, data), data, connections.MISSED_CONNECTIONS_SQL)


def test_connections_over_midnight_and_at_the_limits(spark):
    """The landing at BBB is due at 23:50 and 40 minutes late; made up."""
    day, following = datetime.date(2008, 1, 1), datetime.date(2008, 1, 2)
    rows = [("AAA", "BBB", day, "2200", "2350", 0.0, 40.0)] + [
        ("BBB", "AAA", *when, "0400", late, 0.0) for *when, late in (
            (following, "0019", 0.0), (following, "0020", 39.0), (following, "0020", 40.0), (day, "2400", 60.0),
            (following, "0250", 0.0), (following, "0251", 0.0), (following, "2x00", 0.0))]
    flights = spark.createDataFrame(rows, "origin string, dest string, flight_date date, crs_dep_time string, "
                                          "crs_arr_time string, dep_delay double, arr_delay double")
    assert [tuple(r) for r in missed_connections(flights).collect()] == [("BBB", 3, 1, 1 / 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_earliest_arrivals_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(connections.earliest_arrivals(spark, data), data, connections.EARLIEST_ARRIVALS_SQL)


def test_earliest_arrivals_by_changes(spark, scratch):
    """Made-up flights: a change at CCC reaches DDD before the direct flight, which still makes the last flight
    to EEE; CCC is reached at 12:00 with and without a change."""
    day, following = datetime.date(2008, 1, 1), datetime.date(2008, 1, 2)
    rows = [("AAA", "DDD", day, "0600", "1800"), ("AAA", "BBB", day, "0700", "0800"), ("BBB", "CCC", day, "0829", "0900"),
            ("BBB", "CCC", day, "0830", "1200"), ("AAA", "CCC", day, "0900", "1200"), ("CCC", "DDD", day, "1230", "1330"),
            ("CCC", "DDD", day, "1230", "1330"), ("DDD", "EEE", day, "2330", "0015"), ("EEE", "FFF", following, "0100", "0200"),
            ("DDD", "AAA", day, "1400", "1500"), ("AAA", "BBB", following, "0x00", "0800"), ("CCC", "BBB", following, "2400", "0010")]
    flights = spark.createDataFrame(rows, "origin string, dest string, flight_date date, crs_dep_time string, crs_arr_time string")
    asked = [("AAA", d) for d in ("DDD", "CCC", "CCC", "EEE", "FFF", "AAA", None)] + [("CCC", "BBB")]
    routes = spark.createDataFrame(asked, "origin string, dest string")
    found = earliest_arrivals(flights, routes, os.path.join(scratch, "trips")).collect()
    assert sorted(map(tuple, found)) == [
        ("AAA", "CCC", day, 720, 1), ("AAA", "DDD", day, 810, 2), ("AAA", "EEE", day, 1455, 2), ("CCC", "BBB", following, 1450, 1)]


def test_a_day_is_searched_once_for_all_origins():
    """A made-up chain of 80 flights, each just made by who comes with the one before, with every airport asked for."""
    chain = [(f"A{k:02}", f"A{k + 1:02}", 31 * k, 31 * k + 1, True) for k in range(80)]
    timetable = pd.DataFrame(chain, columns=["origin", "dest", "leaves", "lands", "asked"]).assign(flight_date=datetime.date(2008, 1, 1))
    found = day_arrivals(timetable.sample(frac=1, random_state=1))
    assert sorted(zip(found.origin, found.airport, found.lands, found.n_flights)) == [
        (f"A{a:02}", f"A{b:02}", 31 * b - 30, b - a) for a in range(80) for b in range(a + 1, 81)]
