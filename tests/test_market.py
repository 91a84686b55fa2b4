import pytest

from airpulse.operators import delays
from airpulse.operators import popularity as pop
from airpulse.plans import market
from tests.oracle import assert_matches_sql

CASES = [
    ("market_tuple_clean", market.market_tuple_clean, market.MARKET_TUPLE_CLEAN_SQL),
    ("airport_popularity", market.airport_popularity, market.AIRPORT_POPULARITY_SQL),
    ("popularity_fit", market.popularity_fit, market.POPULARITY_FIT_SQL),
    ("flight_popularity_fit", market.flight_popularity_fit, market.FLIGHT_POPULARITY_FIT_SQL),
    ("passenger_delay", market.passenger_delay, market.PASSENGER_DELAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, data_root, folder, name, job, sql):
    data = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data), data, sql)


def test_tuple_tokens(spark):
    # Made-up dumped tuples, several deliberately malformed.
    lines = spark.createDataFrame(
        [(1, "(12, atl ,ord,x)"), (2, "(,ATL,ORD)"), (3, ""), (4, "(99999999999999999999,A,B)"),
         (5, "( 7 ; jfk\t[lax] )"), (6, "(1e3,A,B)"), (7, "(5,A)")],
        "line_no long, line string")
    rows = {r.line_no: r for r in pop.parse_market_tuples(lines).collect()}
    assert (rows[1].passengers, rows[1].origin, rows[1].dest) == (12, "ATL", "ORD")
    assert (rows[5].passengers, rows[5].origin, rows[5].dest) == (7, "JFK", "LAX")
    for bad in (2, 3, 4, 6, 7):
        assert rows[bad].reject_reason is not None
    assert rows[1].reject_reason is None


def test_dense_rank_ties_and_no_overflow(spark):
    totals = spark.createDataFrame(
        [("A", 0), ("B", 0), ("C", 1), ("D", 1), ("E", 2), ("F", 3_000_000_000)],
        "airport string, passengers long")
    ranks = {r.airport: r.rank for r in pop.popularity_rank(totals).collect()}
    assert ranks == {"A": 0, "B": 0, "C": 1, "D": 1, "E": 2, "F": 3}
    market_rows = spark.createDataFrame(
        [(2_000_000_000, "X", "Y"), (2_000_000_000, "X", "X"), (None, "X", "Z")],
        "passengers long, origin string, dest string")
    got = {r.airport: r.passengers for r in pop.airport_passengers(market_rows).collect()}
    assert got == {"X": 6_000_000_000, "Y": 2_000_000_000}


def test_fit_recovers_an_exact_zipf_law(spark):
    totals = spark.createDataFrame([(f"A{i:03d}", int(1_000_000 / i)) for i in range(1, 200)],
                                   "airport string, passengers long")
    row = pop.popularity_fit(totals).first()
    assert row.n == 199
    assert abs(row.zipf_slope + 1) < 0.01 and row.zipf_r2 > 0.999


def test_passengers_are_as_late_as_their_month(spark):
    carried = spark.createDataFrame([(2008, 1, "AAA", "BBB", 10), (2008, 1, "AAA", "BBB", 20), (2008, 2, "AAA", "BBB", 5),
                                     (2008, 1, "BBB", "AAA", 0), (2008, 1, "CCC", "AAA", None)],
                                    "year int, month int, origin string, dest string, passengers long")
    flights = spark.createDataFrame([(2008, 1, "AAA", "BBB", 4.0), (2008, 1, "AAA", "BBB", 0.0)],
                                    "year int, month int, origin string, dest string, arr_delay_minutes double")
    found = {(r.origin, r.dest): tuple(r)[2:] for r in delays.passenger_delay(carried, flights).collect()}
    assert found == {("AAA", "BBB"): (35, 30, 60.0), ("BBB", "AAA"): (0, 0, 0.0)}
