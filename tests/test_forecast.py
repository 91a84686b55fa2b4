"""The learned delay models: held-out error, what they may look at, and an exact solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.functions.flights import completed_flights
from airpulse.plans import forecast


def known_flights(spark, data):
    rows = completed_flights(spark.read.parquet(f"{data}/ontime.parquet")).filter(
        "dep_delay IS NOT NULL AND arr_delay IS NOT NULL").toPandas()
    late = rows.flight_date.astype(str) >= "2009-01-01"
    return rows[~late], rows[late]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_error_stays_below_that_of_a_line(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    past, later = known_flights(spark, data)
    found = forecast.arrival_delay_forecast(spark, data).toPandas()
    assert len(found) == len(later) and found.predicted.notna().all()
    slope, base = np.polyfit(past.dep_delay, past.arr_delay, 1)
    line = np.sqrt(np.mean((base + slope * later.dep_delay - later.arr_delay) ** 2))
    assert np.sqrt(np.mean((found.predicted - found.arr_delay) ** 2)) <= 1.02 * line


def test_arrivals_change_no_prediction_and_new_codes_get_one(spark, small_dir, scratch):
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    later = F.col("flight_date") >= "2009-01-01"
    changed = flights.withColumns({
        "arr_delay": F.when(later, F.lit(777.0)).otherwise(F.col("arr_delay")),
        "arr_time": F.when(later, F.lit("0001")).otherwise(F.col("arr_time")),
        "carrier": F.lit("??")})
    unseen = flights.filter(later).limit(5).withColumns(
        {"origin": F.lit("???"), "airline_id": F.lit(None).cast("string"), "crs_dep_time": F.lit(None).cast("string")})
    changed.unionByName(unseen).write.parquet(f"{scratch}/ontime.parquet")
    keys = ["flight_date", "airline_id", "flight_num", "origin", "dest", "dep_delay", "predicted"]

    def predicted(folder):
        rows = forecast.arrival_delay_forecast(spark, folder).filter("origin <> '???'").select(*keys).collect()
        return sorted(map(repr, (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)))

    assert predicted(scratch) == predicted(small_dir)
    assert forecast.arrival_delay_forecast(spark, scratch).filter("predicted IS NULL").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_adjusted_delays_solve_the_penalised_least_squares(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{data}/ontime.parquet").filter("arr_delay IS NOT NULL").toPandas()
    codes = {c: sorted(rows[c].unique()) for c in ("airline_id", "origin", "dest", "flight_date")}
    size = 1 + sum(map(len, codes.values()))
    places, start = [np.zeros(len(rows), int)], 1
    for c, known in codes.items():
        places.append(start + rows[c].map({v: k for k, v in enumerate(known)}).to_numpy())
        start += len(known)
    normal, right = np.diag([0.0] + [1.0] * (size - 1)), np.zeros(size)
    for a in places:
        np.add.at(right, a, rows.arr_delay.to_numpy())
        for b in places:
            np.add.at(normal, (a, b), 1.0)
    solved = np.linalg.solve(normal, right)
    others = solved[0] + sum(solved[place] for place in places[2:]).mean()
    found = {r.airline_id: r for r in forecast.airline_delay_adjusted(spark, data).collect()}
    assert set(found) == set(codes["airline_id"])
    for k, airline in enumerate(codes["airline_id"]):
        own = rows.arr_delay[rows.airline_id == airline]
        assert found[airline].n_flights == len(own) and found[airline].avg_delay == pytest.approx(own.mean())
        assert found[airline].adjusted_delay == pytest.approx(others + solved[1 + k], rel=1e-7)
