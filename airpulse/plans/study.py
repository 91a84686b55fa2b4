"""All questions of the flight study, answered in one report.

The flights are read once and added up by route, airline and weekday; every ranking is then
taken from that far smaller table. Only the trip question needs single flights and reads the
table again, narrowed to the trips asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.functions.flights import completed, endpoints
from airpulse.operators.ranking import top_k_per_group
from airpulse.plans.itineraries import REQUESTED_ITINERARIES_SQL, requested_itineraries
from airpulse.session import work_dir

REPORT_COLUMNS = ["question", "subject", "rank", "item", "value"]
#: What is added up: name -> (delay, whether only completed flights count).
MEASURES = {"known": ("arr_delay", False), "arr": ("arr_delay", True), "dep": ("dep_delay", True)}


def flight_sums(flights: DataFrame) -> DataFrame:
    """Flights, and the sum and number of each of MEASURES, by route, airline and weekday."""
    sums = [F.count("*").alias("n_flights")]
    for name, (delay, only_completed) in MEASURES.items():
        value = F.when(completed(), F.col(delay)) if only_completed else F.col(delay)
        sums += [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]
    return flights.groupBy("origin", "dest", "carrier", "airline_id", "weekday").agg(*sums)


def joined(*names: str) -> Column:
    return F.concat_ws("_", *names)


def _means(sums: DataFrame, question: str, subject: Column, item: Column, measure: str) -> DataFrame:
    total, n = F.sum(f"{measure}_sum"), F.sum(f"{measure}_n")
    return (sums.groupBy(subject.alias("subject"), item.alias("item")).agg((total / F.nullif(n, F.lit(0))).alias("value"))
                .filter("value IS NOT NULL").select(F.lit(question).alias("question"), "subject", "item", "value"))


def study_answers(spark: SparkSession, data_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` first answers to each question: busiest airports (1.1), airlines and weekdays by mean
    arrival delay (1.2, 1.3), carriers and destinations of the requested origins by mean departure
    delay (2.1, 2.2), airlines and the mean of the requested routes by arrival delay (2.3, 2.4), and
    the requested trips (3.2). The report replaces the one at ``out``."""
    path = out or work_dir(spark, "study_answers")
    # Read by seven questions, so it is stored; a fresh folder keeps earlier runs apart.
    stored = f"{work_dir(spark, 'study_sums')}/sums"
    flight_sums(tables.flights(spark, data_dir)).write.parquet(stored)
    sums = spark.read.parquet(stored)
    requests = tables.read_table(spark, data_dir, "route_requests")
    origins = requests.filter("dest IS NULL").select("origin").distinct()
    routes = requests.filter("dest IS NOT NULL").select("origin", "dest").distinct()
    at_origin, on_route = sums.join(origins, "origin", "left_semi"), sums.join(routes, ["origin", "dest"], "left_semi")
    nothing, origin, route = F.lit(""), F.col("origin"), joined("origin", "dest")

    ends = endpoints(sums, F.col("n_flights")).groupBy("airport").agg(F.sum("weight").cast("double").alias("value"))
    answers = [
        ends.select(F.lit("1.1").alias("question"), nothing.alias("subject"), F.col("airport").alias("item"), "value"),
        _means(sums, "1.2", nothing, F.col("airline_id"), "known"),
        _means(sums, "1.3", nothing, F.col("weekday").cast("string"), "known"),
        _means(at_origin, "2.1", origin, joined("carrier", "airline_id"), "dep"),
        _means(at_origin, "2.2", origin, F.col("dest"), "dep"),
        _means(on_route, "2.3", route, F.col("airline_id"), "arr"),
        _means(on_route, "2.4", route, nothing, "arr"),
        requested_itineraries(spark, data_dir).select(
            F.lit("3.2").alias("question"), F.col("route").alias("subject"),
            joined("leg1_flight_num", "leg2_flight_num").alias("item"), F.col("total_delay").alias("value")),
    ]
    every = answers[0]
    for answer in answers[1:]:
        every = every.unionByName(answer)
    best_first = F.when(F.col("question") == "1.1", -F.col("value")).otherwise(F.col("value"))
    report = top_k_per_group(every, ["question", "subject"], [best_first, "item"], k).select(*REPORT_COLUMNS)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_DONE = "cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL AND arr_delay_minutes IS NOT NULL"


def _mean_sql(question: str, subject: str, item: str, delay: str, where: str) -> str:
    return (f"SELECT '{question}' AS question, {subject} AS subject, {item} AS item, AVG({delay}) AS value "
            f"FROM ontime WHERE {delay} IS NOT NULL AND {where} GROUP BY ALL")


def study_answers_sql(trips: str) -> str:
    """The report in SQL; ``trips`` is the statement that answers the trip requests."""
    at_origin = f"{_DONE} AND origin IN (SELECT origin FROM route_requests WHERE dest IS NULL)"
    on_route = f"{_DONE} AND (origin, dest) IN (SELECT (origin, dest) FROM route_requests WHERE dest IS NOT NULL)"
    return " ".join(["WITH answers AS (", " UNION ALL ".join([
        "SELECT '1.1' AS question, '' AS subject, item, CAST(COUNT(*) AS DOUBLE) AS value FROM "
        "(SELECT origin AS item FROM ontime UNION ALL SELECT dest FROM ontime) GROUP BY item",
        _mean_sql("1.2", "''", "airline_id", "arr_delay", "TRUE"),
        _mean_sql("1.3", "''", "CAST(weekday AS VARCHAR)", "arr_delay", "TRUE"),
        _mean_sql("2.1", "origin", "carrier || '_' || airline_id", "dep_delay", at_origin),
        _mean_sql("2.2", "origin", "dest", "dep_delay", at_origin),
        _mean_sql("2.3", "origin || '_' || dest", "airline_id", "arr_delay", on_route),
        _mean_sql("2.4", "origin || '_' || dest", "''", "arr_delay", on_route),
        f"SELECT '3.2', route, leg1_flight_num || '_' || leg2_flight_num, total_delay FROM ({trips}) t",
    ]), """), ranked AS (
      SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY question, subject ORDER BY
        CASE WHEN question = '1.1' THEN -value ELSE value END, item) AS INTEGER) AS rank FROM answers)
    SELECT question, subject, rank, item, value FROM ranked WHERE rank <= 10"""])


STUDY_ANSWERS_SQL = study_answers_sql(REQUESTED_ITINERARIES_SQL)
