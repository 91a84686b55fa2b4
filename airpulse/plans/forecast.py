"""Forecasts of arrival delays, and airlines compared on equal terms."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.functions.flights import completed_flights
from airpulse.operators.forecast import effects_of, fit_arrival_delay, fit_effects, predict_arrival_delay
from airpulse.session import work_dir

FORECAST_COLUMNS = ["flight_date", "airline_id", "flight_num", "origin", "dest", "dep_delay", "arr_delay", "predicted"]


def arrival_delay_forecast(spark: SparkSession, data_dir: str, split: str = "2009-01-01",
                           model_path: str | None = None) -> DataFrame:
    """Learn from the completed flights before ``split``, store the model, and predict the
    arrival delay of every completed flight from then on with the stored model."""
    flights = completed_flights(tables.flights(spark, data_dir)).filter("dep_delay IS NOT NULL AND arr_delay IS NOT NULL")
    path = model_path or f"{work_dir(spark, 'arrival_delay_forecast')}/model"
    fit_arrival_delay(flights.filter(F.col("flight_date") < split)).write().overwrite().save(path)
    later = flights.filter(F.col("flight_date") >= split)
    return predict_arrival_delay(PipelineModel.load(path), later).select(*FORECAST_COLUMNS)


def airline_delay_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per airline, as given and after allowing for airports and days.

    The adjusted delay is what an airline would have had on the flights of all airlines. The
    fitted model meets the overall mean exactly, so it is that mean plus the airline's effect
    less the mean effect of the airlines over all flights."""
    codes = ["airline_id", "origin", "dest", "day"]
    flights = (tables.flights(spark, data_dir).filter("arr_delay IS NOT NULL")
               .select("airline_id", "origin", "dest", F.col("flight_date").cast("string").alias("day"), "arr_delay"))
    effects = effects_of(fit_effects(flights, "arr_delay", codes), "airline_id", codes)
    means = flights.groupBy("airline_id").agg(F.count("*").alias("n_flights"), F.avg("arr_delay").alias("avg_delay"))
    # One row per airline, here and below.
    known = means.join(F.broadcast(spark.createDataFrame(list(effects.items()), "airline_id string, effect double")), "airline_id")
    whole = known.agg((F.sum(F.col("n_flights") * (F.col("avg_delay") - F.col("effect"))) / F.sum("n_flights")).alias("rest"))
    return known.join(F.broadcast(whole)).select(
        "airline_id", "n_flights", "avg_delay", (F.col("effect") + F.col("rest")).alias("adjusted_delay"))
