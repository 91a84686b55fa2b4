"""Linear models of arrival delays, with an effect for every code of some columns.

The models are ridge regressions: least squares plus a penalty on the squared effects, which
draws the effects of rare codes towards zero. Spark fits them in one pass over the flights;
what reaches the driver grows with the number of codes, not of flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Codes known at take-off whose effects are learned.
TAKE_OFF_CODES = ["airline_id", "origin", "dest", "weekday", "hour"]
#: Weight of the penalty. An effect seen on this many flights is drawn halfway to zero.
PENALTY = 50.0


def fit_effects(rows: DataFrame, label: str, codes: list[str], numbers: list[str] = (),
                penalty: float = 1.0) -> PipelineModel:
    """Fit ``label`` as a base plus an effect for each code of ``codes`` and a slope for each of ``numbers``.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared effects and
    slopes; the base is free. Codes that the fit hasn't seen have an effect of zero."""
    n, spread = rows.agg(F.count("*"), F.stddev_pop(label)).first()
    if not n:
        raise ValueError("there are no rows to learn from")
    indexer = StringIndexer(inputCols=codes, outputCols=[f"{c}_index" for c in codes], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{c}_effect" for c in codes])
    features = VectorAssembler(inputCols=[*numbers, *encoder.getOutputCols()], outputCol="features")
    # Spark weighs the penalty on the scale of a label whose standard deviation is 1.
    model = LinearRegression(labelCol=label, predictionCol="predicted", regParam=penalty / n * spread,
                             standardization=False, tol=1e-12, maxIter=1000)
    return Pipeline(stages=[indexer, encoder, features, model]).fit(rows)


def effects_of(model: PipelineModel, code: str, codes: list[str], n_numbers: int = 0) -> dict[str, float]:
    """The fitted effect of every known code of one column."""
    labels, place = model.stages[0].labelsArray, codes.index(code)
    start = n_numbers + sum(len(known) for known in labels[:place])
    return dict(zip(labels[place], model.stages[-1].coefficients.toArray()[start:].tolist()))


def known_at_take_off(flights: DataFrame) -> DataFrame:
    """``flights`` with what a forecast may use: codes as text, none of them null."""
    hour = F.substring("crs_dep_time", 1, 2)
    known = {"hour": hour, **{c: F.col(c).cast("string") for c in TAKE_OFF_CODES if c != "hour"}}
    return flights.select("*", F.struct(*[F.coalesce(F.nullif(v, F.lit("")), F.lit("none")).alias(c) for c, v in known.items()]).alias("known"))


def fit_arrival_delay(flights: DataFrame) -> PipelineModel:
    """Learn the arrival delay of flights from their departure delay and TAKE_OFF_CODES."""
    rows = known_at_take_off(flights).select("known.*", "dep_delay", "arr_delay")
    return fit_effects(rows, "arr_delay", TAKE_OFF_CODES, ["dep_delay"], PENALTY)


def predict_arrival_delay(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """``flights`` with the ``predicted`` arrival delay in minutes. No arrival field is read."""
    rows = known_at_take_off(flights).select(F.struct(*flights.columns).alias("flight"), "known.*", "dep_delay")
    return model.transform(rows).select("flight.*", "predicted")
