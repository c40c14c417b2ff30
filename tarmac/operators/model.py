"""A departure delay model: learn from past flights, score held-out flights.

Features are the flight's airline, origin, destination, route, month and weekday, one-hot encoded
(unseen values get their own slot), and the target is the departure measure the origin
report averages.  The model is a ridge-regularised linear regression trained
with Spark ML, so fitting is a distributed aggregation over the training rows; only the
category dictionaries (bounded by the airport and carrier dimensions) and the coefficient
vector live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from tarmac.functions import departure_measure, trim_key
from tarmac.operators.cleaning import counted

FEATURES = ["airline", "origin", "destination", "route", "month", "weekday"]
# What names a scored flight, with its airline and month.
FLIGHT = ["flight_num", "year", "day"]


def delay_examples(flights: DataFrame) -> DataFrame:
    """Flights that departed, among those the origin report counts, with features, date and target.

    Flights without a departure delay (``NA``: cancelled) have nothing to learn or to predict.
    """
    rows = flights.filter(counted(["year", "day_of_month", "destination"]) & ~trim_key("dep_delay").eqNullSafe("NA"))
    return rows.select(
        F.col("airline"), trim_key("origin").alias("origin"), F.col("destination"),
        trim_key("month").alias("month"), trim_key("day_of_week").alias("weekday"),
        F.concat_ws("-", trim_key("origin"), "destination").alias("route"), "flight_num",
        trim_key("year").alias("year"), trim_key("day_of_month").alias("day"),
        departure_measure("dep_delay").cast("double").alias("departure"))


def delay_model(reg_param: float = 0.1, max_iter: int = 50) -> Pipeline:
    """The unfitted pipeline: index and one-hot encode the features, then a linear fit."""
    indexer = StringIndexer(inputCols=[f"{c}_key" for c in FEATURES], outputCols=[f"{c}_ix" for c in FEATURES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="departure", predictionCol="predicted",
                                  regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, regression])


def _keyed(df: DataFrame) -> DataFrame:
    # Category values become non-empty labels (ML attribute names may not be empty).
    return df.select("*", *[F.concat(F.lit("="), F.coalesce(F.col(c), F.lit(""))).alias(f"{c}_key") for c in FEATURES])


def fit_delay_model(train: DataFrame, **params) -> PipelineModel:
    return delay_model(**params).fit(_keyed(train))


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Held-out flights with their actual and predicted departure delay."""
    return model.transform(_keyed(flights)).select(*FLIGHT, *FEATURES, "departure", "predicted")


def no_scores(flights: DataFrame) -> DataFrame:
    """The columns of ``score_flights`` without rows."""
    return flights.limit(0).select(*FLIGHT, *FEATURES, "departure", F.lit(None).cast("double").alias("predicted"))


def split_by_latest_year(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flights of earlier years, flights of the latest year), years compared as text."""
    latest = examples.agg(F.max("year")).first()[0]
    return examples.filter(F.col("year") < F.lit(latest)), examples.filter(F.col("year") == F.lit(latest))
