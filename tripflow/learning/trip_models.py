"""Predict a trip's duration and tip from features known at pickup.

Trips with identical features are aggregated into one weighted row before fitting. The row count is
bounded by feature cardinality, so the cost per solver iteration does not grow with trip volume.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import create_scratch_folder
from tripflow.functions.macros import CARD_PAYMENT_TYPE
from tripflow.functions.numbers import compare_decimals
from tripflow.functions.times import is_weekend, midnight, trip_seconds
from tripflow.functions.trips import (
    MAX_SECONDS,
    TRIP_KEY_COLUMNS,
    has_plausible_distance,
    has_plausible_duration,
)

_CATEGORICAL_FEATURES = [
    "service_type",
    "vendorid",
    "pickup_borough",
    "dropoff_borough",
    "hour_kind",
]
_NUMERIC_FEATURES = ["log_miles", "log_miles_squared", "miles_missing"]
_HASH_BUCKETS = 512
_MIN_MILES = 0.1

# Regularization strength as an equivalent trip count, so its effect shrinks with more data.
_DURATION_PRIOR_TRIPS = 10
_TIP_PRIOR_TRIPS = 50


def fit_duration_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a linear regression for ``log(actual_seconds)``. Return None if there are no trips."""
    weighted_df = (
        with_features(trips)
        .groupBy(*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)
        .agg(
            F.count("*").alias("weight"), F.avg(F.log("actual_seconds")).alias("label")
        )
    )
    return _fit(LinearRegression(solver="normal"), weighted_df, _DURATION_PRIOR_TRIPS)


def fit_tip_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for ``generous``. Return None if there are no trips."""
    weighted_df = (
        with_features(trips)
        .groupBy(
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
            F.col("generous").cast("double").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return _fit(
        LogisticRegression(family="binomial", tol=1e-4), weighted_df, _TIP_PRIOR_TRIPS
    )


def predict_durations(facts: DataFrame, split_day: date) -> DataFrame:
    """Train on plausible trips before ``split_day`` and predict durations from that day onwards."""
    trips = facts.filter(has_plausible_duration() & has_plausible_distance())
    clipped_log_seconds = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(math.log(MAX_SECONDS))
    )
    return _backtest(
        trips.withColumn("actual_seconds", trip_seconds()),
        split_day,
        fit_duration_model,
        F.exp(clipped_log_seconds),
    ).select(
        *TRIP_KEY_COLUMNS,
        "actual_seconds",
        F.col("predicted").alias("predicted_seconds"),
    )


def predict_generous_tips(facts: DataFrame, split_day: date) -> DataFrame:
    """Predict the probability that a card payment includes a tip of at least 20%.

    Trains on payments before ``split_day`` and scores those from that day onwards.
    """
    tip = F.col("tip_amount")
    fare = F.col("fare_amount")
    trips = facts.filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE) & (fare > 0) & tip.isNotNull()
    )
    return _backtest(
        trips.withColumn(
            "generous", compare_decimals(lambda a, b: a * 5 >= b, tip, fare)
        ),
        split_day,
        fit_tip_model,
        vector_to_array(F.col("probability"))[1],
    ).select(*TRIP_KEY_COLUMNS, "generous", F.col("predicted").alias("probability"))


def with_features(trips: DataFrame) -> DataFrame:
    """Add the model feature columns. Log distance is binned in steps of 0.1."""
    miles = F.greatest(F.col("trip_distance").cast("double"), F.lit(_MIN_MILES))
    log_miles = F.when(has_plausible_distance(), F.rint(F.log(miles) * 10) / 10)
    return trips.withColumn("binned_miles", log_miles).withColumns(
        {
            "hour_kind": F.hour("pickup_datetime")
            + is_weekend("pickup_datetime").cast("int") * 24,
            "log_miles": F.zeroifnull("binned_miles"),
            "log_miles_squared": F.zeroifnull("binned_miles") ** 2,
            "miles_missing": F.isnull("binned_miles").cast("double"),
        }
    )


def _fit(
    estimator: Predictor, weighted_df: DataFrame, prior_trips: int
) -> PipelineModel | None:
    # Feature hashing needs no vocabulary, so it handles unseen, null and high-cardinality values.
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_HASH_BUCKETS,
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=["categories", *_NUMERIC_FEATURES], outputCol="features"
    )
    with create_scratch_folder(weighted_df.sparkSession) as folder:
        train_df = folder.store(weighted_df)
        trip_count = train_df.agg(F.sum("weight")).first()[0]
        if not trip_count:
            return None
        estimator.setParams(
            weightCol="weight", regParam=prior_trips / trip_count, standardization=False
        )
        return Pipeline(stages=[hasher, assembler, estimator]).fit(train_df)


def _backtest(
    trips: DataFrame,
    split_day: date,
    fit_model: Callable[[DataFrame], PipelineModel | None],
    prediction_expr: Column,
) -> DataFrame:
    """Train on trips before ``split_day`` and return later trips with a ``predicted`` column."""
    is_train = F.col("pickup_datetime") < midnight(split_day)
    model = fit_model(trips.filter(is_train))
    test_df = trips.filter(~is_train)
    if model is None:
        return test_df.filter(F.lit(False)).withColumn(
            "predicted", F.lit(None).cast("double")
        )
    return model.transform(with_features(test_df)).withColumn(
        "predicted", prediction_expr
    )
