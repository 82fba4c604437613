"""Estimate each service's tariff with ordinary least squares."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions.times import trip_seconds
from tripflow.functions.trips import has_plausible_distance, has_plausible_duration
from tripflow.operators.frames import create_small_frame

STANDARD_RATE = 1
MAX_FARE = 200

_SCALE_FACTOR = 10**9
_FIXED_POINT_SQL = (
    f"CAST(CAST({{}} AS decimal(12,9)) * {_SCALE_FACTOR} AS decimal(12,0))"
)
_AMOUNT_COLUMNS = {"miles": "trip_distance", "fare": "fare_amount"}

# Terms to sum over trips pre-aggregated by distance and fare. Amounts are integers scaled by 1e9.
_MOMENTS = {
    "trips": "trips",
    "miles": "miles * trips",
    "seconds": "seconds",
    "fare": "fare * trips",
    "miles_miles": "miles * miles * trips",
    "miles_seconds": "miles * seconds",
    "miles_fare": "miles * fare * trips",
    "seconds_seconds": "squared_seconds",
    "seconds_fare": "seconds * fare",
    "fare_fare": "fare * fare * trips",
}
_RESULT_COLUMNS = {
    "service_type": "string",
    "trips": "bigint",
    **dict.fromkeys(["base_fare", "per_mile", "per_minute", "rmse"], "double"),
}


def fit_tariffs(facts: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` to standard-rate trips.

    Exact sums of products are computed in one pass, and the normal equations are solved with
    rational arithmetic. The result is therefore independent of partitioning, and a singular system
    is reliably detected and yields nulls.
    """
    fare = F.col("fare_amount")
    is_metered = (
        (F.col("ratecodeid") == STANDARD_RATE) & (fare > 0) & (fare <= MAX_FARE)
    )
    seconds = trip_seconds()
    # Distance/fare pairs have low cardinality, so multiply decimals per pair rather than per trip.
    pair_totals = (
        facts.filter(is_metered & has_plausible_distance() & has_plausible_duration())
        .groupBy("service_type", "trip_distance", "fare_amount")
        .agg(
            F.count("*").alias("trips"),
            F.sum(seconds).alias("seconds"),
            F.sum(seconds * seconds).cast("decimal(28,0)").alias("squared_seconds"),
        )
        .selectExpr(
            "*",
            *[
                f"{_FIXED_POINT_SQL.format(c)} AS {name}"
                for name, c in _AMOUNT_COLUMNS.items()
            ],
        )
    )
    moments = pair_totals.groupBy("service_type").agg(
        *[F.expr(f"sum({product}) AS {name}") for name, product in _MOMENTS.items()]
    )
    fits = [
        (sums.service_type, sums.trips, *_solve_least_squares(sums))
        for sums in moments.collect()
    ]
    return create_small_frame(facts.sparkSession, fits, _RESULT_COLUMNS)


def _solve_least_squares(sums: Row) -> tuple[float | None, ...]:
    def mean(*terms: str) -> Fraction:
        scale = math.prod(_SCALE_FACTOR for term in terms if term in _AMOUNT_COLUMNS)
        return Fraction(sums["_".join(terms)]) / scale / sums.trips

    def covariance(a: str, b: str) -> Fraction:
        return mean(a, b) - mean(a) * mean(b)

    var_miles = covariance("miles", "miles")
    var_seconds = covariance("seconds", "seconds")
    cov_miles_seconds = covariance("miles", "seconds")
    determinant = var_miles * var_seconds - cov_miles_seconds**2
    if determinant == 0:
        return None, None, None, None
    cov_miles_fare = covariance("miles", "fare")
    cov_seconds_fare = covariance("seconds", "fare")
    per_mile = (
        cov_miles_fare * var_seconds - cov_seconds_fare * cov_miles_seconds
    ) / determinant
    per_second = (
        cov_seconds_fare * var_miles - cov_miles_fare * cov_miles_seconds
    ) / determinant
    base_fare = mean("fare") - per_mile * mean("miles") - per_second * mean("seconds")
    mse = (
        covariance("fare", "fare")
        - per_mile * cov_miles_fare
        - per_second * cov_seconds_fare
    )
    return float(base_fare), float(per_mile), float(per_second * 60), math.sqrt(mse)
