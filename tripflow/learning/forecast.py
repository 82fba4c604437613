"""Top-down forecasting of daily pickups per zone.

Zone-level counts are noisy, while citywide totals and each zone's share of them are stable. The
forecast is therefore the citywide level for the day of the week multiplied by the zone's share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import materialize
from tripflow.functions.times import day_of, is_weekend, midnight

LEVEL_WEEKS = 12
SHARE_HALF_LIFE_DAYS = 180

# Prior strength: the trip count at which a zone's own weekend or weekday share gets 50% weight.
_DAY_TYPE_PRIOR_TRIPS = 30


def backtest_zone_demand(
    facts: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Backtest the forecast from ``first_day``, alongside actuals and a seasonal naive baseline.

    Only earlier pickups are used for training. The baseline repeats the last week of that history.
    """
    daily_counts = materialize(
        facts.filter(F.col("pickup_datetime") < midnight(first_day + timedelta(days)))
        .groupBy("pickup_locationid", day_of("pickup_datetime"))
        .count()
        .toDF("locationid", "day", "trips")
    )
    history = daily_counts.filter(F.col("day") < first_day)
    last_week = history.filter(F.col("day") >= first_day - timedelta(7)).select(
        "locationid",
        F.weekday("day").alias("weekday"),
        F.col("trips").alias("naive_trips"),
    )
    actuals = daily_counts.filter(F.col("day") >= first_day)
    join_keys = ["locationid", "forecast_date"]
    return (
        forecast_zone_demand(history, first_day, days)
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(last_week, ["locationid", "weekday"], "left")
        .join(actuals.toDF(*join_keys, "actual_trips"), join_keys, "left")
        .select(*join_keys, "actual_trips", "naive_trips", "predicted_trips")
        .fillna(0)
    )


def forecast_zone_demand(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast ``predicted_trips`` per ``locationid`` and ``forecast_date``.

    ``history`` must contain ``trips`` per ``locationid`` and ``day``.
    """
    history = history.withColumn("age", F.datediff(F.lit(first_day), "day"))
    forecast_dates = F.explode(F.lit([first_day + timedelta(n) for n in range(days)]))
    return (
        _compute_zone_shares(history)
        .withColumn("forecast_date", forecast_dates)
        .filter(F.col("weekend") == is_weekend("forecast_date"))
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(_compute_city_levels(history), "weekday", "left")
        .selectExpr(
            "locationid",
            "forecast_date",
            "coalesce(level * share, 0) AS predicted_trips",
        )
    )


def _compute_city_levels(history: DataFrame) -> DataFrame:
    """Compute the median of recent citywide totals for each day of the week.

    The median is robust to gaps in a vendor's reporting. Days without trips count as zero, back to
    the earliest week with data.
    """
    week_no = F.expr("(age - 1) DIV 7")
    recent_totals = [
        F.sum(F.when(week_no == n, F.col("trips")).otherwise(0))
        for n in range(LEVEL_WEEKS)
    ]
    num_weeks = F.least(F.max(week_no) + 1, F.lit(LEVEL_WEEKS)).cast("int")
    return (
        history.groupBy(F.weekday("day").alias("weekday"))
        .agg(F.slice(F.array(*recent_totals), 1, num_weeks).alias("totals"))
        .select("weekday", F.explode("totals").alias("total"))
        .groupBy("weekday")
        .agg(F.median("total").alias("level"))
    )


def _compute_zone_shares(history: DataFrame) -> DataFrame:
    """Compute each zone's weekend and weekday trip ``share``, shrunk towards its overall share."""
    decayed_trips = F.col("trips") * F.pow(0.5, F.col("age") / SHARE_HALF_LIFE_DAYS)
    zone_totals = history.groupBy("locationid").agg(
        F.sum(decayed_trips).alias("overall"),
        F.sum(F.when(is_weekend("day"), decayed_trips).otherwise(0)).alias("weekends"),
    )
    day_type_totals = zone_totals.selectExpr(
        "locationid",
        "overall",
        "stack(2, true, weekends, false, greatest(overall - weekends, 0)) AS (weekend, own)",
    )

    def sum_citywide(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("weekend"))

    overall_share = F.try_divide("overall", sum_citywide("overall"))
    expected_trips = overall_share * sum_citywide("own")
    lift = (F.col("own") + _DAY_TYPE_PRIOR_TRIPS) / (
        expected_trips + _DAY_TYPE_PRIOR_TRIPS
    )
    return day_type_totals.select(
        "locationid", "weekend", (overall_share * lift).alias("share")
    )
