"""Entry points that run each model on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FHV
from tripflow.learning import (
    anomalies,
    clusters,
    forecast,
    missing_zones,
    tariff,
    trip_models,
)
from tripflow.plans.marts import dim_zones
from tripflow.plans.on_demand import light_taxi_facts, taxi_routes
from tripflow.plans.staging import stage_fhv_trips
from tripflow.sources.dataset import Dataset

SPLIT_DAY = date(2020, 1, 1)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's base fare and its per-mile and per-minute rates."""
    return tariff.fit_tariffs(light_taxi_facts(spark, data_dir, through="fare_amount"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, split_day: date = SPLIT_DAY
) -> DataFrame:
    """Train on trips before ``split_day`` and predict durations from that day onwards."""
    facts = light_taxi_facts(spark, data_dir, through="trip_distance")
    return trip_models.predict_durations(facts, split_day)


def generous_tip_model(
    spark: SparkSession, data_dir: str, split_day: date = SPLIT_DAY
) -> DataFrame:
    """Train on card payments before ``split_day`` and predict tips of 20% or more for the rest."""
    facts = light_taxi_facts(spark, data_dir, through="payment_type")
    return trip_models.predict_generous_tips(facts, split_day)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return clusters.cluster_zones(taxi_routes(spark, data_dir))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2020, 1, 18)
) -> DataFrame:
    """Forecast two weeks of daily taxi pickups for every zone."""
    return forecast.backtest_zone_demand(taxi_routes(spark, data_dir), first_day)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every taxi trip for meter faults and overcharging that fixed rules miss."""
    return anomalies.score_trips(
        light_taxi_facts(spark, data_dir, through="total_amount")
    )


def fhv_missing_zone_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all for-hire rides with missing pickup and dropoff zones imputed."""
    dataset = Dataset(spark, data_dir)
    staged = stage_fhv_trips(dataset.trips(FHV))
    return missing_zones.impute_zones(staged, dim_zones(dataset.zone_lookup()))


def fhv_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported and imputed pickups per zone across the for-hire feed."""
    return missing_zones.compute_zone_coverage(
        fhv_missing_zone_estimate(spark, data_dir)
    )
