"""Models computed directly from the source tables, without materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FHV
from tripflow.plans import marts
from tripflow.plans.staging import (
    RawFeeds,
    stage_fhv_trips,
    stage_taxi_trips,
    deduplicate_records,
)
from tripflow.sources.dataset import Dataset


def taxi_facts(
    spark: SparkSession, data_dir: str, through: str = "congestion_surcharge"
) -> DataFrame:
    """Build the taxi facts. Record columns after ``through`` are pruned and never read."""
    dataset = Dataset(spark, data_dir)
    staged = stage_taxi_trips(dataset.taxi_feeds(), through)
    return marts.fact_trips(staged, marts.dim_zones(dataset.zone_lookup()))


def light_taxi_facts(spark: SparkSession, data_dir: str, through: str) -> DataFrame:
    """Like :func:`taxi_facts`, but omit trip keys and keep amounts as equivalent doubles.

    Suitable for jobs that only compare, group or take logarithms of amounts.
    """
    dataset = Dataset(spark, data_dir)
    records = deduplicate_records(dataset.taxi_feeds(), through)
    return marts.fact_trips(records, marts.dim_zones(dataset.zone_lookup()))


def taxi_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the taxi facts with only the service, vendor, time and zone columns."""
    return light_taxi_facts(spark, data_dir, through="dropoff_locationid")


def fhv_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    staged = stage_fhv_trips(dataset.trips(FHV))
    return marts.fact_fhv_trips(staged, marts.dim_zones(dataset.zone_lookup()))


def revenue_of_feeds(feeds: RawFeeds, zones: DataFrame) -> DataFrame:
    """Compute monthly zone revenue. Skipping the per-trip decimal conversion halves the work."""
    return marts.monthly_zone_revenue(
        marts.fact_trips(deduplicate_records(feeds), zones)
    )
