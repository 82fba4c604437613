"""Report queries that run on a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FHV, GREEN
from tripflow.plans.marts import dim_zones
from tripflow.plans.on_demand import (
    fhv_facts,
    light_taxi_facts,
    taxi_facts,
    taxi_routes,
)
from tripflow.plans.staging import stage_fhv_trips
from tripflow.reports import demand, for_hire, network, revenue, sketches
from tripflow.sources.database import session_database, unique_table_name
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse


def fact_trips_in_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Count the taxi fact rows with a pickup in the given years."""
    return demand.count_trips_in_years(taxi_routes(spark, data_dir), years)


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of taxi trips for the yellow and green services."""
    return demand.service_share(taxi_routes(spark, data_dir))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report taxi demand by weekday and hour for each service and borough."""
    return demand.weekly_profile(taxi_routes(spark, data_dir))


def daily_trips_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily taxi trip trends for every file month with data, and flag sudden dips."""
    date_spine = demand.delivered_days(Dataset(spark, data_dir).taxi_feeds())
    return demand.daily_trend(taxi_routes(spark, data_dir), date_spine)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent taxi trips per service and day."""
    return demand.peak_concurrency(taxi_routes(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by pickup zone, with subtotals by borough and service."""
    return revenue.rollup(taxi_facts(spark, data_dir, through="total_amount"))


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each zone."""
    return revenue.zone_growth(taxi_facts(spark, data_dir, through="total_amount"))


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five pickup zones by revenue for each service and month."""
    return revenue.top_zones(taxi_facts(spark, data_dir, through="total_amount"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trip counts by payment type, along with the card tip rate."""
    return revenue.payment_mix(taxi_facts(spark, data_dir, through="payment_type"))


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare percentiles per service and month."""
    return revenue.fare_percentiles(
        light_taxi_facts(spark, data_dir, through="fare_amount")
    )


def fhv_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct affiliated bases across all for-hire rides."""
    return for_hire.distinct_bases(Dataset(spark, data_dir).trips(FHV))


def fhv_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the for-hire rides whose pickup and dropoff location IDs are both null."""
    return for_hire.count_missing_locations(Dataset(spark, data_dir).trips(FHV))


def fhv_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged for-hire rides and those between known zones."""
    dataset = Dataset(spark, data_dir)
    return for_hire.model_counts(
        stage_fhv_trips(dataset.trips(FHV)), dim_zones(dataset.zone_lookup())
    )


def busiest_fhv_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the most for-hire rides between known zones."""
    return for_hire.busiest_month(fhv_facts(spark, data_dir))


def fhv_base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly activity by normalized dispatching base number."""
    return for_hire.base_monthly_activity(Dataset(spark, data_dir).trips(FHV))


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the bases that are linked by dispatching each other's vehicles."""
    return for_hire.affiliation_groups(Dataset(spark, data_dir).trips(FHV))


def fhv_poolable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of poolable for-hire rides with the number flagged as shared."""
    return for_hire.poolable_rides(fhv_facts(spark, data_dir))


def fhv_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 for-hire travel times for every route."""
    return for_hire.route_travel_times(fhv_facts(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table across all three services."""
    return network.pair_flows(taxi_routes(spark, data_dir), fhv_facts(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones with PageRank over the taxi trip graph."""
    return network.flow_rank(taxi_routes(spark, data_dir))


def zone_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths between all connected zones, weighted by median taxi travel time."""
    return network.travel_time_matrix(taxi_routes(spark, data_dir))


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches per pickup zone and month, then estimate distinct bases."""
    base_sketches = sketches.base_sketches(Dataset(spark, data_dir).trips(FHV))
    return sketches.estimate_bases(
        Warehouse.temporary(spark).replace("base_sketches", base_sketches)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance percentiles per taxi service and pickup zone."""
    return sketches.distance_quantiles(Dataset(spark, data_dir).taxi_feeds())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's most frequent routes, with approximate counts."""
    return sketches.frequent_routes(Dataset(spark, data_dir).all_feeds())
