"""Reports on for-hire rides and the bases that dispatch them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import materialize
from tripflow.functions.text import normalize_base_number, valid_base_number
from tripflow.functions.times import month_of, trip_seconds, within_days
from tripflow.functions.trips import ROUTE_COLUMNS, has_plausible_duration
from tripflow.operators.graphs import connected_components
from tripflow.operators.intervals import count_events_with_neighbours
from tripflow.operators.quantiles import percentiles_of_few_values
from tripflow.operators.ranking import top_groups
from tripflow.plans import marts

# Divides a day evenly, so no time bucket of this length spans two months.
POOLING_SECONDS = 300


def distinct_bases(rides: DataFrame) -> DataFrame:
    """Return the distinct raw affiliated base numbers, including null."""
    return rides.select("affiliated_base_number").distinct()


def active_bases(rides: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the affiliated bases with a pickup in the given date range (inclusive).

    Filters on ``pickup_date`` when present, since partition pruning requires the partition column.
    """
    if "pickup_date" in rides.columns:
        return distinct_bases(
            rides.filter(F.col("pickup_date").between(start_date, end_date))
        )
    return distinct_bases(
        rides.filter(within_days("pickup_datetime", start_date, end_date))
    )


def count_missing_locations(rides: DataFrame) -> DataFrame:
    """Count the raw rides whose pickup and dropoff location IDs are both null."""
    rides_without_locations = rides.filter(
        "pulocationid IS NULL AND dolocationid IS NULL"
    )
    return rides_without_locations.agg(F.count("*").alias("trips"))


def model_counts(staged_rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Count all staged rides and those that qualify for the fact table, in a single pass."""
    return marts.join_zones(staged_rides, marts.known_zones(zones), "left").selectExpr(
        "count(*) AS staged_trips",
        "count(pickup_borough, dropoff_borough) AS known_zone_trips",
    )


def busiest_month(facts: DataFrame) -> DataFrame:
    monthly_counts = (
        facts.filter("pickup_datetime IS NOT NULL")
        .groupBy(month_of("pickup_datetime").alias("pickup_month"))
        .agg(F.count("*").alias("trips"))
    )
    return top_groups(monthly_counts, "trips", ties=["pickup_month"])


def base_monthly_activity(rides: DataFrame) -> DataFrame:
    """Return each dispatching base's monthly rides and status (new, continuing or returning)."""
    # Track active days in a bitmask to avoid a distinct count over all rides.
    raw_base_activity = (
        rides.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "dispatching_base_num", month_of("pickup_datetime").alias("pickup_month")
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(_is_shared()).alias("shared_trips"),
            F.expr("bit_or(shiftleft(1L, day(pickup_datetime))) AS days"),
        )
    )
    previous_active_month = F.lag("pickup_month").over(
        Window.partitionBy("base_num").orderBy("pickup_month")
    )
    status = (
        F.when(previous_active_month.isNull(), "new")
        .when(
            F.add_months(previous_active_month, 1) == F.col("pickup_month"),
            "continuing",
        )
        .otherwise("returning")
    )
    return (
        raw_base_activity.filter("trim(dispatching_base_num) != ''")
        .groupBy(
            normalize_base_number("dispatching_base_num").alias("base_num"),
            "pickup_month",
        )
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("shared_trips").alias("shared_trips"),
            F.bit_count(F.bit_or("days")).cast("bigint").alias("active_days"),
            F.count("*").alias("spellings"),
        )
        .withColumn("status", status)
    )


def affiliation_groups(rides: DataFrame) -> DataFrame:
    """Find connected components of the base affiliation graph, keyed by lowest base number."""
    raw_pairs = rides.select(
        "dispatching_base_num", "affiliated_base_number"
    ).distinct()
    edges = materialize(
        raw_pairs.select(*map(valid_base_number, raw_pairs.columns)).toDF(
            "source", "target"
        )
    )
    components = connected_components(edges).toDF("base_num", "group_id")
    member_counts = components.groupBy("group_id").agg(F.count("*").alias("others"))
    return (
        edges.selectExpr("explode(array(source, target)) AS base_num")
        .filter("base_num IS NOT NULL")
        .distinct()
        .join(components, "base_num", "left")
        .withColumn("group_id", F.coalesce("group_id", "base_num"))
        .join(member_counts, "group_id", "left")
        .selectExpr("base_num", "group_id", "coalesce(others, 0) + 1 AS group_size")
    )


def poolable_rides(facts: DataFrame) -> DataFrame:
    """Count rides within five minutes of another on the same route, and those flagged as shared."""
    rides = facts.filter("pickup_datetime IS NOT NULL").select(
        *ROUTE_COLUMNS,
        "pickup_datetime",
        "dropoff_datetime",
        "dispatching_base_num",
        "affiliated_base_num",
        "sr_flag",
    )
    shared_count = F.count_if(_is_shared()).alias("shared")
    bucket_counts = count_events_with_neighbours(
        rides.distinct(),
        ROUTE_COLUMNS,
        "pickup_datetime",
        POOLING_SECONDS,
        shared_count,
    )
    return bucket_counts.groupBy(
        "pickup_locationid", month_of("first_time").alias("pickup_month")
    ).agg(
        F.sum("events").alias("rides"),
        F.sum("accompanied").alias("poolable_rides"),
        F.sum("shared").alias("shared_rides"),
    )


def route_travel_times(facts: DataFrame) -> DataFrame:
    """Return median and p90 travel times per route, ranked by descending p90 per pickup zone."""
    trip_durations = facts.filter(has_plausible_duration()).withColumn(
        "seconds", trip_seconds()
    )
    target_percentiles = {"median_seconds": 50, "p90_seconds": 90}
    rank_window = Window.partitionBy("pickup_locationid").orderBy(F.desc("p90_seconds"))
    routes = percentiles_of_few_values(
        trip_durations, ROUTE_COLUMNS, "seconds", target_percentiles
    )
    return routes.withColumn("slow_rank", F.rank().over(rank_window))


def _is_shared() -> Column:
    return F.col("sr_flag") >= 1
