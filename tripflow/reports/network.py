"""Graph analytics on the zone-to-zone trip network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import FHV
from tripflow.functions.times import trip_seconds
from tripflow.functions.trips import (
    ROUTE_COLUMNS,
    counts_by_service,
    has_plausible_duration,
)
from tripflow.operators.graphs import shortest_paths, pagerank
from tripflow.operators.quantiles import percentiles_of_few_values


def pair_flows(taxi_facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Build the origin-destination table for all services, with net flow (trips minus reverse)."""
    fhv_trips = fhv_facts.select(*ROUTE_COLUMNS, F.lit(FHV.label).alias("service_type"))
    routes = (
        taxi_facts.select(*fhv_trips.columns)
        .unionByName(fhv_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(*counts_by_service(), F.count("*").alias("trips"))
    )
    trips = F.col("trips")
    reverse_trips = (
        F.sum(trips).over(
            Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
        )
        - trips
    )
    is_same_zone = F.col("pickup_locationid") == F.col("dropoff_locationid")
    return routes.withColumns(
        {
            "fhv_share": F.col("fhv_count") / trips,
            "net_trips": F.when(is_same_zone, 0).otherwise(trips - reverse_trips),
        }
    )


def flow_rank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank score, with routes weighted by trip count."""
    edges = facts.groupBy(*ROUTE_COLUMNS).count().toDF("source", "target", "weight")
    return pagerank(edges, damping).toDF("locationid", "score")


def travel_time_matrix(facts: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find shortest paths by median travel time, using routes with at least ``min_trips`` trips."""
    trip_durations = facts.filter(has_plausible_duration()).withColumn(
        "seconds", trip_seconds()
    )
    routes = percentiles_of_few_values(
        trip_durations, ROUTE_COLUMNS, "seconds", {"median": 50}
    )
    edges = routes.filter(F.col("trips") >= min_trips).select(*ROUTE_COLUMNS, "median")
    paths = shortest_paths(edges.toDF("source", "target", "weight"))
    return paths.toDF("from_locationid", "to_locationid", "travel_seconds", "legs")
