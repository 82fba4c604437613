"""Data quality rules that flag anomalous trips in the fact table."""

from __future__ import annotations

from functools import reduce
from operator import add, or_, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import materialize
from tripflow.functions.numbers import reduce_decimals, compare_decimals
from tripflow.functions.times import trip_seconds
from tripflow.functions.trips import (
    ROUTE_COLUMNS,
    TRIP_KEY_COLUMNS,
    has_plausible_distance,
    has_plausible_duration,
)
from tripflow.operators.frames import broadcast_if_small
from tripflow.operators.quantiles import percentiles
from tripflow.sources.warehouse import Warehouse

# Equivalent to a maximum speed of 80 mph.
MIN_SECONDS_PER_MILE = 45

CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)
FLAGS = ("bad_duration", "bad_distance", "too_fast", "bad_total")


def total_mismatches(facts: DataFrame) -> DataFrame:
    """Return trips whose total is null or differs from their summed charges by a cent or more."""
    total_charges = reduce_decimals(add, *map(F.zeroifnull, CHARGES))
    difference = reduce_decimals(sub, F.col("total_amount"), F.col("charges"))
    cause = (
        F.when(F.isnull("total_amount"), "missing_total")
        .when(F.col("gap") == -F.col("congestion_surcharge"), "congestion_left_out")
        .otherwise("other")
    )
    # explode() blocks predicate pushdown, so the long sum is not inlined into the filter.
    return (
        facts.withColumn("charges", F.explode(F.array(total_charges)))
        .withColumn("gap", difference)
        .filter("coalesce(abs(gap) >= 0.01, true)")
        .select(
            *TRIP_KEY_COLUMNS, "total_amount", "charges", "gap", cause.alias("cause")
        )
    )


def flag_implausible(facts: DataFrame) -> DataFrame:
    """Add the non-null :data:`FLAGS` columns and ``is_implausible``, true if any flag is set."""
    seconds = trip_seconds()
    distance = F.col("trip_distance")
    exceeds_max_speed = compare_decimals(
        lambda miles: miles * MIN_SECONDS_PER_MILE > seconds, distance
    )
    flags = {
        "bad_duration": ~_is_true(has_plausible_duration()),
        "bad_distance": ~_is_true(has_plausible_distance()),
        "too_fast": _is_true((seconds > 0) & exceeds_max_speed),
        "bad_total": ~_is_true(F.col("total_amount") >= 0),
    }
    return facts.withColumns(flags).withColumn(
        "is_implausible", reduce(or_, map(F.col, FLAGS))
    )


def quarantine_implausible(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish ``clean_trips`` and ``quarantined_trips``, and return the latter's keys and flags.

    The facts are written once, partitioned by ``is_implausible``, with an external table
    registered for each partition.
    """
    flagged_trips = flag_implausible(facts)
    warehouse.replace("screened_trips", flagged_trips, partition_by="is_implausible")
    table_partitions = {
        "clean_trips": ("false", facts),
        "quarantined_trips": ("true", flagged_trips.drop("is_implausible")),
    }
    for table, (partition_value, schema_df) in table_partitions.items():
        partition_path = (
            warehouse.folder / f"screened_trips/is_implausible={partition_value}"
        )
        warehouse.register_external(table, partition_path, dict(schema_df.dtypes))
    return warehouse.read("quarantined_trips").select(*TRIP_KEY_COLUMNS, *FLAGS)


def route_fare_outliers(facts: DataFrame, min_trips: int = 10) -> DataFrame:
    """Return trips whose fare is more than 1.5 * IQR below Q1 or above Q3 for their route."""
    paid_trips = facts.filter("fare_amount > 0")
    fares = materialize(
        paid_trips.select(*TRIP_KEY_COLUMNS, *ROUTE_COLUMNS, "fare_amount")
    )
    quartiles = percentiles(fares, ROUTE_COLUMNS, "fare_amount", {"q1": 25, "q3": 75})
    eligible_routes = materialize(quartiles.filter(F.col("trips") >= min_trips))
    is_outlier = compare_decimals(
        lambda fare, q1, q3: ((q1 - fare) * 2 > (q3 - q1) * 3)
        | ((fare - q3) * 2 > (q3 - q1) * 3),
        *map(F.col, ("fare_amount", "q1", "q3")),
    )
    fares_with_quartiles = fares.join(
        broadcast_if_small(eligible_routes), list(ROUTE_COLUMNS)
    )
    return fares_with_quartiles.filter(is_outlier).select(*fares.columns, "q1", "q3")


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
