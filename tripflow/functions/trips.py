"""Trip constants and expressions shared by the audits, reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.feeds import FHV, GREEN, YELLOW
from tripflow.functions.times import trip_seconds

MAX_SECONDS = 6 * 60 * 60
MAX_MILES = 200

TRIP_KEY_COLUMNS = ("service_type", "vendorid", "pickup_datetime")
"""Composite key of a taxi fact row. ``tripid`` is not unique because it omits the service."""

ROUTE_COLUMNS = ("pickup_locationid", "dropoff_locationid")


def has_plausible_duration() -> Column:
    return trip_seconds().between(1, MAX_SECONDS)


def has_plausible_distance() -> Column:
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_MILES)


def counts_by_service() -> list[Column]:
    """Build ``yellow_count``, ``green_count`` and ``fhv_count`` aggregates on ``service_type``."""
    return [
        F.count_if(F.col("service_type") == feed.label).alias(f"{feed.name}_count")
        for feed in (YELLOW, GREEN, FHV)
    ]
