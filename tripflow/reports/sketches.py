"""Approximate aggregations on raw feeds. Mergeable fixed-size sketches avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite
from tripflow.operators.frames import union_by_name
from tripflow.plans.staging import RawFeeds

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
# The count error is at most about 3.5 * total rows / _TRACKED_ROUTES.
_TRACKED_ROUTES = 10_000


def base_sketches(rides: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the affiliated bases per pickup zone and file month."""
    # Hash the base numbers first because the sketch would ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("affiliated_base_number"), _HLL_PRECISION)
    return (
        rides.filter("affiliated_base_number IS NOT NULL")
        .groupBy("pulocationid", "file_month")
        .agg(sketch.alias("sketch"))
    )


def estimate_bases(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bases from sketches per zone and month, plus zone totals (null month)."""
    zone_sketches = sketches.groupBy("pulocationid").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(zone_sketches, allowMissingColumns=True).select(
        "pulocationid",
        "file_month",
        F.hll_sketch_estimate("sketch").alias("approx_bases"),
    )


def distance_quantiles(
    feeds: RawFeeds, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive trip distances per taxi service and pickup zone."""
    estimates = F.percentile_approx(
        "trip_distance",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        _union_feeds(feeds, "pulocationid", "trip_distance")
        .filter((F.col("trip_distance") > 0) & is_finite("trip_distance"))
        .groupBy("pulocationid", "service")
        .agg(F.count("*").alias("trips"), estimates.alias("distances"))
        .select("*", F.posexplode("distances").alias("at", "approx_distance"))
        .withColumn("percentile_no", F.lit(list(percentiles))[F.col("at")])
        .select("service", "pulocationid", "percentile_no", "trips", "approx_distance")
    )


def frequent_routes(feeds: RawFeeds, min_share: float = 0.0015) -> DataFrame:
    """Return routes estimated to account for at least ``min_share`` of a service's trips.

    Trips with a null pickup or dropoff location are excluded.
    """
    route_key = "concat(pulocationid, ',', dolocationid)"
    top_k_expr = f"approx_top_k({route_key}, {int(2 / min_share)}, {_TRACKED_ROUTES})"
    return (
        _union_feeds(feeds, "pulocationid", "dolocationid")
        .filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
        .groupBy("service")
        .agg(F.count("*").alias("trips"), F.expr(top_k_expr).alias("routes"))
        .select("service", "trips", F.inline("routes"))
        .filter(F.col("count") >= F.col("trips") * min_share)
        .selectExpr(
            "service",
            "bigint(split_part(item, ',', 1)) AS pulocationid",
            "bigint(split_part(item, ',', 2)) AS dolocationid",
            "count AS approx_trips",
        )
    )


def _union_feeds(feeds: RawFeeds, *columns: str) -> DataFrame:
    return union_by_name(
        raw_df.select(F.lit(feed.name).alias("service"), *columns)
        for feed, raw_df in feeds.items()
    )
