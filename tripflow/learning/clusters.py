"""Cluster pickup zones by their hourly demand profiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import materialize

_SEEDS = range(20)

Centres = Sequence[Sequence[float]]


def build_hourly_profiles(facts: DataFrame, min_trips: int) -> DataFrame:
    """Build a ``profile`` of 24 hourly trip shares per pickup zone with at least ``min_trips``."""
    hourly_shares = [
        F.expr(f"sum(IF(hour = {hour}, count, 0)) / sum(count)") for hour in range(24)
    ]
    return (
        facts.filter("pickup_datetime IS NOT NULL")
        .groupBy("pickup_locationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy(F.col("pickup_locationid").alias("locationid"))
        .agg(F.sum("count").alias("trips"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("trips") >= min_trips)
    )


def cluster_zones(facts: DataFrame, k: int = 4, min_trips: int = 10) -> DataFrame:
    """Run k-means on the hourly profiles, numbering clusters in order of their lowest zone ID.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct profiles.
    """
    profiles = materialize(build_hourly_profiles(facts, min_trips))
    distinct_profiles = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    candidates = (
        [distinct_profiles]
        if len(distinct_profiles) <= k
        else _fit_centres(profiles, k)
    )
    for centres in candidates:
        assignments = profiles.withColumn("nearest", _nearest_centre(centres))
        min_zone_ids = dict(
            assignments.groupBy("nearest.centre").agg(F.min("locationid")).collect()
        )
        if len(min_zone_ids) == min(k, len(distinct_profiles)):
            centre_order = F.lit(sorted(min_zone_ids, key=min_zone_ids.get)).cast(
                "array<int>"
            )
            return assignments.select(
                "locationid",
                "trips",
                F.array_position(centre_order, F.col("nearest.centre"))
                .cast("int")
                .alias("cluster_no"),
                F.col("nearest.distance").alias("centre_distance"),
            )
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
    )


def _fit_centres(profiles: DataFrame, k: int) -> Iterator[Centres]:
    """Yield converged centres for each seed, since some seeds may produce an empty cluster."""
    features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    for seed in _SEEDS:
        yield KMeans(k=k, seed=seed, tol=1e-12, maxIter=1000).fit(
            features
        ).clusterCenters()


def _nearest_centre(centres: Centres) -> Column:
    def build_distance_sql(index: int, centre: Sequence[float]) -> str:
        coordinates = ", ".join(f"{float(share)!r}D" for share in centre)
        squared_diffs = (
            f"zip_with(profile, array({coordinates}), (a, b) -> (a - b) * (a - b))"
        )
        return f"struct(sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)), {index})"

    distances = F.expr(
        f"array({', '.join(build_distance_sql(*centre) for centre in enumerate(centres))})"
    )
    return F.array_min(distances.cast("array<struct<distance: double, centre: int>>"))
