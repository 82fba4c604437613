"""Impute missing pickup and dropoff zones for for-hire rides.

A missing zone is sampled from those reported by similar rides (hot-deck imputation). Always using
the mode would be slightly more accurate, but would concentrate imputed rides in a few zones;
weighted sampling preserves the distribution that reports need. This assumes that rides without
zones follow the same distribution as similar rides with zones. Sampling uses a hash of the ride,
so it is deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import materialize
from tripflow.functions.numbers import share
from tripflow.operators.frames import broadcast_if_small
from tripflow.plans import marts
from tripflow.plans.marts import ENDS

MIN_DONORS = 30
REPORTED = "reported"

# Donor groups, most specific first. A zone is sampled from the first group with enough donors.
DONOR_GROUP_KEYS = {
    "same_base_and_other_end": ("base", "other_end"),
    "same_other_end": ("other_end",),
    "same_base": ("base",),
    "all_rides": (),
}

# Bucketing the sampling range turns the interval lookup from a range join into an equi-join,
# and reduces skew by spreading a common donor group over this many join keys.
_INTERVAL_BUCKETS = 64


def impute_zones(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return all staged rides in the for-hire fact schema, with missing zones imputed.

    A zone is missing if its ID is null, not in the lookup or not a mapped zone. ``pickup_basis``
    and ``dropoff_basis`` hold either ``reported`` or the donor group used, and the two
    ``_probability`` columns hold the sampled zone's share of that group. A pickup or dropoff zone
    stays null only if no ride reports one.
    """
    known_zones = marts.known_zones(zones)
    rides = marts.join_zones(staged, known_zones, "left")
    for end in ENDS:
        valid_zone_id = F.when(
            F.isnotnull(f"{end}_borough"), F.col(f"{end}_locationid")
        )
        rides = rides.withColumn(f"{end}_locationid", valid_zone_id)
    rides = rides.select(*staged.columns)
    intervals = _build_interval_tables(rides)

    has_both_zones = F.isnotnull("pickup_locationid") & F.isnotnull(
        "dropoff_locationid"
    )
    complete_df = rides.filter(has_both_zones)
    imputed_df = rides.filter(~has_both_zones)
    for end in ENDS:
        complete_df = complete_df.selectExpr(
            "*", f"'{REPORTED}' AS {end}_basis", f"1D AS {end}_probability"
        )
        imputed_df = _sample_missing_zone(imputed_df, intervals, end)
    return marts.join_zones(
        complete_df.unionByName(imputed_df), known_zones, "left"
    ).select(
        *marts.fact_fhv_trips(staged, zones).columns,
        *[f"{end}_{suffix}" for end in ENDS for suffix in ("basis", "probability")],
    )


def compute_zone_coverage(imputed_df: DataFrame) -> DataFrame:
    """Count reported and imputed pickups per zone across the feed, with the imputed share."""
    is_reported = F.col("pickup_basis").eqNullSafe(REPORTED)
    return (
        imputed_df.groupBy("pickup_locationid", "pickup_borough", "pickup_zone")
        .agg(
            F.count_if(is_reported).alias("reported_pickups"),
            F.count_if(~is_reported).alias("estimated_pickups"),
            F.count("*").alias("pickups"),
        )
        .withColumn(
            "estimated_share", share(F.col("estimated_pickups"), F.col("pickups"))
        )
    )


def _donor_group_id(end: str, basis: str) -> Column:
    """Return a ride's donor group ID, or null if any grouping key is null."""
    (other_end,) = (f"{other}_locationid" for other in ENDS if other != end)
    key_columns = {"base": "dispatching_base_num", "other_end": other_end}
    key_exprs = [
        f"'{end} {basis}'",
        *[key_columns[key] for key in DONOR_GROUP_KEYS[basis]],
    ]
    all_not_null = " AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)
    return F.expr(f"IF({all_not_null}, xxhash64({', '.join(key_exprs)}), NULL)")


def _build_interval_tables(rides: DataFrame) -> dict[str, DataFrame]:
    """Build the sampling intervals for each basis.

    Only intervals keyed by dispatching base grow with the data. They are stored separately so that
    the rest can still be broadcast once these become too large.
    """
    tables = {}
    for by_base in (True, False):
        basis_names = [
            name
            for name, keys in DONOR_GROUP_KEYS.items()
            if ("base" in keys) == by_base
        ]
        tables |= dict.fromkeys(
            basis_names,
            broadcast_if_small(
                materialize(_build_sampling_intervals(rides, basis_names))
            ),
        )
    return tables


def _build_sampling_intervals(
    rides: DataFrame, basis_names: Sequence[str]
) -> DataFrame:
    """Assign each zone a cumulative probability interval in [0, 1) within its donor group.

    Each interval is exploded into one row per bucket it overlaps.
    """
    donor_structs = [
        F.struct(
            _donor_group_id(end, basis).alias("context"),
            F.lit(basis).alias("basis"),
            F.col(f"{end}_locationid").alias("locationid"),
        )
        for end in ENDS
        for basis in basis_names
    ]
    group_window = Window.partitionBy("context")
    buckets = F.sequence(
        F.floor(F.col("low") * _INTERVAL_BUCKETS),
        F.ceil(F.col("high") * _INTERVAL_BUCKETS) - 1,
    )
    return (
        rides.select(F.inline(F.array(*donor_structs)))
        .dropna()
        .groupBy("context", "basis", "locationid")
        .count()
        .withColumn("donors", F.sum("count").over(group_window))
        .withColumn("reached", F.sum("count").over(group_window.orderBy("locationid")))
        .filter((F.col("donors") >= MIN_DONORS) | (F.col("basis") == "all_rides"))
        .selectExpr(
            "context",
            "(reached - count) / donors AS low",
            "reached / donors AS high",
            "struct(locationid, basis, count / donors AS probability) AS choice",
        )
        .withColumn("slot", F.explode(buckets))
    )


def _sample_missing_zone(
    rides: DataFrame, intervals: Mapping[str, DataFrame], end: str
) -> DataFrame:
    """Impute missing pickup or dropoff zones, and add the basis and probability columns."""
    zone_column = f"{end}_locationid"
    draw = F.col("draw")
    ride_hash = F.xxhash64(
        F.lit(end), "tripid", "affiliated_base_num", "dropoff_datetime"
    )
    in_bucket = F.col("slot") == F.floor(draw * _INTERVAL_BUCKETS)
    in_interval = in_bucket & (F.col("low") <= draw) & (draw < F.col("high"))
    sampled_df = rides.withColumn("draw", F.shiftrightunsigned(ride_hash, 11) / 2.0**53)
    for basis in DONOR_GROUP_KEYS:
        candidates = intervals[basis].withColumnRenamed("choice", basis)
        join_condition = (F.col("context") == _donor_group_id(end, basis)) & in_interval
        sampled_df = sampled_df.join(candidates, join_condition, "left").drop(
            "context", "slot", "low", "high"
        )
    reported_sql = (
        f"struct({zone_column} AS locationid, '{REPORTED}' AS basis, 1D AS probability)"
    )
    chosen_zone = F.coalesce(
        F.when(F.isnotnull(zone_column), F.expr(reported_sql)), *DONOR_GROUP_KEYS
    )
    output_exprs = [
        f"chosen.{field} AS {end}_{field}"
        for field in ("locationid", "basis", "probability")
    ]
    return sampled_df.withColumn("chosen", chosen_zone).selectExpr(
        *rides.drop(zone_column).columns, *output_exprs
    )
