"""Raw feed audits: profiling, completeness, and reconciliation of rows dropped by the models."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import FHV, TAXI_FEEDS, Feed
from tripflow.functions.macros import to_money
from tripflow.functions.numbers import is_finite
from tripflow.functions.times import day_of, month_index, month_of
from tripflow.operators.cleaning import passenger_audit
from tripflow.operators.frames import broadcast_if_small, join_null_safe, union_by_name
from tripflow.operators.skew import in_hot_bucket
from tripflow.plans import marts, staging
from tripflow.plans.staging import TRIP_KEY, RawFeeds

_TRIP_DETAIL_COLUMNS = ("dropoff_datetime", "pickup_locationid", "dropoff_locationid")
_FULL_TRIP_KEY = (*TRIP_KEY, *_TRIP_DETAIL_COLUMNS)
_DUPLICATE_COUNT_COLUMNS = (
    *TRIP_KEY,
    "equal_rows",
    "rows",
    "other_rows",
    "other_amount",
)
_ZONE_OUTCOMES = ("null_location", "orphan_location", "unknown_zone", "fact_rows")


def column_profile(feeds: RawFeeds) -> DataFrame:
    """Return the data type, row count and null count of each column per file month."""

    def profile_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        dtypes = raw_df.drop("file_month").dtypes
        non_null_counts = [F.count(name).alias(name) for name, _ in dtypes]
        stack_args = ", ".join(
            f"'{name}', '{dtype}', rows, rows - {name}" for name, dtype in dtypes
        )
        return (
            raw_df.groupBy("file_month")
            .agg(F.count("*").alias("rows"), *non_null_counts)
            .selectExpr(
                f"'{feed.name}' AS service",
                "file_month",
                f"stack({len(dtypes)}, {stack_args}) "
                "AS (column_name, data_type, row_count, null_count)",
            )
        )

    return union_by_name(profile_feed(*entry) for entry in feeds.items())


def passenger_cleaning_audit(feeds: RawFeeds) -> DataFrame:
    """Report how each of the two passenger count rules would affect each taxi file month."""
    passenger_counts = union_by_name(
        raw_df.select(
            F.lit(feed.name).alias("service"), "file_month", "passenger_count"
        )
        for feed, raw_df in feeds.items()
    )
    return passenger_audit(passenger_counts, by=["service", "file_month"])


def lateness(feeds: RawFeeds) -> DataFrame:
    """Count each file's rows by months from pickup to file month (negative if future-dated)."""
    arrival_lags = union_by_name(
        raw_df.select(
            F.lit(feed.name).alias("service"),
            "file_month",
            (month_index("file_month") - month_index(feed.pickup)).alias("months_late"),
        )
        for feed, raw_df in feeds.items()
    )
    file_total = F.sum("trips").over(Window.partitionBy("service", "file_month"))
    return (
        arrival_lags.groupBy(*arrival_lags.columns)
        .agg(F.count("*").alias("trips"))
        .withColumn("file_share", F.col("trips") / file_total)
    )


def vendor_gaps(feeds: RawFeeds) -> DataFrame:
    """Find date ranges with no reported trips between each vendor's active days.

    Pickups outside their file month are ignored, so a bad timestamp cannot create a multi-year gap.
    """
    vendor_window = Window.partitionBy("service_type", "vendorid").orderBy("day")
    return (
        staging.taxi_records(feeds)
        .filter(month_of("pickup_datetime") == F.col("file_month"))
        .select("service_type", "vendorid", day_of("pickup_datetime").alias("day"))
        .distinct()
        .withColumn("next_day", F.lead("day").over(vendor_window))
        .select(
            "service_type",
            "vendorid",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "day") - 1).alias("gap_days"),
        )
        .filter("gap_days > 0")
    )


def match_refunds(feeds: RawFeeds) -> DataFrame:
    """Match reversals to charges by trip and amount, and count unmatched reversals."""
    total = F.col("total_amount")
    return (
        staging.taxi_records(feeds)
        .filter(
            F.col("pickup_datetime").isNotNull()
            & is_finite("total_amount")
            & (total != 0)
        )
        .groupBy(
            "service_type",
            "vendorid",
            "pickup_datetime",
            "dropoff_datetime",
            F.col("pickup_locationid").alias("pulocationid"),
            F.col("dropoff_locationid").alias("dolocationid"),
            F.abs(total).alias("amount"),
        )
        .agg(
            F.count_if(total > 0).alias("charges"),
            F.count_if(total < 0).alias("reversals"),
        )
        .filter("reversals > 0")
        .withColumn("unmatched_reversals", F.expr("greatest(reversals - charges, 0)"))
    )


def deduplication_losses(feeds: RawFeeds) -> DataFrame:
    """Count rows dropped by deduplication per month: exact duplicates, revisions and other trips.

    Each category is a difference between counts of nested sets: rows identical to the retained
    record, rows for the same trip, and all rows with its key. One shuffle by key computes them all.
    Only skewed keys, which would overload a single task, use multi-stage aggregation instead.
    """
    records = staging.round_amounts(staging.taxi_records(feeds).drop("file_month"))
    is_skewed = in_hot_bucket(records, TRIP_KEY)
    return (
        union_by_name(
            [
                _count_duplicates_single_shuffle(records.filter(~is_skewed)),
                _count_duplicates_multi_stage(records.filter(is_skewed)),
            ]
        )
        .groupBy("service_type", month_of("pickup_datetime").alias("pickup_month"))
        .agg(
            F.count("equal_rows").alias("survivors"),
            F.sum(F.col("equal_rows") - 1).alias("exact_copies"),
            F.sum(F.col("rows") - F.col("equal_rows")).alias("revisions"),
            F.zeroifnull(F.sum("other_rows")).alias("other_trips"),
            F.zeroifnull(F.sum("other_amount")).alias("other_trips_amount"),
        )
    )


def reconcile(feeds: RawFeeds, zones: DataFrame) -> DataFrame:
    """Reconcile row counts per file: each raw row becomes a fact or has exactly one drop reason."""
    keys = ["service_type", "file_month"]
    raw_counts = union_by_name(
        raw_df.groupBy(F.lit(feed.label).alias("service_type"), "file_month").agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.lit(False) if feed == FHV else F.isnull("vendorid")).alias(
                "no_vendor"
            ),
        )
        for feed, raw_df in feeds.items()
    )
    taxi_trips = staging.stage_taxi_trips(
        {f: feeds[f] for f in TAXI_FEEDS}, through="file_month"
    )
    fhv_trips = feeds[FHV].select(
        F.lit(FHV.label), "file_month", "pulocationid", "dolocationid"
    )
    staged_trips = taxi_trips.select(
        *keys, "pickup_locationid", "dropoff_locationid"
    ).union(fhv_trips)
    outcome_counts = (
        _with_zone_outcome(staged_trips, zones)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("staged_rows"),
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in _ZONE_OUTCOMES
            ],
        )
    )
    duplicate_count = F.expr("raw_rows - no_vendor - staged_rows").alias("duplicates")
    return (
        raw_counts.join(outcome_counts, keys, "left")
        .fillna(0)
        .select(*keys, "raw_rows", "no_vendor", duplicate_count, *_ZONE_OUTCOMES)
    )


def _count_duplicates_single_shuffle(records: DataFrame) -> DataFrame:
    """Count duplicates per key using window functions that share a single shuffle and sort."""
    order_by = [
        F.asc_nulls_last(name)
        for name in staging.RECORD_ORDER
        if name in records.columns
    ]
    running_window = Window.partitionBy(*TRIP_KEY).orderBy(*order_by)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_trip_conditions = [
        F.col(name).eqNullSafe(F.first(name).over(unbounded_window))
        for name in _TRIP_DETAIL_COLUMNS
    ]
    is_other_trip = F.col("is_other")
    records_with_counts = records.withColumn(
        "is_other", ~reduce(operator.and_, same_trip_conditions)
    ).withColumns(
        {
            # A running count includes ties, so on the retained record it counts all identical rows.
            "equal_rows": F.count("*").over(running_window),
            "rows": F.count_if(~is_other_trip).over(unbounded_window),
            "other_rows": F.count_if(is_other_trip).over(unbounded_window),
            "other_amount": F.sum(
                F.when(is_other_trip, F.expr(to_money("total_amount")))
            ).over(unbounded_window),
        }
    )
    return staging.survivors(records_with_counts).select(*_DUPLICATE_COUNT_COLUMNS)


def _count_duplicates_multi_stage(records: DataFrame) -> DataFrame:
    """Count duplicates per trip in five shuffles, none sending all of a key's rows to one task."""
    version_counts = records.groupBy(*records.columns).agg(
        F.count("*").alias("equal_rows")
    )
    retained_records = staging.survivors(version_counts).select(
        *_FULL_TRIP_KEY, "equal_rows"
    )
    trip_totals = records.groupBy(*_FULL_TRIP_KEY).agg(
        F.count("*").alias("rows"),
        F.sum(F.expr(to_money("total_amount"))).alias("amount"),
    )
    is_other_trip = F.col("equal_rows").isNull()
    other_trip_columns = {
        f"other_{name}": F.when(is_other_trip, F.col(name))
        for name in ("rows", "amount")
    }
    return (
        join_null_safe(trip_totals, retained_records, _FULL_TRIP_KEY, "left")
        .withColumns(other_trip_columns)
        .select(*_DUPLICATE_COUNT_COLUMNS)
    )


def _with_zone_outcome(trips: DataFrame, zones: DataFrame) -> DataFrame:
    zone_flags = broadcast_if_small(
        zones.select("locationid", marts.is_known_zone().eqNullSafe(True))
    )
    for endpoint in marts.ENDS:
        endpoint_zones = zone_flags.toDF(f"{endpoint}_locationid", f"{endpoint}_known")
        trips = trips.join(endpoint_zones, f"{endpoint}_locationid", "left")
    outcome = (
        F.when(
            F.isnull("pickup_locationid") | F.isnull("dropoff_locationid"),
            "null_location",
        )
        .when(F.isnull("pickup_known") | F.isnull("dropoff_known"), "orphan_location")
        .when(F.col("pickup_known") & F.col("dropoff_known"), "fact_rows")
        .otherwise("unknown_zone")
    )
    return trips.withColumn("outcome", outcome)
