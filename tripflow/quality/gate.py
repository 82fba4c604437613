"""Write-audit-publish quality gate: readers never see a month that fails an error-level check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed
from tripflow.filesystem import Location, materialize
from tripflow.operators.frames import union_by_name
from tripflow.plans import staging
from tripflow.plans.star_schema import ZONE_LOOKUP
from tripflow.quality.checks import ERROR, PASS, WARN, staging_checks
from tripflow.sources.partitioned import PartitionedTable

_MONTH_KEY = ["service_type", "file_month"]

# Staging guarantees unique, non-null trip IDs within a month, so only these columns are checked.
_COUNTED_COLUMNS = {
    "pickup_locationid": "orphan_pickups",
    "dropoff_locationid": "orphan_dropoffs",
    "payment_type": "bad_payments",
}


def publish_checked_months(
    feeds: staging.RawFeeds,
    zone_lookup: DataFrame,
    published_dir: Location,
    quarantine_dir: Location,
) -> DataFrame:
    """Stage each service's file months independently and publish those with no check errors.

    A failed month is written to ``quarantine_dir``, and any previously published version is kept.
    Returns each month's validation counts, status and row count in the published table.
    """
    records = staging.round_amounts(staging.taxi_records(feeds))
    deduplicated_records = staging.survivors(records, within=["file_month"]).hint(
        "rebalance", *_MONTH_KEY
    )
    staged_trips = staging.as_staged(deduplicated_records)
    published_table, quarantine_table = (
        PartitionedTable(table_dir, dict(staged_trips.dtypes), _MONTH_KEY)
        for table_dir in (published_dir, quarantine_dir)
    )
    with published_table.draft(staged_trips) as draft:
        validation_df = union_by_name(
            _validate_months(feed, raw_df, draft.read(), zone_lookup)
            for feed, raw_df in feeds.items()
        )
        check_results = materialize(validation_df)
        status_by_month = {
            (row.service_type, row.file_month): row.status
            for row in check_results.collect()
        }
        passed_months = [
            month for month in status_by_month if status_by_month[month] != ERROR
        ]
        failed_months = [
            month for month in status_by_month if status_by_month[month] == ERROR
        ]
        quarantine_table.overwrite(
            draft.read(failed_months), partitions=status_by_month
        )
        published_table.publish(draft, only=passed_months, emptying=passed_months)
    published_counts = (
        published_table.read()
        .groupBy(*_MONTH_KEY)
        .agg(F.count("*").alias("published_rows"))
    )
    return check_results.join(published_counts, _MONTH_KEY, "left").fillna(
        0, "published_rows"
    )


def _validate_months(
    feed: Feed, raw_df: DataFrame, staged_trips: DataFrame, zone_lookup: DataFrame
) -> DataFrame:
    """Return counts and status for each of a feed's months, including those with no staged rows."""
    checks = {
        _COUNTED_COLUMNS[check.column]: check
        for check in staging_checks(feed)
        if check.column in _COUNTED_COLUMNS
    }
    feed_trips = staged_trips.filter(F.col("service_type") == feed.label)
    for name, check in checks.items():
        feed_trips = check.flag(feed_trips, name, {ZONE_LOOKUP: zone_lookup}.get)
    counts = feed_trips.groupBy("file_month").agg(
        F.count("*").alias("staged_rows"),
        *[F.count_if(name).alias(name) for name in checks],
    )
    failure_severities = F.array(
        *[F.when(F.col(name) > 0, check.severity) for name, check in checks.items()]
    )
    status = (
        F.when(F.array_contains(failure_severities, ERROR), ERROR)
        .when(F.array_contains(failure_severities, WARN), WARN)
        .otherwise(PASS)
    )
    monthly_counts = (
        raw_df.select("file_month")
        .distinct()
        .join(counts, "file_month", "left")
        .fillna(0)
    )
    return monthly_counts.select(
        F.lit(feed.label).alias("service_type"), "*", status.alias("status")
    )
