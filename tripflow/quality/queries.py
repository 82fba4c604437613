"""Data quality checks and audits that run on a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import FHV, TAXI_FEEDS, Feed
from tripflow.filesystem import ScratchFolder, create_scratch_folder
from tripflow.functions.trips import TRIP_KEY_COLUMNS
from tripflow.operators.frames import union_by_name
from tripflow.plans import marts
from tripflow.plans.on_demand import fhv_facts, taxi_facts
from tripflow.plans.staging import (
    as_staged,
    stage_fhv_trips,
    stage_taxi_trips,
    deduplicate_records,
)
from tripflow.plans.star_schema import MODELS, STAGING_VIEWS, ZONE_LOOKUP
from tripflow.quality import checks, feed_audits, settings, trip_audits
from tripflow.quality.gate import publish_checked_months
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse

EXAMPLE_CHECKS = Path(__file__).with_name("example_checks.toml")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    check_suite: Sequence[checks.Check] | None = None,
) -> DataFrame:
    """Run the checks (the eleven built-in ones by default) and report all results, even errors."""
    check_suite = checks.declared_checks() if check_suite is None else check_suite
    with create_scratch_folder(spark) as folder:
        return checks.run_checks(
            _model_resolver(spark, data_dir, folder=folder), check_suite
        ).to_frame(spark)


def checks_from_settings(
    spark: SparkSession,
    data_dir: str,
    settings_path: Path = EXAMPLE_CHECKS,
    overrides: Sequence[str] = ("payment_types = [1, 2]",),
) -> DataFrame:
    """Run a settings file's checks and store failing rows. Defaults accept only card and cash."""
    check_suite = settings.parse_checks(
        settings_path.read_text("utf-8"), settings.parse_overrides(overrides)
    )
    settings.require_columns(
        check_suite, _model_resolver(spark, data_dir), [ZONE_LOOKUP, *MODELS]
    )
    with create_scratch_folder(spark) as folder:
        models = _model_resolver(spark, data_dir, folder=folder)
        return checks.run_checks(
            models, check_suite, create_scratch_folder(spark)
        ).to_frame(spark)


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trip IDs that occur more than once in a fact table."""
    models = _model_resolver(spark, data_dir, through="dropoff_locationid")
    return union_by_name(
        checks.Unique(model, "tripid", checks.WARN)
        .violations(models)
        .select(F.lit(model).alias("model"), "tripid", F.col("count").alias("copies"))
        for model in ("fact_trips", "fact_fhv_trips")
    )


def null_revenue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly revenue groups in which every trip has a null total."""
    null_groups = checks.REVENUE_HAS_TOTAL.violations(_model_resolver(spark, data_dir))
    return null_groups.select(*marts.REVENUE_KEY, "total_monthly_trips")


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged taxi pickups and dropoffs whose location ID is missing from the zone lookup."""
    dataset = Dataset(spark, data_dir)
    staged_trips = stage_taxi_trips(dataset.taxi_feeds(), through="dropoff_locationid")
    location_columns = [f"{prefix}_locationid" for prefix in marts.ENDS]
    models = {
        "trip_ends": staged_trips.unpivot(
            list(TRIP_KEY_COLUMNS), location_columns, "column_name", "locationid"
        ),
        ZONE_LOOKUP: dataset.zone_lookup(),
    }
    check = checks.Relationship(
        "trip_ends", "locationid", checks.WARN, ZONE_LOOKUP, "locationid"
    )
    return check.violations(models.get)


def invalid_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment codes in staged taxi trips that fail the accepted-values check."""
    models = _model_resolver(spark, data_dir, through="payment_type")
    return union_by_name(
        check.violations(models).select(
            F.lit(feed.label).alias("service_type"),
            check.column,
            F.col("count").alias("trips"),
        )
        for feed in TAXI_FEEDS
        for check in checks.staging_checks(feed)
        if isinstance(check, checks.AcceptedValues)
    )


def gated_month_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each taxi file month, publish those without errors and quarantine the rest."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark)
    return publish_checked_months(
        dataset.taxi_feeds(),
        dataset.zone_lookup(),
        folder / "published",
        folder / "held_back",
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, row count and null count of every column, per feed and month."""
    return feed_audits.column_profile(Dataset(spark, data_dir).all_feeds())


def passenger_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero and null passenger counts per file, before and after each cleaning rule."""
    return feed_audits.passenger_cleaning_audit(Dataset(spark, data_dir).taxi_feeds())


def late_and_stray_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset between pickup times and the file month for each monthly file."""
    return feed_audits.lateness(Dataset(spark, data_dir).all_feeds())


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a meter vendor reported no trips."""
    return feed_audits.vendor_gaps(Dataset(spark, data_dir).taxi_feeds())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match taxi refunds to their original charges."""
    return feed_audits.match_refunds(Dataset(spark, data_dir).taxi_feeds())


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distinct trips and revenue lost by deduplicating on vendor and pickup second."""
    return feed_audits.deduplication_losses(Dataset(spark, data_dir).taxi_feeds())


def raw_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows with the fact tables, attributing every dropped row to a reason."""
    dataset = Dataset(spark, data_dir)
    return feed_audits.reconcile(
        dataset.all_feeds(), marts.dim_zones(dataset.zone_lookup())
    )


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact trips whose total is not the sum of their charges."""
    return trip_audits.total_mismatches(taxi_facts(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the facts into clean and quarantine tables, and list the flagged trips."""
    return trip_audits.quarantine_implausible(
        taxi_facts(spark, data_dir), Warehouse.temporary(spark)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose fare is an outlier for their route."""
    return trip_audits.route_fare_outliers(
        taxi_facts(spark, data_dir, through="fare_amount")
    )


def _model_resolver(
    spark: SparkSession,
    data_dir: str,
    through: str = "congestion_surcharge",
    folder: ScratchFolder | None = None,
) -> checks.Models:
    """Return a function that maps model names to lazy DataFrames over the source tables. If
    ``folder`` is given, the deduplicated taxi feeds are materialized there once for reuse.
    """
    dataset = Dataset(spark, data_dir)
    zone_lookup = dataset.zone_lookup()
    deduplicated = deduplicate_records(dataset.taxi_feeds(), through)
    deduplicated = folder.store(deduplicated) if folder else deduplicated

    def build_fact_trips() -> DataFrame:
        return marts.fact_trips(deduplicated, marts.dim_zones(zone_lookup))

    def build_staging_model(feed: Feed) -> DataFrame:
        return as_staged(deduplicated.filter(F.col("service_type") == feed.label))

    builders = {
        ZONE_LOOKUP: lambda: zone_lookup,
        **{
            STAGING_VIEWS[feed]: partial(build_staging_model, feed)
            for feed in TAXI_FEEDS
        },
        STAGING_VIEWS[FHV]: lambda: stage_fhv_trips(dataset.trips(FHV)),
        "dim_zones": lambda: marts.dim_zones(zone_lookup),
        "fact_trips": lambda: as_staged(build_fact_trips()),
        "fact_fhv_trips": lambda: fhv_facts(spark, data_dir),
        "monthly_zone_revenue": lambda: marts.monthly_zone_revenue(build_fact_trips()),
    }
    return cache(lambda model: builders[model]())
