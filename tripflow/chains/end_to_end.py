"""Taxi and for-hire vehicle (FHV) pipelines from CSV deliveries to published models.

Every step overwrites its output rather than appending, so an interrupted pipeline is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripflow.feeds import FHV, TAXI_FEEDS
from tripflow.filesystem import Location
from tripflow.ingest import layouts
from tripflow.ingest.to_lake import backfill_lake, load_into_lake
from tripflow.plans.star_schema import FHV_MODELS, TAXI_MODELS, build_star_schema
from tripflow.quality.checks import (
    Check,
    QualityReport,
    check_warehouse,
    declared_checks,
)
from tripflow.sources.deliveries import Delivery, current
from tripflow.sources.lake import Lake
from tripflow.sources.warehouse import Warehouse


def run_taxi_chain(
    deliveries: Iterable[Delivery],
    zone_lookup: DataFrame,
    lake: Lake,
    quarantine: Location,
    warehouse: Warehouse,
    checks: Sequence[Check] | None = None,
) -> QualityReport:
    """Load yellow and green deliveries into the lake and warehouse, build the star schema, and
    run data quality checks. Uses the declared checks if ``checks`` is None."""
    load_into_lake(current(deliveries, TAXI_FEEDS), lake, quarantine)
    for feed in TAXI_FEEDS:
        warehouse.replace(feed.table, lake.read(feed))
    source_tables = {feed: warehouse.name(feed.table) for feed in TAXI_FEEDS}
    build_star_schema(warehouse, source_tables, zone_lookup, TAXI_MODELS)
    return check_warehouse(warehouse, declared_checks() if checks is None else checks)


def run_fhv_chain(
    deliveries: Iterable[Delivery],
    zone_lookup: DataFrame,
    lake: Lake,
    quarantine: Location,
    warehouse: Warehouse,
    year: int,
) -> None:
    """Backfill a year of FHV deliveries into the lake, then build the external table,
    partitioned table, staging view and fact table."""
    backfill_lake(deliveries, lake, quarantine, FHV.name, year)
    trips_df = layouts.create_external_table(warehouse, lake, year)
    layouts.create_partitioned_table(warehouse, trips_df)
    source_tables = {FHV: warehouse.name(layouts.TABLES["partitioned"])}
    build_star_schema(warehouse, source_tables, zone_lookup, FHV_MODELS)
