"""Model build entry points that read a source data directory and write to scratch storage."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import FHV, GREEN, YELLOW, Feed
from tripflow.filesystem import create_scratch_folder
from tripflow.operators.frames import union_by_name
from tripflow.plans import marts
from tripflow.plans.incremental import CurrentTrips, FactTable, RevenueTable
from tripflow.plans.on_demand import fhv_facts, revenue_of_feeds, taxi_facts
from tripflow.plans.staging import RawFeeds
from tripflow.plans.star_schema import (
    MODELS,
    STAGING_VIEWS,
    build_star_schema,
    count_model_rows,
    publish_facts,
)
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse
from tripflow.sources.zone_lookup import read_zone_csv, write_zone_csv


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from CSV and publish the zone dimension."""
    warehouse = Warehouse.temporary(spark)
    with create_scratch_folder(spark) as landing_dir:
        csv_file = write_zone_csv(
            Dataset(spark, data_dir).zone_lookup(), landing_dir / "taxi_zones"
        )
        build_star_schema(warehouse, {}, read_zone_csv(csv_file), models=["dim_zones"])
    return warehouse.read("dim_zones")


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green taxi staging view: deduplicated trips with trip IDs and standard types."""
    return _build_staging_view(spark, data_dir, GREEN)


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow taxi staging view, with the same schema as the green taxi view."""
    return _build_staging_view(spark, data_dir, YELLOW)


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the for-hire (FHV) staging view: all trips, with trip IDs and standard names."""
    return _build_staging_view(spark, data_dir, FHV)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of taxi trips between known zones."""
    return publish_facts(
        Warehouse.temporary(spark), "fact_trips", taxi_facts(spark, data_dir)
    )


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of FHV trips between known zones."""
    return publish_facts(
        Warehouse.temporary(spark), "fact_fhv_trips", fhv_facts(spark, data_dir)
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per pickup zone, month and service, in one pass over the raw trips."""
    dataset = Dataset(spark, data_dir)
    revenue = revenue_of_feeds(
        dataset.taxi_feeds(), marts.dim_zones(dataset.zone_lookup())
    )
    return Warehouse.temporary(spark).replace("monthly_zone_revenue", revenue)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven models and return their row counts."""
    dataset = Dataset(spark, data_dir)
    return count_model_rows(_build_warehouse(dataset, MODELS, dataset.zone_lookup()))


def star_schema_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all models from row-limited staging views and return the staged rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse(dataset, MODELS, dataset.zone_lookup(), test_run=True)
    output_columns = (
        "tripid",
        "pickup_datetime",
        "pickup_locationid",
        "dropoff_locationid",
    )
    return union_by_name(
        warehouse.read(view).select(F.lit(view).alias("model"), *output_columns)
        for view in STAGING_VIEWS.values()
    )


def fact_trips_incremental_merge(
    spark: SparkSession, data_dir: str, first_new_month: date = date(2021, 1, 1)
) -> DataFrame:
    """Load facts from files before ``first_new_month``, then merge each remaining file month."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.taxi_feeds()
    table = FactTable(
        create_scratch_folder(spark), marts.dim_zones(dataset.zone_lookup())
    )
    table.merge(_files(feeds, F.col("file_month") < first_new_month))
    for month in _file_months(_files(feeds, F.col("file_month") >= first_new_month)):
        table.merge(_files(feeds, F.col("file_month") == month))
    return table.read()


def trip_corrections_upsert(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Upsert files from before, during and after ``year``, keeping each trip's latest version."""
    feeds = Dataset(spark, data_dir).taxi_feeds()
    table = CurrentTrips(create_scratch_folder(spark))
    file_month = F.col("file_month")
    first_month = date(year, 1, 1)
    last_month = date(year, 12, 1)
    for batch_filter in (
        file_month < first_month,
        file_month.between(first_month, last_month),
        file_month > last_month,
    ):
        table.upsert(_files(feeds, batch_filter))
    return table.read()


def revenue_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue without the latest file month, refresh it, and return the changes."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.taxi_feeds()
    latest_month = max(_file_months(feeds), default=None)
    table = RevenueTable(
        create_scratch_folder(spark), marts.dim_zones(dataset.zone_lookup())
    )
    table.build(_files(feeds, F.col("file_month") < latest_month))
    return table.refresh(
        feeds, arrived=_files(feeds, F.col("file_month") == latest_month)
    )


def _build_staging_view(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    view = STAGING_VIEWS[feed]
    return _build_warehouse(Dataset(spark, data_dir), [view]).read(view)


def _build_warehouse(
    dataset: Dataset,
    models: Collection[str],
    zone_lookup: DataFrame | None = None,
    test_run: bool = False,
) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    sources = {
        feed: warehouse.register_external(
            feed.table, dataset.location(feed.table), feed.columns
        )
        for feed, view in STAGING_VIEWS.items()
        if view in models
    }
    build_star_schema(warehouse, sources, zone_lookup, models, test_run)
    return warehouse


def _files(feeds: RawFeeds, condition: Column) -> RawFeeds:
    return {feed: raw_df.filter(condition) for feed, raw_df in feeds.items()}


def _file_months(feeds: RawFeeds) -> list[date]:
    months = union_by_name(
        raw_df.select("file_month") for raw_df in feeds.values()
    ).distinct()
    return sorted(row.file_month for row in months.collect())
