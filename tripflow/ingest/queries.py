"""Run the ingestion jobs on a folder of source tables, writing output to scratch storage."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, FHV, GREEN, TAXI_FEEDS, YELLOW, Feed
from tripflow.filesystem import materialize, create_scratch_folder
from tripflow.ingest import layouts, maintenance
from tripflow.ingest.to_lake import backfill_lake, load_into_lake, taxi_load_summary
from tripflow.ingest.to_warehouse import append_lake_months
from tripflow.operators.frames import create_small_frame, union_by_name
from tripflow.reports.for_hire import active_bases
from tripflow.sources.database import session_database, unique_table_name
from tripflow.sources.dataset import Dataset
from tripflow.sources.deliveries import (
    Delivery,
    as_frame,
    split_on_new_columns,
    current,
    batch_by_delivery_order,
)
from tripflow.sources.lake import ALL_MONTHS, Lake, months_of
from tripflow.sources.warehouse import Warehouse
from tripflow.sources.zone_lookup import write_zone_csv

log = logging.getLogger(__name__)

JANUARY_2021 = date(2021, 1, 1)
MARCH_2019 = (date(2019, 3, 1), date(2019, 3, 31))


def csv_month_to_lake(
    spark: SparkSession, data_dir: str, month: date = JANUARY_2021
) -> DataFrame:
    """Load a month's yellow taxi deliveries in order, each overwriting the previous one."""
    archive = Dataset(spark, data_dir).archive()
    deliveries = [d for d in archive.deliveries if (d.feed, d.month) == (YELLOW, month)]
    lake = Lake(create_scratch_folder(spark))
    quarantine = create_scratch_folder(spark)
    with create_scratch_folder(spark) as landing_dir:
        for delivery in archive.restore(deliveries, landing_dir):
            load_into_lake([delivery], lake, quarantine)
    return lake.read(YELLOW, [month]).drop("file_month")


def taxi_lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all delivered yellow and green taxi months and return their control totals."""
    archive = Dataset(spark, data_dir).archive()
    lake = Lake(create_scratch_folder(spark))
    quarantine = create_scratch_folder(spark)
    with create_scratch_folder(spark) as landing_dir:
        deliveries = archive.restore(
            current(archive.deliveries, TAXI_FEEDS), landing_dir
        )
        load_into_lake(deliveries, lake, quarantine)
    return taxi_load_summary(deliveries, lake, quarantine)


def fhv_lake_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = 2019,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Backfill a year of for-hire files into the lake and return the loaded rows."""
    archive = Dataset(spark, data_dir).archive()
    target_months = months_of(year, months)
    lake = Lake(create_scratch_folder(spark))
    quarantine = create_scratch_folder(spark)
    with create_scratch_folder(spark) as landing_dir:
        if deliveries := archive.restore(
            current(archive.deliveries, [FHV], target_months), landing_dir
        ):
            backfill_lake(deliveries, lake, quarantine, FHV.name, year, months)
    return lake.read(FHV, target_months)


def lake_month_to_warehouse(
    spark: SparkSession, data_dir: str, year: int = 2021, month: int = 1
) -> DataFrame:
    """Append a month of yellow taxi trips to a new table, setting null passenger counts to zero."""
    return _append_and_read_months(spark, data_dir, year, [month], fill_passengers=True)


def warehouse_backfill(
    spark: SparkSession, data_dir: str, year: int = 2019, months: Sequence[int] = (2, 3)
) -> DataFrame:
    """Append months of yellow taxi trips from the lake to a new table, unchanged."""
    return _append_and_read_months(spark, data_dir, year, months, fill_passengers=False)


def _append_and_read_months(
    spark: SparkSession,
    data_dir: str,
    year: int,
    months: Sequence[int],
    fill_passengers: bool,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    with create_scratch_folder(spark) as folder:
        lake = Dataset(spark, data_dir).as_lake(YELLOW, folder, months_of(year, months))
        append_lake_months(
            lake, warehouse, "trips", YELLOW.name, year, months, fill_passengers
        )
    return warehouse.read("trips")


def lake_version_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery in order and count its stored rows before and after each expiry pass."""
    archive = Dataset(spark, data_dir).archive()
    lake = Lake(create_scratch_folder(spark))
    quarantine = create_scratch_folder(spark)
    with create_scratch_folder(spark) as landing_dir:
        for batch in batch_by_delivery_order(
            archive.restore(archive.deliveries, landing_dir)
        ):
            load_into_lake(batch, lake, quarantine)
    version_window = Window.partitionBy("service", "file_month").orderBy(
        F.desc("file_id")
    )
    newer_versions = (F.rank().over(version_window) - 1).alias("newer_versions")
    files_df = as_frame(spark, archive.deliveries).select("*", newer_versions)

    def with_row_count(
        df: DataFrame, column_name: str, counts_df: DataFrame
    ) -> DataFrame:
        join_keys = ["service", "file_month", "newer_versions"]
        joined_df = df.join(materialize(counts_df), join_keys, "left")
        return joined_df.select(*df.columns, F.zeroifnull("rows").alias(column_name))

    files_df = with_row_count(
        files_df, "rows_before", maintenance.count_rows_by_version(lake)
    )
    for versions_to_keep, column_name in (
        (1, "rows_after_first"),
        (0, "rows_after_second"),
    ):
        maintenance.expire_versions(lake, versions_to_keep)
        files_df = with_row_count(
            files_df, column_name, maintenance.count_rows_by_version(lake)
        )
    visible_df = union_by_name(
        lake.read(feed).groupBy(F.lit(feed.name).alias("service"), "file_month").count()
        for feed in FEEDS
    )
    visible_df = visible_df.selectExpr(
        "service", "file_month", "0 AS newer_versions", "count AS rows"
    )
    return with_row_count(files_df, "visible_rows", visible_df)


def fhv_external_table(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Register a year of for-hire lake files as an external table, copy it, and count both."""
    warehouse = Warehouse.temporary(spark)
    lake = Dataset(spark, data_dir).as_lake(FHV, create_scratch_folder(spark))
    layouts.create_plain_table(
        warehouse, layouts.create_external_table(warehouse, lake, year)
    )
    return layouts.count_trips_and_bases(warehouse, "external", "plain")


def fhv_partitioned_table(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Build a table from a year of for-hire files, partitioned by pickup date, clustered by base."""
    trips_df = (
        Dataset(spark, data_dir)
        .trips(FHV)
        .filter(F.col("file_month").isin(months_of(year)))
    )
    return layouts.create_partitioned_table(Warehouse.temporary(spark), trips_df)


def fhv_bases_in_march(
    spark: SparkSession,
    data_dir: str,
    first_day: date = MARCH_2019[0],
    last_day: date = MARCH_2019[1],
) -> DataFrame:
    """List the bases active in a date range, reading only the matching partitions."""
    trips_df = Dataset(spark, data_dir).trips(FHV)
    partitioned_df = layouts.create_partitioned_table(
        Warehouse.temporary(spark), trips_df
    )
    return active_bases(partitioned_df, first_day, last_day)


def fhv_layout_scan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three table layouts from the 2019 for-hire files and compare their scan costs."""
    warehouse = Warehouse.temporary(spark)
    lake = Dataset(spark, data_dir).as_lake(FHV, create_scratch_folder(spark))
    trips_df = layouts.create_external_table(warehouse, lake, 2019)
    layouts.create_plain_table(warehouse, trips_df)
    layouts.create_partitioned_table(warehouse, trips_df)
    return layouts.compare_scan_costs(warehouse, *MARCH_2019)
