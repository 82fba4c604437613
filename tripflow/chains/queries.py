"""Queries that run the pipelines on a directory of source tables, writing to scratch storage."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.chains.end_to_end import run_fhv_chain, run_taxi_chain
from tripflow.chains.requests import MonthRequests
from tripflow.feeds import FHV, GREEN, TAXI_FEEDS
from tripflow.filesystem import create_scratch_folder
from tripflow.operators.frames import create_small_frame, union_by_name
from tripflow.plans.on_demand import fhv_facts
from tripflow.sources.database import session_database, unique_table_name
from tripflow.sources.dataset import Dataset
from tripflow.sources.deliveries import current
from tripflow.sources.lake import Lake, NoSuchMonths, months_of
from tripflow.sources.warehouse import Warehouse
from tripflow.sources.zone_lookup import read_zone_csv, write_zone_csv

log = logging.getLogger(__name__)

REQUESTED_YEARS = (("yellow", 2019), ("fhv", 2021), ("green", 2020), ("fhv", 2019))
JANUARY_2019 = date(2019, 1, 1)


def csv_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the taxi pipeline on the current CSV deliveries and return monthly revenue by zone."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    archive = dataset.archive()
    lake = Lake(create_scratch_folder(spark))
    quarantine = create_scratch_folder(spark)
    with create_scratch_folder(spark) as landing_dir:
        deliveries = archive.restore(
            current(archive.deliveries, TAXI_FEEDS), landing_dir
        )
        run_taxi_chain(deliveries, dataset.zone_lookup(), lake, quarantine, warehouse)
    return warehouse.read("monthly_zone_revenue")


def fhv_csv_to_fact(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Run the FHV pipeline on a year's current CSV deliveries and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    archive = dataset.archive()
    lake = Lake(create_scratch_folder(spark))
    quarantine = create_scratch_folder(spark)
    if not (files := current(archive.deliveries, [FHV], months_of(year))):
        return spark.createDataFrame([], fhv_facts(spark, data_dir).schema)
    with create_scratch_folder(spark) as landing_dir:
        deliveries = archive.restore(files, landing_dir)
        run_fhv_chain(
            deliveries, dataset.zone_lookup(), lake, quarantine, warehouse, year
        )
    return warehouse.read("fact_fhv_trips").drop("pickup_month")


def requested_months_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four (service, year) load requests and return the load status of each month."""
    archive = Dataset(spark, data_dir).archive()
    files = current(archive.deliveries)
    requested = [
        file for file in files if (file.feed.name, file.month.year) in REQUESTED_YEARS
    ]
    stores = (
        Lake(create_scratch_folder(spark)),
        create_scratch_folder(spark),
        Warehouse.temporary(spark),
    )
    with create_scratch_folder(spark) as landing_dir:
        requests = MonthRequests(archive.restore(requested, landing_dir), *stores)
        for service, year in REQUESTED_YEARS:
            try:
                requests.load(service, year)
            except NoSuchMonths as error:
                log.error("%s", error)
    return union_by_name(
        requests.outcome(service, year) for service, year in REQUESTED_YEARS
    )
