"""Run the streaming jobs over a folder of source tables, keeping their state in scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FHV
from tripflow.filesystem import create_scratch_folder
from tripflow.plans.marts import dim_zones
from tripflow.sources.dataset import Dataset
from tripflow.streaming.csv_lake import LINES_STREAM, CsvToLakeJob
from tripflow.streaming.demand import HourlyDemandJob
from tripflow.streaming.job import replay
from tripflow.streaming.sessions import DispatchBaseSessionsJob
from tripflow.streaming.taxi import TripDedupJob, MonthlyRevenueJob


def stream_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archived CSV lines into the lake or quarantine, and return counts per file."""
    archive = Dataset(spark, data_dir).archive()
    job = CsvToLakeJob(create_scratch_folder(spark), archive.deliveries)
    return replay(job, {LINES_STREAM: archive.lines}, arrival="file_id")


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both taxi feeds, keeping the first record per service, vendor and pickup time."""
    job = TripDedupJob(create_scratch_folder(spark))
    return replay(job, Dataset(spark, data_dir).taxi_feeds(), arrival="file_month")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both taxi feeds into monthly zone revenue, retracting superseded records."""
    dataset = Dataset(spark, data_dir)
    job = MonthlyRevenueJob(
        create_scratch_folder(spark), dim_zones(dataset.zone_lookup())
    )
    return replay(job, dataset.taxi_feeds(), arrival="file_month")


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds and count pickups per zone and hour."""
    dataset = Dataset(spark, data_dir)
    job = HourlyDemandJob(
        create_scratch_folder(spark), dim_zones(dataset.zone_lookup())
    )
    pickups_by_feed = {
        feed: raw_df.select(feed.pickup, "pulocationid", "file_month")
        for feed, raw_df in dataset.all_feeds().items()
    }
    return replay(job, pickups_by_feed, arrival="file_month")


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the for-hire feed and sessionize its pickups by dispatching base."""
    trips_df = Dataset(spark, data_dir).trips(FHV)
    pickups_df = trips_df.select("dispatching_base_num", FHV.pickup, "file_month")
    return replay(
        DispatchBaseSessionsJob(create_scratch_folder(spark)),
        {FHV: pickups_df},
        arrival="file_month",
    )
