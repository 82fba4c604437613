"""A directory of source tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, TAXI_FEEDS, Columns, Feed, columns_to_ddl
from tripflow.filesystem import Location
from tripflow.sources.archive import FILE_COLUMNS, LINE_COLUMNS, LineArchive
from tripflow.sources.lake import Lake
from tripflow.sources.zone_lookup import ZONE_COLUMNS


class Dataset:
    """Reads source tables with explicit schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def trips(self, feed: Feed) -> DataFrame:
        return self._read(feed.table, {**feed.columns, "file_month": "date"})

    def taxi_feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.trips(feed) for feed in TAXI_FEEDS}

    def all_feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.trips(feed) for feed in FEEDS}

    def zone_lookup(self) -> DataFrame:
        return self._read("taxi_zones", ZONE_COLUMNS)

    def archive(self) -> LineArchive:
        return LineArchive(
            self._read("csv_files", FILE_COLUMNS), self._read("csv_lines", LINE_COLUMNS)
        )

    def as_lake(
        self, feed: Feed, root: Location, months: Sequence[date] | None = None
    ) -> Lake:
        """Write a trips table, or only the given months, to a lake partitioned by month."""
        trips_df = self.trips(feed)
        if months is not None:
            trips_df = trips_df.filter(F.col("file_month").isin(list(months)))
        lake = Lake(root, compression="snappy")
        lake.replace_months(
            feed, trips_df.hint("rebalance", "file_month"), months or ()
        )
        return lake

    def _read(self, table: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(columns_to_ddl(columns)).parquet(
            self.location(table).path
        )
