"""Hourly pickup counts per zone across all three feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import Location
from tripflow.functions.times import hour_start, month_of
from tripflow.functions.trips import counts_by_service
from tripflow.operators.frames import broadcast_if_small, union_by_name
from tripflow.plans.marts import known_zones
from tripflow.plans.staging import RawFeeds
from tripflow.sources.partitioned import PartitionedTable
from tripflow.streaming.job import StreamJob, upsert_totals

_KEY_COLUMNS = {
    "locationid": "bigint",
    "hour_start": "timestamp_ntz",
    "borough": "string",
}
_COUNT_COLUMNS = dict.fromkeys(["yellow_count", "green_count", "fhv_count"], "bigint")


class HourlyDemandJob(StreamJob):
    """Counts raw pickups in known zones. Late-arriving rows count toward their pickup hour."""

    def __init__(self, folder: Location, zones: DataFrame):
        super().__init__(folder)
        self._zones = broadcast_if_small(
            known_zones(zones).select("locationid", "borough")
        )
        self._counts = PartitionedTable(
            folder / "hourly_demand",
            {**_KEY_COLUMNS, **_COUNT_COLUMNS, "pickup_month": "date"},
            ["pickup_month"],
        )

    def prepare(self, inputs: RawFeeds) -> DataFrame:
        return union_by_name(
            raw_df.filter(F.isnotnull(feed.pickup)).select(
                F.lit(feed.label).alias("service_type"),
                F.col("pulocationid").alias("locationid"),
                hour_start(feed.pickup).alias("hour_start"),
            )
            for feed, raw_df in inputs.items()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = (
            batch_df.groupBy("locationid", "hour_start")
            .agg(*counts_by_service())
            .join(self._zones, "locationid")
            .withColumn("pickup_month", month_of("hour_start"))
        )
        upsert_totals(self._counts, changes_df, list(_KEY_COLUMNS), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read().drop("pickup_month")
