"""Gap-based sessionization of pickups per dispatching base."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FHV
from tripflow.filesystem import Location
from tripflow.functions.times import month_of
from tripflow.operators.intervals import merge_intervals, aggregate_by_time_slot
from tripflow.plans.staging import RawFeeds
from tripflow.sources.partitioned import Partition, PartitionedTable
from tripflow.streaming.job import StreamJob, format_batch_label

_SESSION_KEYS = ["dispatching_base_num"]
_SESSION_COLUMNS = {
    "dispatching_base_num": "string",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "events": "bigint",
    "first_month": "date",
    "last_month": "date",
}


class DispatchBaseSessionsJob(StreamJob):
    """Sessionizes trips by base. A late-arriving trip may extend a stored session or merge two.

    Sessions can last for months. They are partitioned by start and end month, so partitions
    that a batch cannot affect are pruned by folder name alone.
    """

    def __init__(self, folder: Location, gap_seconds: int = 1800):
        super().__init__(folder)
        self._gap_seconds = gap_seconds
        self._table = PartitionedTable(
            folder / "sessions", _SESSION_COLUMNS, ["first_month", "last_month"]
        )

    def prepare(self, inputs: RawFeeds) -> DataFrame:
        return inputs[FHV].select(*_SESSION_KEYS, FHV.pickup).dropna()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table
        label = format_batch_label(batch_id)
        if table.has_published(label):
            return
        affected_partitions = self._within_reach(batch_df)
        intervals_df = aggregate_by_time_slot(
            batch_df, _SESSION_KEYS, FHV.pickup, self._gap_seconds
        )
        existing_df = table.read(affected_partitions).select(*intervals_df.columns)
        sessions_df = merge_intervals(
            existing_df.unionByName(intervals_df), _SESSION_KEYS, self._gap_seconds
        ).withColumns(
            {"first_month": month_of("first_time"), "last_month": month_of("last_time")}
        )
        table.overwrite(table.grouped(sessions_df), affected_partitions, label)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *_SESSION_KEYS,
            "first_time AS first_pickup",
            "last_time AS last_pickup",
            "events AS trips",
        )

    def _within_reach(self, batch_df: DataFrame) -> list[Partition]:
        """Return partitions spanning a month within the session gap of any pickup in the batch."""
        pickup = F.col(FHV.pickup)
        gap = F.lit(timedelta(seconds=self._gap_seconds))
        bounds_df = batch_df.select(
            F.explode(F.array(pickup - gap, pickup + gap)).alias("time")
        )
        months_df = bounds_df.select(month_of("time").alias("month")).distinct()
        months = [row.month for row in months_df.selectExpr("string(month)").collect()]
        return [
            (first_month, last_month)
            for first_month, last_month in self._table.partitions()
            if any(first_month <= month <= last_month for month in months)
        ]
