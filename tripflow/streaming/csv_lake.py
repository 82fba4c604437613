"""Streaming ingestion of CSV lines into the data lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS
from tripflow.filesystem import Location
from tripflow.operators.frames import union_by_name
from tripflow.session import run_concurrently
from tripflow.sources.archive import LINE_COLUMNS
from tripflow.sources.csv_lines import CsvLines
from tripflow.sources.deliveries import Delivery, as_frame
from tripflow.sources.partitioned import PartitionedTable
from tripflow.streaming.job import Inputs, StreamJob, format_batch_label

LINES_STREAM = "csv_lines"

_LAKE_PARTITION_COLUMNS = {
    "file_month": "date",
    "file_id": "bigint",
    "batch_id": "bigint",
}
_REJECT_COLUMNS = {
    **LINE_COLUMNS,
    "reason": "string",
    "column_name": "string",
    "batch_id": "bigint",
}


class CsvToLakeJob(StreamJob):
    """Writes each delivered CSV line exactly once, to its service's lake table or to quarantine.

    The only input stream is keyed by :data:`LINES_STREAM`.
    """

    def __init__(self, folder: Location, deliveries: Sequence[Delivery]):
        super().__init__(folder)
        self._deliveries = deliveries
        self._quarantine = PartitionedTable(
            folder / "quarantine", _REJECT_COLUMNS, ["batch_id"]
        )
        self._lake = {
            feed: PartitionedTable(
                folder / feed.table,
                {**feed.columns, **_LAKE_PARTITION_COLUMNS},
                list(_LAKE_PARTITION_COLUMNS),
            )
            for feed in FEEDS
        }

    def prepare(self, inputs: Inputs) -> DataFrame:
        return inputs[LINES_STREAM]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = CsvLines(batch_df, self._deliveries)
        label = format_batch_label(batch_id)

        def write_batch(table: PartitionedTable, df: DataFrame) -> None:
            table.overwrite(df.withColumn("batch_id", F.lit(batch_id)), label=label)

        jobs = [
            partial(write_batch, self._quarantine, lines.rejected().hint("rebalance"))
        ]
        for feed, table in self._lake.items():
            jobs.append(
                partial(
                    write_batch, table, lines.rows_of(feed, "file_month", "file_id")
                )
            )
        run_concurrently(self.folder.spark, jobs)

    def read(self) -> DataFrame:
        """Return the loaded and rejected counts and the pickup time range for each file."""
        lake_df = union_by_name(
            table.read().select("file_id", F.col(feed.pickup).alias("pickup"))
            for feed, table in self._lake.items()
        )
        load_stats_df = lake_df.groupBy("file_id").agg(
            F.count("*").alias("loaded_rows"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
        reject_counts_df = self._quarantine.read().groupBy("file_id").count()
        return (
            as_frame(self.folder.spark, self._deliveries)
            .join(load_stats_df, "file_id", "left")
            .join(reject_counts_df, "file_id", "left")
            .select(
                "file_id",
                "service",
                "file_month",
                F.zeroifnull("loaded_rows").alias("loaded_rows"),
                F.zeroifnull("count").alias("rejected_lines"),
                "first_pickup",
                "last_pickup",
            )
        )
