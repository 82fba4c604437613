"""An append-only table of taxi records that stores a streaming job's state."""

from __future__ import annotations

from heapq import nsmallest

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripflow.feeds import Columns
from tripflow.filesystem import Location
from tripflow.functions.times import day_of, month_of
from tripflow.sources.partitioned import Partition, PartitionedTable
from tripflow.streaming.job import format_batch_label


class TripLog:
    """Trip records partitioned by pickup month and batch ID. Each batch writes only its new rows.

    Once a month has ``max_folders`` partitions, the smaller half are compacted before the next
    append. This keeps directory listings short while rarely rewriting large partitions, but means
    that only the latest batch can reliably be read on its own.

    Files are sorted by pickup time, so lookups can skip the row groups of other dates.
    """

    def __init__(self, folder: Location, columns: Columns, max_folders: int = 8):
        self._max_folders = max_folders
        self._columns = list(columns)
        table_columns = {
            **columns,
            "pickup_date": "date",
            "pickup_month": "date",
            "batch_id": "bigint",
        }
        self._table = PartitionedTable(
            folder, table_columns, ("pickup_month", "batch_id")
        )

    def has_batch(self, batch_id: int) -> bool:
        return self._table.has_published(format_batch_label(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        self._compact()
        batch_df = _with_pickup_date_columns(df).withColumn("batch_id", F.lit(batch_id))
        self._table.overwrite(
            _repartition_and_sort(batch_df), label=format_batch_label(batch_id)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        partitions = [p for p in self._table.partitions() if p[-1] == str(batch_id)]
        return self._table.read(partitions).select(*self._columns)

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose pickup date appears in ``df``, treating nulls as equal."""
        dates_df = (
            _with_pickup_date_columns(df)
            .select("pickup_date", "pickup_month")
            .distinct()
        )
        date_rows = dates_df.selectExpr(
            "string(pickup_date)", "string(pickup_month)"
        ).collect()
        pruned_df = self._table.read({(row.pickup_month,) for row in date_rows})
        return pruned_df.filter(_build_pickup_date_filter(date_rows)).select(
            *self._columns
        )

    def _compact(self) -> None:
        folders = self._table.partition_folders()
        partitions_by_month: dict[str | None, list[Partition]] = {}
        for partition in folders:
            partitions_by_month.setdefault(partition[0], []).append(partition)
        small_partitions = [
            partition
            for partitions in partitions_by_month.values()
            if len(partitions) >= self._max_folders
            for partition in nsmallest(
                len(partitions) // 2 + 1, partitions, lambda p: folders[p].size()
            )
        ]
        if small_partitions:
            # Compacted partitions get batch IDs counting down from -1, so none overwrites another.
            min_batch_id = min(
                int(batch_id)
                for partitions in partitions_by_month.values()
                for _, batch_id in partitions
            )
            compacted_df = self._table.read(small_partitions).withColumn(
                "batch_id", F.lit(min(min_batch_id, 0) - 1)
            )
            self._table.overwrite(_repartition_and_sort(compacted_df), small_partitions)


def _repartition_and_sort(df: DataFrame) -> DataFrame:
    rebalanced_df = df.hint("rebalance", "pickup_month")
    return rebalanced_df.sortWithinPartitions(
        "pickup_month", "batch_id", "pickup_datetime"
    )


def _with_pickup_date_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pickup_date": day_of("pickup_datetime"),
            "pickup_month": month_of("pickup_datetime"),
        }
    )


def _build_pickup_date_filter(date_rows: list[Row]) -> str:
    date_literals = ", ".join(
        f"DATE '{row.pickup_date}'" for row in date_rows if row.pickup_date
    )
    return (
        f"pickup_date IS NULL OR pickup_date IN ({date_literals})"
        if date_literals
        else "pickup_date IS NULL"
    )
