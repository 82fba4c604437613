"""Load requested months from CSV deliveries into the lake and then into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import get_feed_by_name
from tripflow.filesystem import Location
from tripflow.ingest.load_report import LoadReport
from tripflow.ingest.to_lake import backfill_lake
from tripflow.ingest.to_warehouse import append_lake_months
from tripflow.operators.frames import create_small_frame
from tripflow.sources.csv_files import quarantine_table
from tripflow.sources.deliveries import Delivery, current
from tripflow.sources.lake import ALL_MONTHS, Lake, months_of
from tripflow.sources.warehouse import Warehouse

_MONTH_COLUMNS = {"service": "string", "file_month": "date", "file_id": "bigint"}


@dataclass(frozen=True)
class MonthRequests:
    deliveries: Sequence[Delivery]
    lake: Lake
    quarantine: Location
    warehouse: Warehouse

    def load(
        self, service: str, year: int, months: Sequence[int] = ALL_MONTHS
    ) -> LoadReport:
        """Backfill the months into the lake and append them to the service's warehouse table.

        The report lists months with no delivery. If all requested months are missing, nothing is
        written and :class:`NoSuchMonths` is raised.
        """
        backfill_lake(
            self.deliveries, self.lake, self.quarantine, service, year, months
        )
        table = get_feed_by_name(service).table
        return append_lake_months(
            self.lake, self.warehouse, table, service, year, months, keep_month=True
        )

    def outcome(
        self, service: str, year: int, months: Sequence[int] = ALL_MONTHS
    ) -> DataFrame:
        """Return the file ID, load status and per-store row counts for each requested month."""
        feed = get_feed_by_name(service)
        requested_months = months_of(year, months)
        files = current(self.deliveries, [feed], requested_months)
        file_id_by_month = {file.month: file.file_id for file in files}
        month_rows = [
            (service, month, file_id_by_month.get(month)) for month in requested_months
        ]
        report_df = create_small_frame(self.warehouse.spark, month_rows, _MONTH_COLUMNS)
        store_dfs = {
            "rejected_lines": quarantine_table(self.quarantine).read(
                (f.tag,) for f in files
            ),
            "lake_rows": self.lake.read(feed, file_id_by_month),
            "warehouse_rows": (
                self.warehouse.read(feed.table) if files else report_df.limit(0)
            ),
        }
        is_delivered = F.col("file_id").isNotNull()
        for count_col, df in store_dfs.items():
            joined_df = report_df.join(
                df.groupBy("file_month").count(), "file_month", "left"
            )
            row_count = F.when(is_delivered, F.zeroifnull("count"))
            report_df = joined_df.withColumn(count_col, row_count).drop("count")
        month_status = F.when(~is_delivered, "absent").when(
            F.col("lake_rows") == 0, "empty"
        )
        request_status = (
            "failed"
            if not files
            else "incomplete" if len(files) < len(requested_months) else "complete"
        )
        return report_df.select(
            *_MONTH_COLUMNS,
            month_status.otherwise("loaded").alias("month_status"),
            *store_dfs,
            F.lit(request_status).alias("request_status"),
        )
