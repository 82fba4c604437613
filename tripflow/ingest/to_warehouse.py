"""Load warehouse tables from the lake or directly from delivered files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, Feed, get_feed_by_name
from tripflow.filesystem import Location
from tripflow.ingest.load_report import LoadReport, report_load
from tripflow.operators.cleaning import fill_missing_passengers
from tripflow.operators.frames import create_small_frame, union_by_name
from tripflow.sources.csv_files import load_by_service
from tripflow.sources.csv_lines import CsvLines
from tripflow.sources.deliveries import (
    DELIVERY_KEY,
    Delivery,
    as_frame,
    group_by_feed,
    current,
)
from tripflow.sources.lake import Lake, absent_months, months_of
from tripflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER = "loaded_files"

_LEDGER_COLUMNS = {**DELIVERY_KEY, "file_bytes": "bigint", "load_no": "bigint"}


def append_lake_months(
    lake: Lake,
    warehouse: Warehouse,
    table: str,
    service: str,
    year: int,
    months: Iterable[int],
    fill_passengers: bool = False,
    keep_month: bool = False,
) -> LoadReport:
    """Append the given months from the lake to a table, creating it if it does not exist.

    The report lists any months missing from the lake. If all are missing, nothing is written and
    :class:`NoSuchMonths` is raised. Reloading a month duplicates its rows; use
    :class:`DeliveryLoader` for idempotent loads.
    """
    feed = get_feed_by_name(service)
    requested_months = months_of(year, months)
    missing_months = absent_months(
        requested_months, lake.months(feed), f"the {service} lake"
    )
    source_df = lake.read(feed, requested_months)
    output_df = fill_missing_passengers(source_df) if fill_passengers else source_df
    warehouse.append(table, output_df if keep_month else output_df.drop("file_month"))
    report = report_load(
        table, output_df, uncleaned=source_df if fill_passengers else None
    )
    return replace(report, absent_months=missing_months)


class DeliveryLoader:
    """Incrementally sync one table per service with the current deliveries.

    Files are loaded in small per-service batches. Each batch overwrites its month partitions and is
    then recorded in a ledger table. After an interruption, only the uncommitted batch has to be
    reloaded, which is safe because the overwrite is idempotent.
    """

    def __init__(
        self, warehouse: Warehouse, quarantine: Location, files_per_commit: int = 3
    ):
        self._warehouse = warehouse
        self._quarantine = quarantine
        self._files_per_commit = files_per_commit
        warehouse.create_if_absent(LEDGER, _LEDGER_COLUMNS)
        for feed in FEEDS:
            columns = {**feed.columns, "file_id": "bigint", "file_month": "date"}
            warehouse.create_if_absent(feed.table, columns, partition_by="file_month")

    def run(self, deliveries: Iterable[Delivery]) -> list[Delivery]:
        """Load and return the pending deliveries."""
        ledger = self._ledger()
        pending = self.pending(deliveries)
        for service_files in group_by_feed(pending).values():
            for batch in batched(service_files, self._files_per_commit):
                entries = [self._entry(file, ledger) for file in batch]
                self.write(batch)
                entries_df = create_small_frame(
                    self._warehouse.spark, entries, _LEDGER_COLUMNS
                )
                self._warehouse.append(LEDGER, entries_df.coalesce(1))
                log.info("finished %s", [file.file_name for file in batch])
        return pending

    def pending(self, deliveries: Iterable[Delivery]) -> list[Delivery]:
        """Return the current deliveries whose fingerprint (ID and size) is not in the ledger.

        A changed file is therefore loaded even if it is older than the one it replaces. A file that
        was already loaded and has since been superseded is skipped with a warning.
        """
        ledger, pending = self._ledger(), []
        for file in current(deliveries):
            history = ledger.get((file.feed.name, file.month), [])
            fingerprint = _file_fingerprint(file)
            if fingerprint not in history:
                pending.append(file)
            elif fingerprint != history[-1]:
                log.warning(
                    "%s has been replaced; touch it to load it again",
                    file.location.path,
                )
        return pending

    def write(self, deliveries: Sequence[Delivery]) -> None:
        """Overwrite the deliveries' month partitions without updating the ledger."""
        load_by_service(deliveries, self._replace_months, self._quarantine)

    def status(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return each delivery's status (current or replaced) and its warehouse row count."""
        row_counts = union_by_name(
            self._warehouse.read(feed.table)
            .groupBy("file_id", F.lit(feed.name).alias("service"), "file_month")
            .count()
            for feed in FEEDS
        )
        latest_id = F.max("file_id").over(Window.partitionBy("service", "file_month"))
        return (
            as_frame(self._warehouse.spark, deliveries)
            .join(row_counts, list(DELIVERY_KEY), "left")
            .select(
                *DELIVERY_KEY,
                F.when(F.col("file_id") == latest_id, "current")
                .otherwise("replaced")
                .alias("status"),
                F.zeroifnull("count").alias("rows_in_table"),
            )
        )

    def _ledger(self) -> dict[tuple, list[tuple[int, int]]]:
        """Return the fingerprints of loaded files per service and month, in load order."""
        history: dict[tuple, list[tuple[int, int]]] = {}
        for row in self._warehouse.read(LEDGER).orderBy("load_no").collect():
            fingerprints = history.setdefault((row.service, row.file_month), [])
            fingerprints.append((row.file_id, row.file_bytes))
        return history

    @staticmethod
    def _entry(file: Delivery, ledger: dict[tuple, list]) -> tuple:
        file_id, size = _file_fingerprint(file)
        previous_loads = ledger.get((file.feed.name, file.month), [])
        return file_id, file.feed.name, file.month, size, len(previous_loads) + 1

    def _replace_months(
        self, feed: Feed, files: Sequence[Delivery], lines: CsvLines
    ) -> None:
        source_df = lines.rows_of(feed, "file_id", "file_month")
        self._warehouse.overwrite_partitions(feed.table, source_df)
        # A file with no rows overwrites nothing, leaving stale rows in its month partition.
        expected_file_ids = {file.month: file.file_id for file in files}
        target_df = self._warehouse.read(feed.table).filter(
            F.col("file_month").isin(list(expected_file_ids))
        )
        for month, file_id in (
            target_df.select("file_month", "file_id").distinct().collect()
        ):
            if file_id != expected_file_ids[month]:
                self._warehouse.empty_partition(feed.table, "file_month", str(month))


def _file_fingerprint(file: Delivery) -> tuple[int, int]:
    return file.file_id, file.location.size()
