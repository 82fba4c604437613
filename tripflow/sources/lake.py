"""Parquet data lake of typed, uncleaned trips, partitioned by service, file year and file month.

Rows are partitioned by the month of their source file, not by pickup month. Otherwise a single
out-of-period row in a new file would overwrite another month.

A month without rows is an empty directory, which distinguishes it from one that was never
delivered. Undeclared columns are recorded in the table's ``_columns`` directory. Months written
before a column was added are not rewritten, and return null for that column.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Columns, Feed
from tripflow.filesystem import Location, ScratchFolder
from tripflow.operators.frames import create_small_frame
from tripflow.sources.partitioned import Partition, PartitionedTable

log = logging.getLogger(__name__)

ALL_MONTHS = tuple(range(1, 13))

# A source column with one of these names is stored as "delivered_<name>".
_RESERVED_NAMES = ("file_year", "file_month", "service")


class NoSuchMonths(LookupError):
    """Raised when none of the requested months exist."""


def months_of(year: int, months: Iterable[int] = ALL_MONTHS) -> list[date]:
    """Return the first day of each given month in a year."""
    return [date(year, month, 1) for month in sorted(set(months))]


def absent_months(
    requested: Sequence[date], existing: Collection[date], source: str
) -> list[date]:
    """Log and return the requested months that are missing. Raise if all of them are."""
    missing = [month for month in requested if month not in existing]
    message = (
        f"missing from {source}: {', '.join(f'{month:%Y-%m}' for month in missing)}"
    )
    if len(missing) == len(requested):
        raise NoSuchMonths(message)
    if missing:
        log.warning("%s", message)
    return missing


def with_file_year(df: DataFrame) -> DataFrame:
    return df.withColumn("file_year", F.year("file_month"))


@dataclass(frozen=True)
class Lake:
    root: Location
    compression: str = "gzip"

    def table(self, feed: Feed) -> PartitionedTable:
        columns = {**self.columns(feed), "file_year": "int", "file_month": "date"}
        return PartitionedTable(
            self.root / feed.table,
            columns,
            ("file_year", "file_month"),
            self.compression,
        )

    def columns(self, feed: Feed) -> Columns:
        return {
            **feed.columns,
            **dict.fromkeys(self.extra_columns(feed).values(), "string"),
        }

    def extra_columns(self, feed: Feed) -> dict[str, str]:
        """Return the table's mapping of undeclared header names to stored column names."""
        schema_files = (self.root / feed.table).glob("_columns/*.json")
        return dict(json.loads(schema_files[-1].first_line())) if schema_files else {}

    def add_columns(self, feed: Feed, header_names: Iterable[str]) -> None:
        """Add a string column to the table schema for each new lowercase header name."""
        extras = self.extra_columns(feed)
        new_names = [
            name
            for name in header_names
            if name not in feed.columns and name not in extras
        ]
        for name in dict.fromkeys(new_names):
            column = name
            while column in _RESERVED_NAMES or column in extras.values():
                column = f"delivered_{column}"
            extras[name] = column
        if new_names:
            table_dir = self.root / feed.table
            with ScratchFolder(table_dir / "_drafts") as staging_dir:
                (staging_dir / "note").write_line(json.dumps(list(extras.items())))
                (staging_dir / "note").move_to(
                    table_dir / f"_columns/{len(extras):06d}.json"
                )

    def months(self, feed: Feed) -> list[date]:
        """Return the loaded months, including empty ones."""
        table = self.table(feed)
        table.require_whole()
        return sorted(date.fromisoformat(month) for _, month in table.partitions())

    def year_folder(self, feed: Feed, year: int) -> Location:
        return self.table(feed).folder / f"file_year={year}"

    def read(self, feed: Feed, months: Iterable[date] | None = None) -> DataFrame:
        """Read a service's rows with their ``file_month``, scanning only the requested months."""
        partitions = None if months is None else self.partitions(months)
        return self.table(feed).read(partitions).drop("file_year")

    def replace_months(
        self, feed: Feed, df: DataFrame, months: Iterable[date] = ()
    ) -> None:
        """Overwrite the months present in ``df``, and empty any listed months that have no rows."""
        table = self.table(feed)
        missing_cols = [
            name for name in self.extra_columns(feed).values() if name not in df.columns
        ]
        df = df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
        with table.draft(with_file_year(df)) as staging_table:
            for year, month in self.partitions(months):
                (
                    staging_table.folder / f"file_year={year}/file_month={month}"
                ).make_folder()
            table.publish(staging_table)

    def files(self, feed: Feed) -> DataFrame:
        """List each data file's ``path``, ``length`` and ``file_month`` without opening it."""
        columns = {"path": "string", "length": "bigint", "file_month": "date"}
        table = self.table(feed)
        table.require_whole()
        if table.folder.exists():
            files_df = self.root.spark.read.format("binaryFile").load(table.folder.path)
            if "file_month" in files_df.columns:
                return files_df.select(
                    *[F.col(name).cast(dtype) for name, dtype in columns.items()]
                )
        return create_small_frame(self.root.spark, [], columns)

    @staticmethod
    def partitions(months: Iterable[date]) -> list[Partition]:
        return [(month.year, month) for month in months]
