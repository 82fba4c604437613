"""Deliveries: the monthly CSV files in which trips arrive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import (
    UNDECLARED,
    Feed,
    get_feed_by_name,
    detect_feed_from_header,
    header_names,
)
from tripflow.filesystem import Location
from tripflow.operators.frames import create_small_frame

DELIVERY_KEY = {"file_id": "bigint", "service": "string", "file_month": "date"}

_MONTHLY_NAME = re.compile(r"(green|yellow|fhv)_tripdata_(\d{4}-\d\d)\.csv(?:\.gz)?")


@dataclass(frozen=True)
class Delivery:
    """A CSV file with a header, or a directory of part files that share the same header.

    For each service and month, the delivery with the highest ``file_id`` is current.
    ``location`` is None if the lines are stored only in the archive.
    """

    file_id: int
    file_name: str
    feed: Feed
    month: date | None
    header: str
    location: Location | None = None

    @classmethod
    def at(cls, location: Location) -> Delivery:
        """Create a delivery from a file, using its modification time as the ID.

        The service and month are parsed from names like ``green_tripdata_2019-01.csv.gz``. For
        other names, the service is inferred from the header and the month is unknown. A header with
        none of the service's columns is rejected, since the file would load as all-null rows.
        """
        delivery = cls.undeclared_at(location)
        feed = detect_feed_from_header(delivery.header)
        month = None
        if name_match := _MONTHLY_NAME.fullmatch(location.name):
            if feed and feed.name != name_match[1]:
                raise ValueError(
                    f"{location.path} has the header of a {feed.name} file"
                )
            feed = get_feed_by_name(name_match[1])
            month = date.fromisoformat(f"{name_match[2]}-01")
        if feed is None:
            raise ValueError(
                f"neither name nor header of {location.path} tells its service"
            )
        if not feed.columns.keys() & delivery.field_names:
            raise ValueError(
                f"the header of {location.path} names no column of {feed.table}"
            )
        return replace(delivery, feed=feed, month=month)

    @classmethod
    def undeclared_at(cls, location: Location) -> Delivery:
        """Create a delivery from any file with a header, without validating its name or columns."""
        header = _first_part(location).first_line()
        return cls(
            location.modified_millis(),
            location.name,
            UNDECLARED,
            None,
            header,
            location,
        )

    @property
    def field_names(self) -> list[str]:
        return header_names(self.header.lower())

    @property
    def tag(self) -> str:
        """A delivery identifier that is safe to use as a directory name."""
        name_hash = zlib.crc32(self.file_name.encode())
        return (
            f"{self.feed.name}_{self.month or 'undated'}_{self.file_id}_{name_hash:08x}"
        )


def find_deliveries(folder: Location) -> list[Delivery]:
    """List the monthly files in a landing directory."""
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    return [
        Delivery.at(file)
        for file in folder.glob("*")
        if _MONTHLY_NAME.fullmatch(file.name)
    ]


def current(
    deliveries: Iterable[Delivery],
    feeds: Collection[Feed] | None = None,
    months: Collection[date] | None = None,
) -> list[Delivery]:
    """Return the latest delivery per service and month, optionally filtered by feed and month."""
    latest = {}
    for delivery in sorted(deliveries, key=lambda d: d.file_id):
        feed, month = delivery.feed, delivery.month
        if month is None:
            raise ValueError(f"the name {delivery.file_name!r} does not tell the month")
        if (feeds is None or feed in feeds) and (months is None or month in months):
            latest[feed, month] = delivery
    return list(latest.values())


def batch_by_delivery_order(deliveries: Iterable[Delivery]) -> list[list[Delivery]]:
    """Batch deliveries so that the nth batch holds the nth delivery of each service and month."""
    groups: dict[tuple, list[Delivery]] = {}
    for delivery in sorted(deliveries, key=lambda d: d.file_id):
        groups.setdefault((delivery.feed, delivery.month), []).append(delivery)
    return [list(filter(None, batch)) for batch in zip_longest(*groups.values())]


def split_on_new_columns(deliveries: Iterable[Delivery]) -> list[list[Delivery]]:
    """Batch each service's deliveries in month order, splitting before any that adds a column."""
    batches: dict[int, list[Delivery]] = {}
    for feed, feed_deliveries in group_by_feed(deliveries).items():
        known_cols, schema_version = set(feed.columns), 0
        for delivery in sorted(feed_deliveries, key=lambda d: d.month):
            schema_version += not known_cols.issuperset(delivery.field_names)
            known_cols.update(delivery.field_names)
            batches.setdefault(schema_version, []).append(delivery)
    return [batches[schema_version] for schema_version in sorted(batches)]


def group_by_feed(deliveries: Iterable[Delivery]) -> dict[Feed, list[Delivery]]:
    groups: dict[Feed, list[Delivery]] = {}
    for delivery in deliveries:
        groups.setdefault(delivery.feed, []).append(delivery)
    return groups


def require_single_feed(deliveries: Iterable[Delivery]) -> Feed:
    feeds = list(group_by_feed(deliveries))
    if len(feeds) != 1:
        raise ValueError(
            f"expected the files of one service, not {[f.name for f in feeds]}"
        )
    return feeds[0]


def as_frame(spark: SparkSession, deliveries: Iterable[Delivery]) -> DataFrame:
    rows = [(d.file_id, d.feed.name, d.month) for d in deliveries]
    return create_small_frame(spark, rows, DELIVERY_KEY)


def _first_part(location: Location) -> Location:
    if not location.is_folder():
        return location
    part_files = location.glob("[^._]*")
    if not part_files:
        raise FileNotFoundError(f"no data file in {location.path}")
    return part_files[0]
