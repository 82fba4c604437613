"""Definitions and schemas for the green, yellow and FHV trip feeds."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""Mapping of column names to SQL types, in table order."""

_COLUMN_RENAMES = {
    "pulocationid": "pickup_locationid",
    "dolocationid": "dropoff_locationid",
    "affiliated_base_number": "affiliated_base_num",
}


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return f"`{name.replace('`', '``')}`"


def columns_to_ddl(columns: Columns) -> str:
    """Render columns as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class Feed:
    """A service's raw trip feed. ``name`` is used in paths and ``label`` in the models."""

    name: str
    label: str
    time_prefix: str
    columns: Columns = field(compare=False, repr=False)

    @property
    def table(self) -> str:
        return f"{self.name}_trips"

    @property
    def pickup(self) -> str:
        return f"{self.time_prefix}pickup_datetime"

    def standard_name(self, column: str) -> str:
        """Map a raw column name to the canonical name shared by all feeds and models."""
        return _COLUMN_RENAMES.get(column, column.removeprefix(self.time_prefix))


def _build_taxi_feed(name: str, time_prefix: str, has_trip_type: bool) -> Feed:
    columns = {
        "vendorid": "bigint",
        f"{time_prefix}pickup_datetime": "timestamp_ntz",
        f"{time_prefix}dropoff_datetime": "timestamp_ntz",
        "ratecodeid": "bigint",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "store_and_fwd_flag": "string",
        "passenger_count": "bigint",
        "trip_distance": "double",
        **({"trip_type": "bigint"} if has_trip_type else {}),
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "congestion_surcharge": "double",
    }
    return Feed(name, name.capitalize(), time_prefix, columns)


GREEN = _build_taxi_feed("green", "lpep_", has_trip_type=True)
YELLOW = _build_taxi_feed("yellow", "tpep_", has_trip_type=False)
FHV = Feed(
    name="fhv",
    label="FHV",
    time_prefix="",
    columns={
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "bigint",
        "affiliated_base_number": "string",
    },
)

TAXI_FEEDS = (GREEN, YELLOW)
FEEDS = (GREEN, YELLOW, FHV)

UNDECLARED = Feed("undeclared", "Undeclared", time_prefix="", columns={})
"""Placeholder feed for CSV sources with no declared schema."""


def get_feed_by_name(service: str) -> Feed:
    for feed in FEEDS:
        if feed.name == service:
            return feed
    raise ValueError(
        f"unknown service {service!r}; expected one of {[f.name for f in FEEDS]}"
    )


def header_names(header: str) -> list[str]:
    """Parse a CSV header line into unquoted column names."""
    return next(csv.reader([header]), [])


def detect_feed_from_header(header: str) -> Feed | None:
    """Return the feed whose pickup timestamp column appears in the CSV header, or None."""
    column_names = header_names(header.lower())
    return next((feed for feed in FEEDS if feed.pickup in column_names), None)
