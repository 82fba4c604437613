"""Builders for small synthetic datasets that match the source table schemas."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FEEDS, FHV, GREEN, YELLOW, Feed
from tripflow.filesystem import Location
from tripflow.operators.frames import create_small_frame
from tripflow.plans import marts, staging
from tripflow.sources.archive import FILE_COLUMNS, LINE_COLUMNS
from tripflow.sources.zone_lookup import ZONE_COLUMNS

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))

TABLES = {
    **{feed.table: {**feed.columns, "file_month": "date"} for feed in FEEDS},
    "taxi_zones": ZONE_COLUMNS,
    "csv_files": FILE_COLUMNS,
    "csv_lines": LINE_COLUMNS,
}

OFF_THE_MAP, UNLISTED = 8, 999
ZONES = [
    (1, "North", "Quillmere", "Boro Belt"),
    (2, "North", "Harbour", "Inner Ring"),
    (3, "South", "Quillmere", "Boro Boro"),
    (4, "unknown", None, "boro belt"),
    (5, "South", 'Tinker\'s Stair, "The Ladder" ', ""),
    (6, "", "Éclair\\\nQuay\r\n", "N/A"),
    (7, None, "NA", None),
    (OFF_THE_MAP, "Unknown", "NULL", "NA"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(pickup: str | datetime | None, seconds: int | None = 600, **overrides) -> dict:
    """Build a trip for any feed from defaults and ``overrides``, using standard column names."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    defaults = {
        "vendorid": 1,
        "dispatching_base_num": "B1",
        "affiliated_base_num": "B1",
        "pickup_datetime": start,
        "dropoff_datetime": end,
        "ratecodeid": 1,
        "pickup_locationid": 1,
        "dropoff_locationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "payment_type": 1,
        "file_month": JANUARY,
    }
    return defaults | overrides


def raw_rows(feed: Feed, trips: Iterable[dict]) -> list[tuple]:
    return [
        tuple(t.get(feed.standard_name(name)) for name in TABLES[feed.table])
        for t in trips
    ]


def raw(spark: SparkSession, feed: Feed, trips: Iterable[dict]) -> DataFrame:
    return create_small_frame(spark, raw_rows(feed, trips), TABLES[feed.table])


def taxi_feeds(spark: SparkSession, green=(), yellow=()) -> dict[Feed, DataFrame]:
    return {GREEN: raw(spark, GREEN, green), YELLOW: raw(spark, YELLOW, yellow)}


def zone_lookup(spark: SparkSession, rows=ZONES) -> DataFrame:
    return create_small_frame(spark, rows, ZONE_COLUMNS)


def zones(spark: SparkSession, rows=ZONES) -> DataFrame:
    return marts.dim_zones(zone_lookup(spark, rows))


def build_fact_trips(
    spark: SparkSession, green=(), yellow=(), zone_rows=ZONES
) -> DataFrame:
    staged = staging.stage_taxi_trips(taxi_feeds(spark, green, yellow))
    return marts.fact_trips(staged, zones(spark, zone_rows))


def build_staged_rides(spark: SparkSession, rides: Iterable[dict]) -> DataFrame:
    return staging.stage_fhv_trips(raw(spark, FHV, rides))


def write_dataset(output_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write all source tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    for table, columns in TABLES.items():
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def write_csv(file: Location, *lines: str) -> Location:
    """Write lines to a text file, gzip-compressed if the name ends in ``.gz``."""
    path = Path(file.path)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return file
