"""Staging: standardize the column names and types of raw trips and add a surrogate key.

Taxi records have no ID and are often delivered more than once. They are deduplicated on service,
vendor and pickup second. The first record is kept after sorting by the remaining columns in schema
order (ascending, nulls last), so the result does not depend on input order. For-hire (FHV) records
are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tripflow.feeds import FHV, GREEN, Columns, Feed
from tripflow.functions import macros
from tripflow.operators.frames import union_by_name
from tripflow.operators.ranking import deduplicate_by_key

RawFeeds = Mapping[Feed, DataFrame]

STREET_HAIL = 1

# Pickup time comes first because it resolves nearly every comparison when sorting by key.
TRIP_KEY = ("pickup_datetime", "vendorid", "service_type")

TAXI_COLUMNS = {
    GREEN.standard_name(name): dtype for name, dtype in GREEN.columns.items()
}
RECORD_COLUMNS = {"service_type": "string", **TAXI_COLUMNS, "file_month": "date"}
RECORD_ORDER = tuple(name for name in RECORD_COLUMNS if name not in TRIP_KEY)
AMOUNTS = tuple(name for name, dtype in TAXI_COLUMNS.items() if dtype == "double")

# Derived staging columns, which can be dropped before a shuffle and recomputed afterwards.
TAXI_DERIVED = {
    "tripid": macros.trip_key("vendorid", "pickup_datetime"),
    "payment_type_description": macros.payment_description("payment_type"),
}
FHV_DERIVED = {"tripid": macros.trip_key("dispatching_base_num", "pickup_datetime")}

_IDENTIFIERS = ("vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid")
_STAGED_FHV_COLUMNS = (
    "dispatching_base_num",
    "pickup_locationid",
    "dropoff_locationid",
    "affiliated_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "sr_flag",
)


def taxi_records(feeds: RawFeeds) -> DataFrame:
    """Union raw rows with a non-null vendor as :data:`RECORD_COLUMNS`, leaving values unchanged."""

    def standardize_schema(feed: Feed, raw_df: DataFrame) -> DataFrame:
        lineage_columns = ["file_month"] if "file_month" in raw_df.columns else []
        select_exprs = _standardized_select_list(feed, dict(raw_df.dtypes))
        return raw_df.selectExpr(
            f"'{feed.label}' AS service_type", *select_exprs, *lineage_columns
        )

    return union_by_name(standardize_schema(*entry) for entry in feeds.items()).filter(
        "vendorid IS NOT NULL"
    )


def round_amounts(records: DataFrame) -> DataFrame:
    """Round amounts to staging precision, so comparisons agree before and after staging."""
    return records.selectExpr(*_rounded_select_list(records.columns))


def survivors(records: DataFrame, within: Iterable[str] = ()) -> DataFrame:
    """Deduplicate records on the trip key plus any columns in ``within``."""
    keys = [*TRIP_KEY, *within]
    order_by = [
        name for name in RECORD_ORDER if name in records.columns and name not in keys
    ]
    return deduplicate_by_key(records, keys, order_by)


def as_staged(records: DataFrame) -> DataFrame:
    """Add the trip ID and payment description to deduplicated records; cast amounts to decimal."""
    return records.selectExpr(*_staged(records.columns))


def deduplicate_records(
    feeds: RawFeeds, through: str = "congestion_surcharge"
) -> DataFrame:
    """Return deduplicated records for one or both taxi services, with amounts still as doubles.

    ``through`` is the last column of :data:`RECORD_ORDER` that the caller needs. Later columns only
    break ties and cannot affect the values returned, so they are neither read nor shuffled.
    The optimizer cannot prune them itself, because they are all part of the sort order.
    """
    unused_columns = RECORD_ORDER[RECORD_ORDER.index(through) + 1 :]
    return survivors(round_amounts(taxi_records(feeds).drop(*unused_columns)))


def stage_taxi_trips(
    feeds: RawFeeds, through: str = "congestion_surcharge"
) -> DataFrame:
    """Return staged trips for one or both taxi services, including ``service_type``."""
    return as_staged(deduplicate_records(feeds, through))


def stage_fhv_trips(raw_df: DataFrame) -> DataFrame:
    """Standardize all FHV trips and add a trip ID built from dispatching base and pickup time."""
    return raw_df.selectExpr(
        *_standardized_select_list(FHV, dict(raw_df.dtypes))
    ).selectExpr(*_staged_fhv_select_list())


def staging_view_query(feed: Feed, source_table: str, source_schema: Columns) -> str:
    """Build the SQL for a feed's staging view, given its source table's name and schema."""
    standardized_sql = f"SELECT {', '.join(_standardized_select_list(feed, source_schema))} FROM {source_table}"
    if feed == FHV:
        return (
            f"SELECT {', '.join(_staged_fhv_select_list())} FROM ({standardized_sql})"
        )
    order_by = ", ".join(
        f"{name} NULLS LAST" for name in RECORD_ORDER if name in TAXI_COLUMNS
    )
    return f"""
        SELECT {", ".join(_staged(TAXI_COLUMNS))}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY pickup_datetime, vendorid ORDER BY {order_by}) n
            FROM (SELECT {", ".join(_rounded_select_list(TAXI_COLUMNS))} FROM ({standardized_sql}))
            WHERE vendorid IS NOT NULL
        )
        WHERE n = 1"""


def _standardized_select_list(feed: Feed, source_schema: Columns) -> list[str]:
    """Build select expressions that map raw columns to standard names and declared types."""
    source_types = {name.lower(): dtype for name, dtype in source_schema.items()}
    column_exprs = {
        feed.standard_name(name): macros.cast_source_column(
            name, source_types.get(name, dtype), dtype
        )
        for name, dtype in feed.columns.items()
    }
    if feed != FHV:
        column_exprs.setdefault("trip_type", f"CAST({STREET_HAIL} AS bigint)")
        column_exprs = {name: column_exprs[name] for name in TAXI_COLUMNS}
    return [f"{expr} AS {name}" for name, expr in column_exprs.items()]


def _rounded_select_list(columns: Iterable[str]) -> list[str]:
    return [f"{macros.round_amount(c)} AS {c}" if c in AMOUNTS else c for c in columns]


def _staged(columns: Iterable[str]) -> list[str]:
    select_exprs = [f"{macros.trip_key('vendorid', 'pickup_datetime')} AS tripid"]
    for name in sorted(columns, key=lambda name: name not in _IDENTIFIERS):
        select_exprs.append(
            f"{macros.to_money(name)} AS {name}" if name in AMOUNTS else name
        )
        if name == "payment_type":
            select_exprs.append(
                f"{macros.payment_description(name)} AS payment_type_description"
            )
    return select_exprs


def _staged_fhv_select_list() -> list[str]:
    tripid_expr = macros.trip_key("dispatching_base_num", "pickup_datetime")
    return [f"{tripid_expr} AS tripid", *_STAGED_FHV_COLUMNS]
