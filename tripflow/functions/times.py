"""Date and time expressions for timezone-naive timestamps.

Trip timestamps have no time zone. These helpers avoid ``date_trunc``, ``date_format`` and
``timestampdiff``, which convert through the session time zone and shift values in a DST gap.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(day_of(column), "month")


def month_start(column: str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return month_of(column).cast("timestamp_ntz")


def hour_start(column: str) -> Column:
    return day_of(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def is_weekend(column: str) -> Column:
    return F.weekday(column) >= 5


def month_index(column: str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(column) * 12 + F.month(column)


def seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("bigint")


def trip_seconds() -> Column:
    """Return the trip duration in seconds, using the standard pickup and dropoff columns."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def time_slot(column: str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(
        (F.col(column) - midnight(date(1970, 1, 1))).cast("bigint") / bucket_seconds
    )


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def within_days(column: str, first_day: date, last_day: date) -> Column:
    """Build an inclusive date range filter that supports Parquet predicate pushdown."""
    return (F.col(column) >= midnight(first_day)) & (
        F.col(column) < midnight(last_day + timedelta(days=1))
    )


def within_months(column: str, first_days: Iterable[date | str | None]) -> Column:
    """Build a filter like :func:`within_days` for a list of months. ``None`` matches nulls."""

    def build_predicate(first_day: date | str) -> str:
        start = f"TIMESTAMP_NTZ '{first_day}'"
        return f"{column} >= {start} AND {column} < {start} + INTERVAL 1 MONTH"

    predicates = [
        build_predicate(day) if day else f"{column} IS NULL" for day in first_days
    ]
    return F.expr(" OR ".join(predicates) or "false")
