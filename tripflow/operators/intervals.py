"""Operators on timestamped events and intervals.

Each key's rows are pre-aggregated into time slots before the shuffle, so the amount a task sorts
is bounded by the time range, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import day_of, seconds_between, time_slot


def aggregate_by_time_slot(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slot_seconds: int,
    *measures: Column,
) -> DataFrame:
    """Compute ``first_time``, ``last_time``, ``events`` and any extra measures per key and slot."""
    return (
        events.groupBy(*keys, time_slot(time_col, slot_seconds).alias("slot"))
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.count("*").alias("events"),
            *measures,
        )
        .drop("slot")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = seconds_between("reached", "first_time") > gap_seconds
    return (
        intervals.withColumn("reached", max_previous_end)
        .withColumn("spell_no", F.count(F.when(is_new_interval, 1)).over(window))
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .drop("spell_no")
    )


def count_events_with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *measures: Column,
) -> DataFrame:
    """Extend :func:`aggregate_by_time_slot` with ``accompanied``, the number of events that have
    another event within ``gap_seconds``.

    No self-join is needed: events that share a slot all qualify, and an event alone in its slot
    is only compared with the last event of the previous slot and the first event of the next.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    neighbours = {
        "before": F.lag("last_time").over(window),
        "after": F.lead("first_time").over(window),
    }
    has_neighbour = (
        (F.col("events") > 1)
        | (seconds_between("before", "first_time") <= gap_seconds)
        | (seconds_between("last_time", "after") <= gap_seconds)
    )
    return (
        aggregate_by_time_slot(events, keys, time_col, gap_seconds, *measures)
        .withColumns(neighbours)
        .withColumn("accompanied", F.when(has_neighbour, F.col("events")).otherwise(0))
        .drop(*neighbours)
    )


def daily_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the peak number of concurrent intervals and its time, per key and ``day``.

    Concurrency is measured at interval starts, so days without a start are omitted. The running
    count is computed within each day. Intervals carried over from earlier days offset all of a
    day's counts equally, so they are added afterwards from the daily aggregates.
    """
    endpoints = F.array(
        F.struct(F.col(start_col).alias("time"), F.lit(1).alias("step")),
        F.struct(F.col(end_col).alias("time"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.filter(F.col(end_col) > F.col(start_col))
        .select(*keys, F.inline(endpoints))
        .groupBy("time", *keys)
        .agg(F.sum("step").alias("change"), (F.max("step") > 0).alias("has_start"))
        .withColumn("day", day_of("time"))
    )
    running_count = F.sum("change").over(
        Window.partitionBy("day", *keys).orderBy("time")
    )
    peak_sort_key = F.struct((-F.col("opened")).alias("minus_opened"), "time")
    daily_stats = (
        deltas.withColumn("opened", running_count)
        .groupBy("day", *keys)
        .agg(
            F.min(F.when(F.col("has_start"), peak_sort_key)).alias("best"),
            F.sum("change").alias("net"),
        )
    )
    carryover = F.sum("net").over(Window.partitionBy(*keys).orderBy("day")) - F.col(
        "net"
    )
    return daily_stats.select(
        *keys,
        "day",
        (carryover - F.col("best.minus_opened")).alias("peak"),
        F.col("best.time").alias("peak_time"),
    ).filter("peak_time IS NOT NULL")
