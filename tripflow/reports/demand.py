"""Reports on taxi trip volume and demand over time."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import TAXI_FEEDS
from tripflow.functions.times import day_of, within_days
from tripflow.operators.frames import union_by_name
from tripflow.operators.intervals import daily_peak_overlap
from tripflow.plans.staging import RawFeeds

HOURS_PER_WEEK = 7 * 24


def count_trips_in_years(facts: DataFrame, years: Iterable[int]) -> DataFrame:
    """Count trips in the given years. Unlike ``year()``, range predicates are pushed down to the
    scan. On a published fact table, only the month partitions for those years are read.
    """
    time_column = (
        "pickup_month" if "pickup_month" in facts.columns else "pickup_datetime"
    )
    year_filters = [
        within_days(time_column, date(year, 1, 1), date(year, 12, 31)) for year in years
    ]
    return facts.filter(reduce(or_, year_filters, F.lit(False))).agg(
        F.count("*").alias("trips")
    )


def service_share(facts: DataFrame) -> DataFrame:
    """Return each taxi service's trip count and percentage of all trips."""
    labels = [feed.label for feed in TAXI_FEEDS]
    service_counts = [
        F.count_if(F.col("service_type") == label).alias(label) for label in labels
    ]
    return (
        facts.agg(F.count("*").alias("total"), *service_counts)
        .unpivot("total", labels, "service_type", "trips")
        .filter("trips > 0")
        .selectExpr("service_type", "trips", "100D * trips / total AS trip_percent")
    )


def weekly_profile(facts: DataFrame) -> DataFrame:
    """Count trips in each of the 168 hours of the week, per service and pickup borough."""
    group_keys = ["service_type", "pickup_borough"]
    hour_of_week = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    profiles = (
        facts.filter("pickup_datetime IS NOT NULL")
        .groupBy(*group_keys, hour_of_week.alias("hour_no"))
        .count()
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_no", "count"))).alias(
                "by_hour"
            ),
            F.sum("count").alias("week_trips"),
        )
    )
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    return (
        profiles.withColumn("hour_no", all_hours)
        .withColumn("trips", F.zeroifnull(F.try_element_at("by_hour", "hour_no")))
        .selectExpr(
            *group_keys,
            "int(hour_no DIV 24) + 1 AS weekday_no",
            "hour_no % 24 AS pickup_hour",
            "trips",
            "trips / week_trips AS week_share",
        )
    )


def delivered_days(feeds: RawFeeds) -> DataFrame:
    """Build a ``pickup_date`` spine per ``service_type``, covering every file month with data."""
    months = union_by_name(
        raw_df.select(F.lit(feed.label).alias("service_type"), "file_month")
        for feed, raw_df in feeds.items()
    )
    return (
        months.distinct()
        .selectExpr("*", "explode(sequence(0, day(last_day(file_month)) - 1)) AS days")
        .selectExpr("service_type", "date_add(file_month, days) AS pickup_date")
    )


def daily_trend(facts: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Return the trip count, 7-day rolling average and year-to-date total for each spine date.

    ``is_dip`` flags days with less than half the average trip count of the preceding 28 days.
    """
    join_keys = ["service_type", "pickup_date"]
    daily_counts = (
        facts.filter("pickup_datetime IS NOT NULL")
        .groupBy("service_type", day_of("pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )
    filled_counts = daily_counts.join(
        date_spine.withColumn("listed", F.lit(True)), join_keys, "full"
    ).fillna(0, "trips")
    daily_window = Window.partitionBy("service_type").orderBy(
        F.unix_date("pickup_date")
    )
    ytd_window = Window.partitionBy("service_type", F.year("pickup_date")).orderBy(
        "pickup_date"
    )
    prior_28_day_trips = F.zeroifnull(
        F.sum("trips").over(daily_window.rangeBetween(-28, -1))
    )
    trend_columns = {
        "avg_7_days": F.sum("trips").over(daily_window.rangeBetween(-6, 0)) / 7,
        "year_to_date": F.sum("trips").over(ytd_window),
        "is_dip": F.col("trips") * 2 * 28 < prior_28_day_trips,
    }
    return filled_counts.withColumns(trend_columns).filter("listed").drop("listed")


def peak_concurrency(facts: DataFrame) -> DataFrame:
    """Return peak concurrent trips per service and day, a lower bound on active fleet size."""
    peaks = daily_peak_overlap(
        facts, ["service_type"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "pickup_date", "peak": "peak_trips"})
