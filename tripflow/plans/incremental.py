"""Incrementally update stored models as new monthly files arrive.

All three tables are partitioned by pickup month. That month is part of every key, so a new file
only needs to be merged with the partitions that its pickups fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import Location, materialize
from tripflow.functions.macros import MONEY_TYPE
from tripflow.functions.times import month_of, within_months
from tripflow.operators.frames import create_small_frame
from tripflow.plans import marts, staging
from tripflow.plans.marts import REVENUE_KEY
from tripflow.plans.on_demand import revenue_of_feeds
from tripflow.plans.staging import RECORD_COLUMNS, TRIP_KEY, RawFeeds
from tripflow.sources.partitioned import PartitionedTable

_BY_MONTH = ("pickup_month",)


class FactTable:
    """The taxi fact table, with the ``file_month`` of each deduplicated record.

    Records with unknown zones are stored but filtered out on read. They are not valid facts, but
    must still take precedence over duplicates in later files that sort after them.
    """

    def __init__(self, folder: Location, zones: DataFrame):
        self._zones = marts.known_zones(zones)
        empty_df = create_small_frame(folder.spark, [], RECORD_COLUMNS)
        self._columns = dict(
            marts.fact_trips(staging.as_staged(empty_df), zones).dtypes
        )
        self._table = PartitionedTable(
            folder, {**self._columns, "pickup_month": "date"}, _BY_MONTH
        )

    def merge(self, feeds: RawFeeds) -> None:
        """Insert new keys, and update or delete trips superseded by a record that sorts first.

        Merging is idempotent and order-independent, and gives the same result as a full build.
        """
        table = self._table
        table.recover()
        arrived = _with_pickup_month(staging.round_amounts(staging.taxi_records(feeds)))
        # Listing the months scans the feeds, and is only needed to prune existing partitions.
        affected_partitions = table.partitions_of(arrived) if table.partitions() else []
        existing = table.read(affected_partitions).selectExpr(
            *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in arrived.dtypes]
        )
        # Add keys, decimals and zone names after both shuffles to keep the shuffled rows narrow.
        deduplicated = table.grouped(staging.survivors(existing.unionByName(arrived)))
        trips = marts.join_zones(staging.as_staged(deduplicated), self._zones, "left")
        table.overwrite(trips, affected_partitions)

    def read(self) -> DataFrame:
        is_fact = "pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL"
        return self._table.read().filter(is_fact).select(*self._columns)


class CurrentTrips:
    """The latest version of each taxi trip. Records in later files replace earlier ones.

    Each key stores its set of file months rather than a count, so replaying a batch does not
    double-count versions.
    """

    def __init__(self, folder: Location):
        schema = {
            **RECORD_COLUMNS,
            "file_months": "array<date>",
            "pickup_month": "date",
        }
        self._table = PartitionedTable(folder, schema, _BY_MONTH)

    def upsert(self, feeds: RawFeeds) -> None:
        arrived = staging.taxi_records(feeds).withColumn(
            "file_months", F.array("file_month")
        )
        self._table.merge(_with_pickup_month(arrived), self._latest_versions)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "service_type",
            "vendorid",
            "pickup_datetime",
            "dropoff_datetime",
            F.col("pickup_locationid").alias("pulocationid"),
            F.col("dropoff_locationid").alias("dolocationid"),
            "passenger_count",
            "fare_amount",
            "total_amount",
            F.array_min("file_months").alias("first_file_month"),
            F.col("file_month").alias("last_file_month"),
            F.size("file_months").cast("bigint").alias("versions"),
        )

    @staticmethod
    def _latest_versions(existing: DataFrame, arrived: DataFrame) -> DataFrame:
        # Deduplicate first to limit each key's window to its existing row plus one per file month.
        versions = existing.unionByName(
            staging.survivors(arrived, within=["file_month"])
        )
        newest_first = Window.partitionBy(*TRIP_KEY).orderBy(
            F.desc("file_month"),
            *[F.asc_nulls_last(name) for name in staging.RECORD_ORDER],
        )
        full_window = newest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        all_months = F.array_distinct(
            F.flatten(F.collect_list("file_months").over(full_window))
        )
        ranked = versions.withColumns(
            {"place": F.row_number().over(newest_first), "file_months": all_months}
        )
        return ranked.filter("place = 1").drop("place")


class RevenueTable:
    """Monthly zone revenue, refreshed by recomputing the affected months."""

    def __init__(self, folder: Location, zones: DataFrame):
        schema = {
            "revenue_zone": "string",
            "revenue_month": "timestamp_ntz",
            "service_type": "string",
            **dict.fromkeys(marts.REVENUE_SUMS, MONEY_TYPE),
            "total_monthly_trips": "bigint",
            **dict.fromkeys(marts.REVENUE_MEANS, "double"),
            "pickup_month": "date",
        }
        self._zones = zones
        self._table = PartitionedTable(folder, schema, _BY_MONTH)

    def build(self, feeds: RawFeeds) -> None:
        """Compute and write the revenue for every month in the feeds."""
        self._table.overwrite(self._revenue(feeds))

    def refresh(self, feeds: RawFeeds, arrived: RawFeeds) -> DataFrame:
        """Recompute the months affected by newly arrived rows, and return the changed groups.

        ``feeds`` must hold all rows, including new ones: a late record may supersede an old one.
        """
        table = self._table
        table.recover()
        affected_partitions = table.partitions_of(
            _with_pickup_month(staging.taxi_records(arrived))
        )
        months = [month for (month,) in affected_partitions]
        affected_feeds = {
            f: raw.filter(within_months(f.pickup, months)) for f, raw in feeds.items()
        }
        with table.draft(self._revenue(affected_feeds)) as draft:
            changes = materialize(
                revenue_changes(table.read(affected_partitions), draft.read())
            )
            table.publish(draft, emptying=affected_partitions)
        return changes

    def read(self) -> DataFrame:
        return self._table.read().drop("pickup_month")

    def _revenue(self, feeds: RawFeeds) -> DataFrame:
        revenue = revenue_of_feeds(feeds, self._zones)
        return self._table.grouped(_with_pickup_month(revenue, "revenue_month"))


def revenue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return revenue groups that were inserted or deleted, or whose trip count or total changed."""

    def select_metrics(revenue: DataFrame, prefix: str) -> DataFrame:
        return revenue.select(
            *REVENUE_KEY,
            F.col("total_monthly_trips").alias(f"{prefix}_trips"),
            F.col("revenue_monthly_total_amount").alias(f"{prefix}_total"),
        )

    metric_cols = ("old_trips", "new_trips", "old_total", "new_total")
    change_type = (
        F.when(F.col("old_trips").isNull(), "insert")
        .when(F.col("new_trips").isNull(), "delete")
        .otherwise("update")
    )
    return (
        select_metrics(old, "old")
        .unionByName(select_metrics(new, "new"), allowMissingColumns=True)
        .groupBy(*REVENUE_KEY)
        .agg(*[F.max(name).alias(name) for name in metric_cols])
        .filter("NOT (old_trips <=> new_trips AND old_total <=> new_total)")
        .select(*REVENUE_KEY, change_type.alias("change_type"), *metric_cols)
    )


def _with_pickup_month(df: DataFrame, time_col: str = "pickup_datetime") -> DataFrame:
    return df.withColumn("pickup_month", month_of(time_col))
