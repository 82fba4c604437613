"""Load CSV deliveries into the lake."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import TAXI_FEEDS, Feed, get_feed_by_name
from tripflow.filesystem import Location
from tripflow.functions.macros import to_money
from tripflow.ingest.load_report import LoadReport, report_load
from tripflow.operators.frames import union_by_name
from tripflow.sources.csv_files import load_by_service, quarantine_table
from tripflow.sources.csv_lines import CsvLines
from tripflow.sources.deliveries import Delivery, as_frame, current
from tripflow.sources.lake import ALL_MONTHS, Lake, absent_months, months_of


def load_into_lake(
    deliveries: Iterable[Delivery],
    lake: Lake,
    quarantine: Location,
    add_columns: bool = False,
) -> dict[Feed, LoadReport]:
    """Overwrite each service's month partition with its latest delivery, even an empty one.

    Each service's months are read in one job. The load is idempotent and leaves other partitions
    unchanged. Columns missing from the lake schema are ignored unless ``add_columns`` is set.
    """

    def load_feed(feed: Feed, files: list[Delivery], lines: CsvLines) -> LoadReport:
        files = sorted(files, key=lambda file: file.month)
        if add_columns:
            lake.add_columns(
                feed, (name for file in files for name in file.field_names)
            )
        months = [file.month for file in files]
        trips_df = lines.rows_of(feed, "file_month", extras=lake.extra_columns(feed))
        lake.replace_months(feed, trips_df, months)
        return report_load(f"the {feed.name} lake", lake.read(feed, months))

    return load_by_service(current(deliveries), load_feed, quarantine)


def backfill_lake(
    deliveries: Iterable[Delivery],
    lake: Lake,
    quarantine: Location,
    service: str,
    year: int,
    months: Iterable[int] = ALL_MONTHS,
    add_columns: bool = False,
) -> LoadReport:
    """Backfill the given months for one service and report any that have no delivery. If all are
    missing, nothing is written and :class:`NoSuchMonths` is raised."""
    feed = get_feed_by_name(service)
    target_months = months_of(year, months)
    latest_files = current(deliveries, [feed], target_months)
    missing_months = absent_months(
        target_months,
        [file.month for file in latest_files],
        f"the {service} deliveries",
    )
    report = load_into_lake(latest_files, lake, quarantine, add_columns)[feed]
    return replace(report, absent_months=missing_months)


def taxi_load_summary(
    deliveries: Sequence[Delivery], lake: Lake, quarantine: Location
) -> DataFrame:
    """Compute control totals for each loaded taxi delivery from the lake and quarantine tables."""
    files_df = as_frame(quarantine.spark, deliveries).select(
        "service", "file_month", "file_id"
    )
    totals_df = union_by_name(
        lake.read(feed, [d.month for d in deliveries if d.feed == feed])
        .groupBy(F.lit(feed.name).alias("service"), "file_month")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.sum("passenger_count").alias("passengers"),
            F.sum(F.expr(to_money("total_amount"))).alias("total_amount"),
            F.min(feed.pickup).alias("first_pickup"),
            F.max(feed.pickup).alias("last_pickup"),
        )
        for feed in TAXI_FEEDS
    )
    reject_counts_df = (
        quarantine_table(quarantine).read().groupBy(*files_df.columns).count()
    )
    return (
        files_df.join(totals_df, ["service", "file_month"], "left")
        .join(reject_counts_df, files_df.columns, "left")
        .select(
            *files_df.columns,
            F.zeroifnull("loaded_rows").alias("loaded_rows"),
            F.zeroifnull("count").alias("rejected_lines"),
            "passengers",
            "total_amount",
            "first_pickup",
            "last_pickup",
        )
    )
