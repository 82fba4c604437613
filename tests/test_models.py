import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import generate_edge_case_trips
from tests.support.compare import assert_results_equal, rows, values
from tests.support.stops import stopped_at
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    OFF_THE_MAP,
    UNLISTED,
    ZONES,
    build_fact_trips,
    raw,
    build_staged_rides,
    taxi_feeds,
    trip,
    zone_lookup,
    zones,
)
from tripflow.feeds import FEEDS, GREEN
from tripflow.plans import marts, queries, staging
from tripflow.plans.incremental import CurrentTrips, FactTable, RevenueTable
from tripflow.plans.star_schema import build_star_schema, count_model_rows
from tripflow.sources.partitioned import PartitionedTable
from tripflow.sources.warehouse import Warehouse

NOON = "2019-01-01 12:00"
LATER = "2019-01-02 12:00"
NEXT_MONTH = "2019-02-01 12:00"


def test_deduplication_keeps_lowest_record_and_ranks_invalid_amounts_last(spark):
    fares = [None, -math.inf, 12.0, math.nan, 11.0, -1e30]
    records = [trip(NOON, fare_amount=fare) for fare in fares] + [
        trip(NOON, vendorid=None)
    ]
    assert values(build_fact_trips(spark, records), "fare_amount") == [11]


def test_deduplication_runs_before_invalid_zones_are_filtered(spark):
    dropoff_zones = {1: None, 2: UNLISTED, 4: OFF_THE_MAP}
    top_ranked = [
        trip(NOON, 60, vendorid=n, dropoff_locationid=zone)
        for n, zone in dropoff_zones.items()
    ]
    assert build_fact_trips(
        spark,
        top_ranked + [trip(NOON, 90, vendorid=vendor) for vendor in dropoff_zones],
    ).isEmpty()


def test_revenue_is_aggregated_by_zone_name(spark):
    trips = [
        trip(NOON, pickup_locationid=1),
        trip(LATER, pickup_locationid=3, fare_amount=-2.5),
    ]
    revenue_df = marts.monthly_zone_revenue(build_fact_trips(spark, trips))
    columns = (
        "revenue_zone",
        "revenue_monthly_fare",
        "revenue_monthly_extra",
        "total_monthly_trips",
    )
    assert rows(revenue_df, *columns) == [("Quillmere", Decimal("7.5"), None, 2)]


def test_staging_normalizes_types_and_column_name_case(spark):
    typed_df = raw(spark, GREEN, [trip(NOON), trip(None, passenger_count=None)])
    drifted_df = typed_df.withColumns(
        {
            "VendorID": F.col("vendorid").cast("double"),
            "passenger_count": F.col("passenger_count").cast("double").cast("string"),
            GREEN.pickup: F.col(GREEN.pickup).cast("string"),
        }
    )
    assert_results_equal(
        *[staging.stage_taxi_trips({GREEN: df}) for df in (drifted_df, typed_df)]
    )


def test_interrupted_build_completes_on_rerun_and_views_reflect_source_changes(
    spark, warehouse
):
    for feed in FEEDS:
        warehouse.append(feed.table, raw(spark, feed, [trip(NOON), trip(NOON)]))
    sources = {feed: warehouse.name(feed.table) for feed in FEEDS}
    with stopped_at(Warehouse, "replace", call=4):
        build_star_schema(warehouse, sources, zone_lookup(spark))
    build_star_schema(warehouse, sources, zone_lookup(spark))
    warehouse.append(GREEN.table, raw(spark, GREEN, [trip(NEXT_MONTH)]))
    build_star_schema(warehouse, sources, models=["fact_trips"])
    assert dict(rows(count_model_rows(warehouse), "model", "row_count")) == {
        "stg_green_trips": 2,
        "stg_yellow_trips": 1,
        "stg_fhv_trips": 2,
        "dim_zones": 8,
        "fact_trips": 3,
        "fact_fhv_trips": 2,
        "monthly_zone_revenue": 2,
    }
    view = spark.newSession().catalog.getTable(warehouse.name("stg_green_trips"))
    assert (view.tableType, view.isTemporary) == ("VIEW", False)


@pytest.mark.parametrize("few_zones", [True, False])
def test_materialized_facts_match_views_with_duplicate_zone_in_lookup(
    spark, warehouse, monkeypatch, few_zones
):
    monkeypatch.setattr(
        "tripflow.plans.star_schema.fits_broadcast", lambda zones: few_zones
    )
    trips = generate_edge_case_trips(random.Random(2), 150) * 2
    zone_rows = [*ZONES, ZONES[0]]
    for feed in FEEDS:
        warehouse.append(feed.table, raw(spark, feed, trips))
    sources = {feed: warehouse.name(feed.table) for feed in FEEDS}
    build_star_schema(warehouse, sources, zone_lookup(spark, zone_rows))
    expected = {
        "fact_trips": build_fact_trips(spark, trips, trips, zone_rows).drop(
            "file_month"
        ),
        "fact_fhv_trips": marts.fact_fhv_trips(
            build_staged_rides(spark, trips), zones(spark, zone_rows)
        ),
    }
    for table, expected_df in expected.items():
        assert_results_equal(warehouse.read(table).drop("pickup_month"), expected_df)


def test_rejects_unknown_model(warehouse):
    with pytest.raises(ValueError, match="fact_tips"):
        build_star_schema(warehouse, {}, models=["fact_tips"])


def test_merge_deletes_superseded_fact_and_does_not_reinsert_its_key(spark, folder):
    table = FactTable(folder, zones(spark))
    table.merge(taxi_feeds(spark, [trip(NOON, 90), trip(LATER, 90), trip(NEXT_MONTH)]))
    february_files = [
        path for path in table.read().inputFiles() if "2019-02-01" in path
    ]
    superseding_trips = [
        trip(NOON, 30, pickup_locationid=UNLISTED),
        trip(LATER, 30, file_month=MARCH),
    ]
    table.merge(taxi_feeds(spark, superseding_trips))
    table.merge(taxi_feeds(spark, [trip(NOON, 60), *superseding_trips]))
    assert values(table.read(), "file_month") == [JANUARY, MARCH]
    assert february_files and set(february_files) < set(table.read().inputFiles())


def test_merge_recovers_trips_from_interrupted_partition_swap(spark, folder):
    first_batch = [
        trip(NOON, 30),
        trip(NOON, 30),
        trip(None),
        trip(LATER, vendorid=None),
    ]
    second_batch = [
        trip(NOON, 60),
        trip(None, fare_amount=None),
        trip(None, vendorid=2),
        trip(LATER),
    ]
    table = FactTable(folder, zones(spark))
    table.merge(taxi_feeds(spark))
    assert table.read().isEmpty()
    with stopped_at(PartitionedTable, "_finish"):
        table.merge(taxi_feeds(spark, first_batch))
    table.merge(taxi_feeds(spark, second_batch))
    assert_results_equal(
        table.read().drop("file_month"),
        build_fact_trips(spark, first_batch + second_batch),
    )


def test_upsert_is_idempotent_and_independent_of_batching_and_order(spark, folder):
    trips = generate_edge_case_trips(random.Random(1), 300)
    bulk_table = CurrentTrips(folder / "once")
    incremental_table = CurrentTrips(folder / "piecemeal")
    bulk_table.upsert(taxi_feeds(spark, trips))
    for batch in (trips[150:], trips[:150], trips[100:200]):
        incremental_table.upsert(taxi_feeds(spark, batch))
    assert_results_equal(incremental_table.read(), bulk_table.read())


def test_refresh_rewrites_only_affected_months_and_is_idempotent(spark, folder):
    existing_trips = [trip(NOON), trip(NEXT_MONTH), trip(None)]
    new_trips = [
        trip(NOON, 30, pickup_locationid=UNLISTED, file_month=FEBRUARY),
        trip(None, vendorid=2, file_month=FEBRUARY),
        trip("2019-03-01 12:00", file_month=FEBRUARY),
    ]
    table = RevenueTable(folder, zones(spark))
    table.build(taxi_feeds(spark, existing_trips))
    february_files = [
        path for path in table.read().inputFiles() if "2019-02-01" in path
    ]
    feeds = (
        taxi_feeds(spark, existing_trips + new_trips),
        taxi_feeds(spark, new_trips),
    )
    assert rows(table.refresh(*feeds), "change_type", "old_trips", "new_trips") == [
        ("delete", 1, None),
        ("insert", None, 1),
        ("update", 1, 2),
    ]
    assert table.refresh(*feeds).isEmpty()
    assert february_files and set(february_files) < set(table.read().inputFiles())
    assert_results_equal(
        table.read(),
        marts.monthly_zone_revenue(build_fact_trips(spark, existing_trips + new_trips)),
    )
