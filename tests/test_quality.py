import math

import pytest

from tests.support.compare import get_executed_plan, rows, values
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    OFF_THE_MAP,
    UNLISTED,
    build_fact_trips,
    taxi_feeds,
    trip,
    zone_lookup,
)
from tripflow.feeds import GREEN, YELLOW
from tripflow.operators.frames import create_small_frame
from tripflow.plans.staging import stage_taxi_trips
from tripflow.quality import checks, feed_audits, settings, trip_audits
from tripflow.quality.checks import ERROR, WARN
from tripflow.quality.gate import publish_checked_months

NOON = "2019-01-01 12:00"


def test_failure_counts_match_violations_and_only_not_null_fails_on_nulls(spark):
    models = {
        "child": create_small_frame(
            spark, [(n,) for n in (1, 7, 7, 7, 9, None, None)], {"id": "int"}
        ),
        "parent": create_small_frame(spark, [(1,), (1,), (None,)], {"id": "int"}),
    }
    expected = {
        checks.Unique("child", "id", ERROR): 1,
        checks.NotNull("child", "id", WARN): 2,
        checks.AcceptedValues("child", "id", WARN, (1, 2)): 2,
        checks.Relationship("child", "id", WARN, "parent", "id"): 4,
        checks.AcceptedValues("parent", "id", ERROR, (1,)): 0,
    }
    assert checks.run_checks(models.get, list(expected)).failures == expected
    assert {
        check: check.violations(models.get).count() for check in expected
    } == expected


def test_orphan_dropoff_raises_for_green_and_only_warns_for_yellow(spark):
    orphan_trip = trip(
        NOON, pickup_locationid=OFF_THE_MAP, dropoff_locationid=UNLISTED, payment_type=7
    )
    staged_df = stage_taxi_trips(taxi_feeds(spark, [orphan_trip]))

    def get_model(name):
        return zone_lookup(spark) if name == "taxi_zones" else staged_df

    yellow_results = checks.run_checks(
        get_model, checks.staging_checks(YELLOW, payment_types=[7])
    )
    assert [check.column for check, n in yellow_results.failures.items() if n] == [
        "dropoff_locationid"
    ]
    yellow_results.raise_on_error()
    with pytest.raises(checks.DataQualityError, match="dropoff_locationid"):
        checks.run_checks(get_model, checks.staging_checks(GREEN)).raise_on_error()


@pytest.mark.parametrize(
    "entry, complaint",
    [
        ("model = 'zonez', column = 'borough', check = 'unique'", "unknown model"),
        ("model = 'zones', column = 'boro', check = 'unique'", "unknown column"),
        ("model = 'zones', column = 'borough', check = 'sorted'", "unknown check"),
        ("model = 'zones', column = '$name', check = 'unique'", "unknown variable"),
        (
            "model = 'zones', column = 'borough', check = 'unique', level = 'warn'",
            "unknown entry",
        ),
        (
            "model = 'zones', column = 'borough', check = 'accepted_values'",
            "'values' is missing",
        ),
    ],
)
def test_rejects_invalid_check_settings(spark, entry, complaint):
    with pytest.raises(settings.SettingsError, match=complaint):
        parsed_checks = settings.parse_checks(f"checks = [{{{entry}}}]")
        settings.require_columns(parsed_checks, lambda _: zone_lookup(spark), ["zones"])


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="severity"):
        checks.NotNull("model", "column", "fatal")


def test_failed_month_is_quarantined_until_checks_pass(spark, folder):
    published_dir = folder / "published"
    quarantine_dir = folder / "held"

    def run_quality_gate(*green_trips):
        feeds = taxi_feeds(spark, green_trips)
        status_df = publish_checked_months(
            feeds, zone_lookup(spark), published_dir, quarantine_dir
        )
        return rows(status_df, "file_month", "status", "published_rows")

    assert run_quality_gate(
        trip(NOON, dropoff_locationid=UNLISTED),
        trip(NOON, payment_type=9, file_month=FEBRUARY),
        trip(NOON, vendorid=None, file_month=MARCH),
    ) == [(JANUARY, "error", 0), (FEBRUARY, "warn", 1), (MARCH, "pass", 0)]
    assert values(spark.read.parquet(quarantine_dir.path), "file_month") == [JANUARY]

    assert run_quality_gate(trip(NOON)) == [(JANUARY, "pass", 1)]
    assert values(spark.read.parquet(published_dir.path), "file_month") == [
        JANUARY,
        FEBRUARY,
    ]
    assert quarantine_dir.glob("service_type=*/*") == []


def test_trip_plausibility_limits_are_inclusive(spark, warehouse):
    at_limits = [(45, 1.0), (21_600, 200.0)]
    above_limits = [(45, 1.000000001), (21_601, 1.0), (21_600, 200.000000001)]
    trips = [
        trip(NOON, seconds, vendorid=vendor, trip_distance=miles)
        for vendor, (seconds, miles) in enumerate(at_limits + above_limits)
    ]
    flagged_df = trip_audits.quarantine_implausible(
        build_fact_trips(spark, trips), warehouse
    )
    assert values(warehouse.read("clean_trips"), "vendorid") == [0, 1]
    assert rows(flagged_df, "vendorid", "too_fast", "bad_duration", "bad_distance") == [
        (2, True, False, False),
        (3, False, True, False),
        (4, False, False, True),
    ]


def test_fare_at_threshold_is_not_an_outlier(spark):
    fares = [6.999999999, 7.0, 10.0, 10.0, 11.0, 11.0, 12.0, 12.0, 15.0, 15.000000001]
    trips = [
        trip(NOON, vendorid=vendor, fare_amount=fare)
        for vendor, fare in enumerate(fares)
    ]
    assert values(
        trip_audits.route_fare_outliers(build_fact_trips(spark, trips)), "vendorid"
    ) == [0, 9]


@pytest.mark.parametrize("repeats, is_hot", [(1, False), (3000, True)])
def test_dedup_losses_are_classified_consistently_with_and_without_skew(
    spark, repeats, is_hot
):
    def make_trip_variants(pickup):
        variants = [
            {"extra": 0.0},
            {"extra": -0.0, "tip_amount": math.nan},
            {"extra": None},
            {"ratecodeid": 2},
            {"pickup_locationid": 3, "total_amount": 2.5},
            {"pickup_locationid": None, "total_amount": math.inf},
            {"vendorid": None},
        ]
        return [
            trip(pickup, dropoff_locationid=None, **variant) for variant in variants
        ]

    green_trips = make_trip_variants(None) * repeats + make_trip_variants(NOON)
    losses_df = feed_audits.deduplication_losses(
        taxi_feeds(spark, green_trips, [trip(NOON)])
    )
    assert rows(losses_df) == [
        ("Green", JANUARY, 1, 1, 2, 2, 2.5),
        ("Green", None, 1, 2 * repeats - 1, 2 * repeats, 2 * repeats, 2.5 * repeats),
        ("Yellow", JANUARY, 1, 0, 0, 0, 0),
    ]
    assert ("Join" in get_executed_plan(losses_df)) == is_hot


def test_empty_feeds_have_no_dedup_losses(spark):
    assert feed_audits.deduplication_losses(taxi_feeds(spark)).isEmpty()
