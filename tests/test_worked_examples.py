"""End-to-end query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support.compare import rows
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    OFF_THE_MAP,
    UNLISTED,
    ZONES,
    raw_rows,
    trip,
    write_dataset,
)
from tripflow.feeds import FHV, GREEN
from tripflow.quality import queries as quality
from tripflow.reports import queries as reports


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, trips, feed=GREEN):
        tables = {feed.table: raw_rows(feed, trips), "taxi_zones": ZONES}
        return query(spark, write_dataset(tmp_path, tables))

    return run_query


def make_hourly_trips(*overrides):
    start = datetime(2019, 1, 1)
    return [
        trip(start + timedelta(hours=hour), **values)
        for hour, values in enumerate(overrides)
    ]


def make_route(origin, destination, **values):
    return {"pickup_locationid": origin, "dropoff_locationid": destination, **values}


def test_missing_locations_counts_only_trips_with_both_zones_null(answer):
    trips = make_hourly_trips(
        make_route(None, None),
        make_route(None, None),
        make_route(1, None),
        make_route(None, 999),
    )
    assert rows(answer(reports.fhv_missing_locations, trips + trips[:1], FHV)) == [(3,)]


def test_growth_compares_calendar_months_not_adjacent_rows(answer):
    totals = {
        "2019-01-05": 10.0,
        "2019-02-05": 15.0,
        "2019-04-05": 30.0,
        "2020-02-05": 12.0,
    }
    trips = [trip(pickup, total_amount=total) for pickup, total in totals.items()]
    growth_df = answer(reports.zone_revenue_growth, trips)
    assert rows(growth_df, "revenue", "month_growth", "year_growth") == [
        (10, None, None),
        (12, None, -0.2),
        (15, 0.5, None),
        (30, None, None),
    ]


def test_rolling_counts_include_empty_days_and_previous_year(answer):
    counts = {"2018-12-31": 7, "2019-01-02": 14}
    trips = [
        trip(f"{day} {hour:02}:00")
        for day, count in counts.items()
        for hour in range(count)
    ]
    daily_rows = rows(answer(reports.daily_trips_rolling, trips).drop("service_type"))
    assert len(daily_rows) == 31
    assert [daily_rows[day - 1][1:] for day in (1, 2, 7, 9, 31)] == [
        (0, 1.0, 0, True),
        (14, 3.0, 14, False),
        (0, 2.0, 14, True),
        (0, 0.0, 14, True),
        (0, 0.0, 14, False),
    ]


def test_tip_rate_uses_card_trips_with_positive_fare_and_non_null_tip(answer):
    trips = make_hourly_trips(
        {"fare_amount": 10.0, "tip_amount": 5.0},
        {"fare_amount": 30.0, "tip_amount": 0.0},
        {"fare_amount": 50.0, "tip_amount": None},
        {"fare_amount": -10.0, "tip_amount": 1.0},
        *[{"payment_type": code, "tip_amount": 9.0} for code in (2, 2, 4, 6, 7, None)],
    )
    payment_mix_df = answer(reports.payment_mix, trips)
    assert rows(payment_mix_df) == [("Green", JANUARY, 4, 2, 0, 1, 0, 1, 2, 0.125)]


def test_each_charge_matches_one_reversal_of_same_amount(answer):
    trips = [
        trip("2019-01-01", total_amount=total) for total in (8.0, -8.0, -8.0, 5.0, -3.0)
    ]
    trips.append(trip("2019-01-01", total_amount=-5.0, file_month=FEBRUARY))
    refunds_df = answer(quality.refund_matching, trips)
    assert rows(
        refunds_df, "amount", "charges", "reversals", "unmatched_reversals"
    ) == [
        (3.0, 0, 1, 1),
        (5.0, 1, 1, 0),
        (8.0, 1, 2, 1),
    ]


def test_late_record_does_not_close_vendor_feed_gap(answer):
    trips = [trip("2019-01-27"), trip("2019-01-28"), trip("2019-01-30", vendorid=2)]
    trips += [trip(day, file_month=FEBRUARY) for day in ("2019-01-30", "2019-02-02")]
    gaps_df = answer(quality.vendor_feed_gaps, trips)
    assert rows(gaps_df) == [("Green", 1, date(2019, 1, 29), date(2019, 2, 1), 4)]


def test_reconciliation_counts_dropped_rows_under_first_matching_reason(answer):
    trips = make_hourly_trips(
        make_route(1, 2),
        make_route(None, 2, vendorid=None),
        *[make_route(None, UNLISTED)] * 3,
        *[make_route(UNLISTED, OFF_THE_MAP)] * 4,
        *[make_route(1, OFF_THE_MAP)] * 5,
    )
    reconciliation_df = answer(
        quality.raw_to_fact_reconciliation, trips + 2 * trips[:1]
    )
    assert rows(reconciliation_df) == [("Green", JANUARY, 16, 1, 2, 3, 4, 5, 1)]


def test_pagerank_redistributes_dangling_node_rank_to_all_zones(answer):
    # Zone 1 gets half of all random jumps; zone 2 gets the other half plus 0.85 of zone 1's rank.
    ranks_df = answer(reports.zone_flow_rank, make_hourly_trips(make_route(1, 2)))
    assert dict(rows(ranks_df)) == pytest.approx(
        {1: 1 / 2.85, 2: 1.85 / 2.85}, rel=1e-9
    )


def test_travel_time_matrix_uses_shortest_paths_and_excludes_rare_routes(answer):
    legs = {
        (1, 2): (50, 60, 900),
        (2, 3): (30, 40, 41, 42),
        (1, 3): (101,) * 3,
        (3, 1): (5, 5),
    }
    trips = [
        make_route(*pair, seconds=seconds)
        for pair, times in legs.items()
        for seconds in times
    ]
    matrix_df = answer(reports.zone_travel_time_matrix, make_hourly_trips(*trips))
    assert rows(matrix_df) == [(1, 2, 60, 1), (1, 3, 100, 2), (2, 3, 40, 1)]
