"""Test reports with no SQL equivalent: approximations (against exact results) and the zone network."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import run_duckdb_query, rows
from tests.support.tables import build_fact_trips, trip
from tripflow.reference_sql import reference_sql
from tripflow.reports import network, queries

NOON = "2019-01-01 12:00"
RAW_TRIPS_SQL = f"({reference_sql('raw_trips')})"


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def tables(request, data_dir):
    return data_dir(request.param)


def exact(sql, dataset_dir):
    """Run a DuckDB query and return each row's last column, keyed by its other columns."""
    records = (
        tuple(row.values()) for row in run_duckdb_query(sql, dataset_dir).to_pylist()
    )
    return {record[:-1]: record[-1] for record in records}


def test_approx_distinct_base_counts_are_within_five_percent(spark, tables):
    counts = exact(
        "SELECT pulocationid, file_month, count(DISTINCT affiliated_base_number) AS n "
        "FROM fhv_trips GROUP BY pulocationid, ROLLUP (file_month) HAVING n > 0",
        tables,
    )
    estimates = {
        row[:2]: row[2] for row in rows(queries.approx_distinct_bases(spark, tables))
    }
    assert estimates == pytest.approx(counts, rel=0.05)


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = exact(
        f"SELECT service, pulocationid, list_sort(list(trip_distance)) FROM {RAW_TRIPS_SQL} "
        "WHERE isfinite(trip_distance) AND trip_distance > 0 GROUP BY ALL",
        tables,
    )
    estimates = rows(queries.approx_distance_quantiles(spark, tables))
    assert {row[:3] for row in estimates} == {
        (*key, p) for key in groups for p in (50, 90, 99)
    }
    for service, zone, percent, trip_count, distance in estimates:
        distances = groups[service, zone]
        assert trip_count == len(distances) and distance in distances
        assert (
            bisect_left(distances, distance) <= (percent / 100 + 0.005) * trip_count + 1
        )
        assert (
            bisect_right(distances, distance)
            >= (percent / 100 - 0.005) * trip_count - 1
        )


def test_approx_frequent_routes_include_all_frequent_and_no_rare_routes(spark, tables):
    counts = exact(
        "SELECT service, pulocationid, dolocationid, "
        f"[count(*), (sum(count(*)) OVER (PARTITION BY service))::BIGINT] FROM {RAW_TRIPS_SQL} "
        "WHERE pulocationid + dolocationid IS NOT NULL GROUP BY 1, 2, 3",
        tables,
    )
    estimates = {
        row[:3]: row[3] for row in rows(queries.approx_frequent_routes(spark, tables))
    }
    assert {
        route for route, (n, total) in counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        trip_count, total = counts[route]
        assert trip_count >= 0.001 * total >= abs(estimate - trip_count)


def make_route_trips(*routes):
    """Build one trip per (pickup zone, dropoff zone, duration in seconds) tuple."""
    return [
        trip(
            NOON,
            seconds,
            vendorid=vendor,
            pickup_locationid=start,
            dropoff_locationid=end,
        )
        for vendor, (start, end, seconds) in enumerate(routes)
    ]


def test_flow_rank_redistributes_dangling_node_score_to_all_zones(spark):
    scores_df = network.flow_rank(build_fact_trips(spark, make_route_trips((1, 2, 60))))
    assert dict(rows(scores_df)) == pytest.approx({1: 1 / 2.85, 2: 1.85 / 2.85})


def test_travel_times_sum_median_durations_of_routes_with_enough_trips(spark):
    durations = {
        (1, 2): [10, 20, 30, 40],
        (2, 3): [5, 5, 900],
        (1, 3): [26, 26, 26],
        (3, 1): [1, 1, 0, 21_601],
        (3, 3): [1, 1, 1],
    }
    trips = make_route_trips(
        *[(*route, seconds) for route, times in durations.items() for seconds in times]
    )
    matrix_df = network.travel_time_matrix(build_fact_trips(spark, trips))
    assert rows(matrix_df) == [(1, 2, 20, 1), (1, 3, 25, 2), (2, 3, 5, 1)]
