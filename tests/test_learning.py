"""Test the models against reference computations, synthetic patterns and held-out trips."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_results_equal, run_duckdb_query, rows, values
from tests.support.tables import (
    OFF_THE_MAP,
    UNLISTED,
    build_fact_trips,
    build_staged_rides,
    trip,
    zones,
)
from tripflow.functions.trips import ROUTE_COLUMNS
from tripflow.learning import (
    anomalies,
    clusters,
    forecast,
    missing_zones,
    queries,
    tariff,
    trip_models,
)
from tripflow.reference_sql import reference_sql

NEW_YEAR = datetime(2019, 1, 1)
FACTS_SQL = f"({reference_sql('timed_trips')})"
PLAUSIBLE_TRIP_FILTER = (
    "duration BETWEEN 1 AND 21600 AND trip_distance > 0 AND trip_distance <= 200"
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_tariffs_match_numpy_least_squares_fit(spark, data_dir):
    dataset_dir = data_dir("sf0.01")
    trips = run_duckdb_query(
        "SELECT service_type, 1.0::DOUBLE AS one, trip_distance::DOUBLE AS miles, "
        f"duration / 60 AS minutes, fare_amount::DOUBLE AS fare FROM {FACTS_SQL} "
        f"WHERE {PLAUSIBLE_TRIP_FILTER} AND ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 200",
        dataset_dir,
    ).to_pandas()
    fitted = {row[0]: row[1:] for row in rows(queries.fare_model(spark, dataset_dir))}
    assert len(fitted) == 2
    for service, group in trips.groupby("service_type"):
        coefficients, (rss,), *_ = np.linalg.lstsq(
            group[["one", "miles", "minutes"]], group.fare
        )
        assert fitted[service] == pytest.approx(
            (len(group), *coefficients, (rss / len(group)) ** 0.5)
        )


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark):
    collinear_trips = [
        trip(NEW_YEAR, 70 * n, vendorid=n, trip_distance=0.1 * n + 3)
        for n in range(1, 9)
    ]
    assert rows(
        tariff.fit_tariffs(build_fact_trips(spark, collinear_trips, [trip(NEW_YEAR)]))
    ) == [
        ("Green", 8, None, None, None, None),
        ("Yellow", 1, None, None, None, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_duration_model_beats_median_baseline_on_holdout(spark, data_dir, scale):
    ((median, holdout_count),) = (
        run_duckdb_query(
            "SELECT median(duration) FILTER (year(pickup_datetime) < 2020), "
            f"count(*) FILTER (year(pickup_datetime) >= 2020) FROM {FACTS_SQL} WHERE {PLAUSIBLE_TRIP_FILTER}",
            data_dir(scale),
        )
        .to_pandas()
        .values
    )
    result = as_pandas(queries.trip_duration_model(spark, data_dir(scale)))
    mae = (result.actual_seconds - result.predicted_seconds).abs().mean()
    assert len(result) == holdout_count and (result.predicted_seconds > 0).all()
    assert mae <= 0.7 * (result.actual_seconds - median).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_generous_tip_model_meets_minimum_auc_on_holdout(spark, data_dir, scale):
    result = as_pandas(queries.generous_tip_model(spark, data_dir(scale)))
    positives = result.generous.sum()
    negatives = (~result.generous).sum()
    u_statistic = (
        result.probability.rank()[result.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert result.probability.between(0, 1).all()
    assert u_statistic / (positives * negatives) >= 0.62


def test_models_train_only_on_trips_before_split_and_handle_unseen_values(spark):
    train_trip = trip(NEW_YEAR, 600, tip_amount=2.0)
    holdout_trips = [
        trip(
            "2020-01-01", 9000, vendorid=9, tip_amount=1.999999999, pickup_locationid=4
        ),
        trip(
            "2020-01-02", 9000, tip_amount=0.0, trip_distance=None, passenger_count=None
        ),
    ]
    facts_df = build_fact_trips(spark, [train_trip], holdout_trips)
    split_date = date(2020, 1, 1)
    durations_df = trip_models.predict_durations(facts_df, split_date)
    assert values(durations_df, "predicted_seconds") == [pytest.approx(600)]
    tips_df = trip_models.predict_generous_tips(facts_df, split_date)
    assert rows(tips_df, "generous", "probability") == [(False, 1.0)] * 2
    assert trip_models.predict_durations(
        build_fact_trips(spark, holdout_trips), split_date
    ).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir, dataset):
    pickups = run_duckdb_query(
        f"SELECT pickup_locationid AS id, hour(pickup_datetime) AS h FROM {FACTS_SQL} WHERE h >= 0",
        data_dir(dataset),
    ).to_pandas()
    counts = pickups.groupby(["id", "h"]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = as_pandas(queries.zone_demand_clusters(spark, data_dir(dataset)))
    result = result.set_index("locationid").sort_index()
    assert result.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[range(len(result)), result.cluster_no - 1]
    assert result.centre_distance.values == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()


def test_zones_with_same_hourly_profile_share_a_cluster(spark):
    demand_patterns = {1: (8, 10), 2: (20, 10), 3: (8, 30), 4: (3, 9)}
    trips = [
        trip(
            NEW_YEAR + timedelta(days=day, hours=hour),
            vendorid=zone,
            pickup_locationid=zone,
        )
        for zone, (hour, days) in demand_patterns.items()
        for day in range(days)
    ]
    clusters_df = clusters.cluster_zones(build_fact_trips(spark, trips))
    assert rows(clusters_df) == [(1, 10, 1, 0.0), (2, 10, 2, 0.0), (3, 30, 1, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, scale):
    result = as_pandas(queries.zone_demand_forecast(spark, data_dir(scale)))
    assert set(result.groupby("locationid").forecast_date.nunique()) == {14}
    assert (
        len(result) == 14 * result.locationid.nunique()
        and (result.predicted_trips >= 0).all()
    )
    model_sse, naive_sse = (
        ((result.actual_trips - predictions) ** 2).sum()
        for predictions in (result.predicted_trips, result.naive_trips)
    )
    assert model_sse <= 0.9 * naive_sse


def test_forecast_excludes_outage_and_holdout_days_from_training(spark):
    daily_counts = [3] * 21 + [0] + [3] * 6 + [50]
    trips = [
        trip(NEW_YEAR + timedelta(days=day, minutes=n))
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    result = forecast.backtest_zone_demand(
        build_fact_trips(spark, trips), date(2019, 1, 29), days=2
    )
    assert rows(
        result, "forecast_date", "actual_trips", "naive_trips", "predicted_trips"
    ) == [
        (date(2019, 1, 29), 50, 0, pytest.approx(3)),
        (date(2019, 1, 30), 0, 3, pytest.approx(3)),
    ]


def test_flags_injected_anomalies_that_pass_fixed_rules(spark):
    rng = random.Random(6)

    def make_metered_trip(vendor, detour=1.0, delay=1.0, markup=1.0):
        miles = rng.uniform(1.9, 2.1)
        seconds = round(miles * rng.uniform(280, 320) * delay)
        fare = round((3 + 2 * miles + seconds / 600) * markup, 2)
        measures = {"trip_distance": miles * detour, "fare_amount": fare}
        return trip(NEW_YEAR, seconds, vendorid=vendor, **measures)

    outliers = [
        make_metered_trip(-1, markup=2),
        make_metered_trip(-2, detour=3),
        make_metered_trip(-3, delay=3),
    ]
    invalid_trip = trip(None, vendorid=-4, fare_amount=-1.0, trip_distance=0.0)
    trips = [*map(make_metered_trip, range(300)), *outliers, invalid_trip]
    scores_df = anomalies.score_trips(build_fact_trips(spark, trips))
    assert scores_df.where("anomaly_score >= 0").count() == len(trips)
    assert rows(
        scores_df.where("is_anomaly"), "vendorid", "reason", "breaks_fixed_rule"
    ) == [
        (-3, "high_duration", False),
        (-2, "high_distance", False),
        (-1, "high_fare", False),
    ]


def test_imputed_zones_match_true_route_distribution(spark):
    rng = random.Random(7)
    routes = {"B1": [(1, 2)] * 3 + [(3, 4)], "B2": [(5, 6)]}
    true_routes, rides = {}, []
    for minute in range(3000):
        base = rng.choice(list(routes))
        pickup = NEW_YEAR + timedelta(minutes=minute)
        start, end = true_routes[pickup] = rng.choice(routes[base])
        start, end = rng.choice([(start, end), (OFF_THE_MAP, end), (None, UNLISTED)])
        reported_zones = {"pickup_locationid": start, "dropoff_locationid": end}
        rides.append(trip(pickup, dispatching_base_num=base, **reported_zones))
    staged_df = build_staged_rides(spark, rides)
    imputed_df = missing_zones.impute_zones(staged_df, zones(spark))
    actual = rows(imputed_df, "pickup_datetime", "pickup_basis", *ROUTE_COLUMNS)

    assert [time for time, *_ in actual] == list(true_routes)
    assert {basis for _, basis, *_ in actual} == {
        "reported",
        "same_base_and_other_end",
        "same_base",
    }
    assert all(
        tuple(route) == true_routes[time]
        for time, basis, *route in actual
        if basis != "same_base"
    )
    assert Counter(row[2:] for row in actual) == pytest.approx(
        Counter(true_routes.values()), rel=0.1
    )
    assert_results_equal(
        missing_zones.impute_zones(staged_df.repartition(3), zones(spark)), imputed_df
    )


def test_zone_coverage_accounts_for_every_ride(spark, data_dir):
    dataset_dir = data_dir("awkward")
    coverage_df = queries.fhv_zone_coverage(spark, dataset_dir).where(
        "pickup_borough != 'Unknown'"
    )
    total_df = coverage_df.agg(
        F.sum(F.col("reported_pickups") + F.col("estimated_pickups")).alias("n")
    )
    assert_results_equal(
        total_df, run_duckdb_query("SELECT count(*) AS n FROM fhv_trips", dataset_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fare_model,
        queries.generous_tip_model,
        queries.zone_demand_clusters,
        queries.zone_demand_forecast,
        queries.trip_anomaly_scores,
        queries.fhv_missing_zone_estimate,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dir, query):
    assert query(spark, data_dir("empty")).isEmpty()
