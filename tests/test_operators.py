"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from tests.support.compare import rows
from tripflow.operators import graphs, intervals, quantiles
from tripflow.operators.frames import create_small_frame
from tripflow.operators.ranking import top_groups
from tripflow.operators.sums import exact_totals

START = datetime(1969, 12, 31, 23)


def make_edges_df(spark, edges):
    return create_small_frame(
        spark, edges, dict.fromkeys(["source", "target", "weight"], "bigint")
    )


def test_top_groups_ranks_null_measure_first_and_breaks_ties_by_lowest_key(spark):
    groups = [(None, 9), ("b", 9), ("a", 9), ("c", None), ("d", 1)]
    top_df = top_groups(
        create_small_frame(spark, groups, {"key": "string", "n": "int"}),
        "n",
        ["key"],
        4,
    )
    assert [row.key for row in top_df.collect()] == ["c", "a", "b", None]


@pytest.mark.parametrize(
    "operator", [quantiles.percentiles, quantiles.percentiles_of_few_values]
)
def test_percentiles_match_nearest_rank_method(spark, operator):
    rng = random.Random(1)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(1000)],
        "narrow": [10 + rng.random() / 1000 for _ in range(300)],
        "tied": [float(rng.randrange(3)) for _ in range(101)],
        None: [5.0],
    }
    records = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ]
    df = create_small_frame(spark, records, {"key": "string", "value": "double"})
    percents = {f"p{percent}": percent for percent in (1, 7, 50, 99, 100)}
    assert {
        row[0]: row[1:] for row in rows(operator(df, ["key"], "value", percents))
    } == {
        key: (
            len(g),
            *[sorted(g)[-(-p * len(g) // 100) - 1] for p in percents.values()],
        )
        for key, g in groups.items()
    }


def test_totals_are_exact_for_cents_fractions_and_large_values(spark):
    rng = random.Random(9)
    amounts = [0.01, -12.3, 99_999.99, 100_000.0, 0.123456789, 1e15 + 0.5, 3e20, None]
    counts = [0, 3, 2**63 - 1, -(2**63)]
    records = [(1, *map(rng.choice, (amounts, counts, [1, 1, -1]))) for _ in range(500)]
    df = create_small_frame(
        spark, records, {"key": "int", "x": "double", "n": "bigint", "sign": "int"}
    )
    (totals,) = exact_totals(df, ["key"], ["x", "n"], sign="sign").collect()
    assert totals.sum_x == sum(
        Fraction(repr(x)) * sign for _, x, _, sign in records if x
    )
    assert totals.count_x == sum(sign for _, x, _, sign in records if x)
    assert totals.sum_n == sum(n * sign for _, _, n, sign in records)


@pytest.fixture
def pauses():
    rng = random.Random(2)
    return [rng.choice([0, 1, 299, 300, 301, 301, 599, 601, 5000]) for _ in range(400)]


@pytest.fixture
def times(pauses):
    return [START + timedelta(seconds=sum(pauses[:n])) for n in range(len(pauses))]


@pytest.fixture
def events(spark, times):
    return create_small_frame(
        spark, [(1, time) for time in times], {"key": "int", "at": "timestamp_ntz"}
    )


def test_sessions_split_exactly_where_gap_exceeds_threshold(events, times):
    sessions = [[times[0]]]
    for previous_time, time in pairwise(times):
        if time - previous_time > timedelta(seconds=300):
            sessions.append([])
        sessions[-1].append(time)
    merged_df = intervals.merge_intervals(
        intervals.aggregate_by_time_slot(events, ["key"], "at", 300), ["key"], 300
    )
    assert rows(merged_df) == [
        (1, session[0], session[-1], len(session)) for session in sessions
    ]


def test_counts_events_with_a_neighbour_within_max_gap(events, times):
    max_gap = timedelta(seconds=300)
    expected = sum(sum(abs(a - b) <= max_gap for b in times) > 1 for a in times)
    slots_df = intervals.count_events_with_neighbours(events, ["key"], "at", 300)
    assert rows(slots_df.selectExpr("sum(accompanied)")) == [(expected,)]


def test_daily_peak_overlap_counts_concurrent_intervals(spark):
    rng = random.Random(3)
    starts = [START + timedelta(hours=rng.randrange(200)) for _ in range(150)]
    spans = [
        (start, start + timedelta(hours=rng.choice([-1, 0, 1, 2, 70])))
        for start in starts
    ]
    valid_spans = [(start, end) for start, end in spans if end > start]
    concurrency = {
        time: sum(start <= time < end for start, end in valid_spans)
        for time, _ in sorted(valid_spans)
    }
    peak_times = [
        max(day_times, key=concurrency.get)
        for _, day_times in groupby(concurrency, key=datetime.date)
    ]
    schema = {"key": "int", "start": "timestamp_ntz", "end": "timestamp_ntz"}
    df = create_small_frame(
        spark, [(1, *span) for span in [*spans, (START, None)]], schema
    )
    peaks_df = intervals.daily_peak_overlap(df, ["key"], "start", "end")
    assert rows(peaks_df) == [
        (1, time.date(), concurrency[time], time) for time in peak_times
    ]


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *[(150, leaf) for leaf in range(100, 200)],
        *[(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)],
    ]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in component_ids:
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    edges_df = make_edges_df(spark, [(*edge, 1) for edge in [*edges, (7, None)]])
    expected = sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert rows(graphs.connected_components(edges_df)) == expected


def test_pagerank_matches_power_iteration(spark):
    edges = [(a, b, 1 + a * b % 5) for a in range(5) for b in range(1, 7)]
    out_weights = Counter(source for source, _, weight in edges for _ in range(weight))
    ranks = dict.fromkeys(range(7), 1 / 7)
    for _ in range(300):
        contributions = Counter()
        for source, target, weight in edges:
            contributions[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = {
            node: contributions[node] + (1 - contributions.total()) / 7
            for node in ranks
        }
    ranks_df = graphs.pagerank(make_edges_df(spark, edges), 0.85)
    assert dict(rows(ranks_df)) == pytest.approx(ranks, rel=1e-9)


def test_shortest_paths_minimize_weight_then_hop_count(spark):
    rng = random.Random(5)
    weights = {
        (rng.randrange(25), rng.randrange(25)): rng.randrange(2, 9) for _ in range(40)
    }
    weights |= dict.fromkeys(pairwise(range(10, 32)), 1)
    min_costs = {(node, node): (0, 0) for node in range(32)}
    for _ in range(32):
        for (via, target), weight in weights.items():
            for source in range(32):
                if prefix_cost := min_costs.get((source, via)):
                    candidate = (prefix_cost[0] + weight, prefix_cost[1] + 1)
                    min_costs[source, target] = min(
                        candidate, min_costs.get((source, target), (math.inf,))
                    )
    edges_df = make_edges_df(
        spark, [(*pair, weight) for pair, weight in weights.items()]
    )
    expected = sorted(
        (*pair, *cost) for pair, cost in min_costs.items() if pair[0] != pair[1]
    )
    assert rows(graphs.shortest_paths(edges_df)) == expected


def test_empty_graph_returns_no_rows(spark):
    empty_df = make_edges_df(spark, [])
    assert graphs.connected_components(empty_df).isEmpty()
    assert graphs.pagerank(empty_df, 0.85).isEmpty()
    assert graphs.shortest_paths(empty_df).isEmpty()
