import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import rows
from tripflow.llm.top_k import quantize, top_k_search
from tripflow.operators.frames import create_small_frame


def make_vectors_df(spark, records):
    return create_small_frame(
        spark, records, {"vec_id": "bigint", "vector": "array<bigint>"}
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "largest", [1, 10**9], ids=["many ties", "beyond exact doubles"]
)
@pytest.mark.parametrize("tile_components, fan_in", [(2**21, 8), (40, 2)])
def test_results_match_brute_force_for_any_tiling(
    spark, largest, tile_components, fan_in
):
    rng = random.Random(4)
    records = [
        (n, [rng.randint(-largest, largest) for _ in range(3)]) for n in range(-20, 280)
    ]
    input_dfs = make_vectors_df(spark, records[::10]), make_vectors_df(spark, records)
    result_df = top_k_search(*input_dfs, 5, tile_components, fan_in)
    assert rows(result_df) == brute_force_top_k(records[::10], records, 5)


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = create_small_frame(
        spark, list(enumerate(vectors)), {"id": "int", "x": "array<double>"}
    )
    actual = df.orderBy("id").select(quantize(F.col("x"))).collect()
    assert [vector for (vector,) in actual] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_handles_duplicates_nulls_and_mismatched_dimensions(spark):
    records = [(1, [2, 3]), (1, [2, 3]), (2, [5]), (3, []), (4, None), (None, [9, 9])]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, records))
    assert rows(top_k_search(vectors_df.filter("vec_id != 3"), vectors_df, 5)) == [
        (1, 1, 2, 10),
        (1, 2, 3, 0),
        (2, 1, 1, 10),
        (2, 2, 1, 10),
        (2, 3, 3, 0),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(queries, candidates, 5).isEmpty()
