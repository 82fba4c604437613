import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import get_executed_plan, rows, values
from tripflow.llm import mixing, recipe
from tripflow.llm.mixing import MixPlanner, allocate_budget


def test_redistributes_unused_budget_from_small_sources():
    sizes = {"a": 10, "b": 40, "c": 950, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert allocate_budget(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 120,
        "c": 850,
        "d": 0,
    }
    assert allocate_budget(sizes, weights, 40, 3) == {"a": 25, "b": 10, "c": 5, "d": 0}
    assert allocate_budget(sizes, weights, 10**6, 1) == sizes | {"d": 0}


@pytest.mark.parametrize("bucket_bits", [12, 2])
def test_threshold_sampling_matches_sort_based_sampling_and_mixes_are_nested(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", bucket_bits)
    rng = random.Random(1)
    records = [
        (n, "w " * rng.randint(1, 60), rng.choice(["a", "a", "b", None]))
        for n in range(900)
    ]
    planner = MixPlanner(documents(spark, records))
    sorted_rows = rows(planner.rows, "draw", "doc_id", "source", "size")
    previous = Counter()
    for mix in planner.plan({"a": 1, "b": 3, None: 2}, [3000, 12_000, 40_000]):
        expected = Counter()
        for quota in mix.quotas:
            source_rows = [row for row in sorted_rows if row[2] == quota.source]
            remaining = round(quota.target)
            for _, doc_id, _, size in source_rows * 3:
                if 2 * remaining < size:
                    break
                expected[doc_id] += 1
                remaining -= size
        actual = Counter(dict(rows(mix.report(planner), "doc_id", "copies")))
        assert actual == expected and actual > previous
        previous = actual


def test_mixes_edge_case_rows_unchanged_without_shuffle(spark):
    records = [
        (n, text, "ab"[n % 2])
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(30_000, 1)])
    ]
    records += [(None, "no id", None), (None, "no id", None), (3, "shared id", None)]
    docs = with_conflicting_columns(documents(spark, records))
    planner = MixPlanner(docs)
    assert planner.sizes == {"a": 2, "b": 30_009, None: 6}
    (mix,) = planner.plan({"a": 1, None: 1}, [16], max_passes=2)
    selected_df = mix.select(docs)
    assert selected_df.columns == docs.columns
    assert rows(selected_df) == rows(docs.union(docs).filter("NOT source <=> 'b'"))
    plan = get_executed_plan(selected_df)
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_assigns_weights_to_sources_in_code_point_order_with_nulls_last(spark):
    sources = [None, "b", "B", "é", "a"]
    planner = MixPlanner(
        documents(spark, [(n, "w " * 30, s) for n, s in enumerate(sources)])
    )
    report_df = recipe.source_mix(planner).report(planner)
    assert dict(rows(report_df, "source", "target")) == {
        "B": 50,
        "a": 20,
        "b": 10,
        "é": 50,
        None: 20,
    }
    assert values(report_df, "taken") == [0, 30, 30, 60, 60]


@pytest.mark.parametrize("made", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, made):
    docs = documents(spark, made)
    assert recipe.source_mix(MixPlanner(docs)).select(docs).isEmpty()
